"""Tests that WARC files round-trip and that only corrupt records are lost. All corruption is synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadtally.llm import queries
from roadtally.llm.warc import salvage_warc, scan_warc, write_warc
from roadtally.llm.warc_records import Gap, Record, encode_record, scan_records
from tests.llm.corpora import make_df, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:made-up>",
    "WARC-Date": "2026-01-01T00:00:00Z",
}


def read(data: bytes, max_record_bytes: int = 1 << 20) -> list[Record | Gap]:
    return list(scan_records(io.BytesIO(data), max_record_bytes))


@pytest.mark.parametrize("level", [None, 6])
@pytest.mark.parametrize("seed", range(40))
def test_recovers_records_around_random_corruption(level, seed):
    rng = random.Random(seed)
    payloads = [generate_text(i, rng.choice([1, 50, 5000])).encode() for i in range(6)]
    records = [encode_record(HEADERS, payload, level) for payload in payloads]
    corrupt_index = rng.randrange(6)
    start = rng.randrange(len(records[corrupt_index]) - 10)
    suffix = rng.choice([b"", records[corrupt_index][start + 9 :]])
    records[corrupt_index] = (
        records[corrupt_index][:start]
        + b"\n"
        + rng.randbytes(rng.choice([8, 20_000]))
        + suffix
    )

    entries = read(b"".join(records))
    recovered_payloads = [
        entry.payload for entry in entries if isinstance(entry, Record)
    ]
    assert (
        recovered_payloads == payloads[:corrupt_index] + payloads[corrupt_index + 1 :]
    )
    gaps = [entry[:2] for entry in entries if isinstance(entry, Gap)]
    assert gaps == [
        (sum(map(len, records[:corrupt_index])), len(records[corrupt_index]))
    ]


@pytest.mark.parametrize(
    "old, new, reason",
    [
        (
            b"Content-Length: 7",
            b"Content-Length: 70",
            "record does not end at its length",
        ),
        (b"Content-Length: 7", b"Content-Length: -7", "invalid content length"),
        (b"Content-Length: 7", b"Content-Length: 7000000", "record too large"),
        (b"payload", b"paylord", "digest mismatch"),
        (b"WARC-Date", b"WARC-Day", "mandatory header missing"),
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
    ],
)
def test_validation_failure_reports_gap_reason(old, new, reason):
    record = encode_record(HEADERS, b"payload", None)
    gap, valid_record = read(record.replace(old, new) + record)
    assert (gap.reason, valid_record.payload) == (reason, b"payload")


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:made-up>\r\nWARC-Date: 2026\r\nNote: a\r\n b\r\n"
    record += (
        b"WARC-Payload-Digest: sha1:%b\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
        % digest
    )
    single_member_entries = read(gzip.compress(record * 2))
    assert [
        (entry.headers["note"], entry.payload) for entry in single_member_entries
    ] == [("a b", b"body")] * 2
    assert [entry.payload for entry in read(encode_record(HEADERS, record, None))] == [
        record
    ]
    assert read(b"") == []


def test_edge_case_rows_round_trip(spark, tmp_path, either_plan):
    long_html = generate_text(1, 500_000)
    large_html = "é" * 50
    small_html = "x" * 99
    rows = [
        (5, "u\r\nv", large_html),
        (3, None, large_html),
        (None, "", large_html),
        (1, "u", small_html),
        (2, "u", small_html),
    ]
    rows += [
        (6, "u", None),
        (7, "u", ""),
        (8, "u", long_html),
        (8, "u", long_html),
        (9, "ü", "\r\n\r\nWARC/1.1\r\n"),
    ]
    make_df(spark, rows, PAGES_SCHEMA).withColumn("digest", F.lit(1)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if page_id in (5, None) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    actual = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_gaps_are_logged_and_later_records_recovered(spark, tmp_path):
    pages_df = make_df(
        spark,
        [
            (page_id, f"https://example.org/{page_id} x", generate_text(page_id, 200))
            for page_id in range(30)
        ],
        PAGES_SCHEMA,
    )
    assert (
        write_warc(pages_df, str(tmp_path / "a crawl"))
        .agg(F.sum("n_records"))
        .first()[0]
        == 30
    )
    corrupt_path = min((tmp_path / "a crawl").glob("*.warc.gz"))
    data = corrupt_path.read_bytes()
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")
    corrupt_path.write_bytes(data[:100] + b"noise" + data[100:-20])

    records_df, gaps_df = salvage_warc(
        spark, str(tmp_path / "a crawl"), str(tmp_path / "salvaged")
    )
    rows = records_df.collect()
    assert len(rows) == 28
    for row in rows:
        page_id = int(row.headers["page-id"])
        assert (row.url, row.payload.decode()) == (
            f"https://example.org/{page_id}%20x",
            generate_text(page_id, 200),
        )
    first_gap, last_gap = sorted(gaps_df.collect())
    assert (first_gap.offset, first_gap.gap_reason) == (0, "corrupt gzip member")
    assert (last_gap.offset + last_gap.length, last_gap.gap_reason) == (
        len(data) - 15,
        "truncated gzip member",
    )


def test_split_scan_matches_whole_file_scan(spark, tmp_path):
    def make_record(payload: bytes, level: int | None = None) -> bytes:
        return encode_record(HEADERS, payload, level)

    records = [
        make_record(generate_text(i, 150).encode(), (None, 6)[i % 2]) for i in range(12)
    ]
    wrapper_record = make_record(b"".join(records))
    noise = random.Random(0).randbytes(9000)
    archives = {
        "quoting.warc": b"".join([records[0], wrapper_record, *records[:6]]),
        "damaged.warc": b"".join(
            [noise[:5000], *records[:4], noise, *records[4:], records[0][:-9]]
        ),
        "noise.warc": noise,
        "small.warc.gz": records[1],
        "empty.warc": b"",
    }
    expected = []
    for name, data in archives.items():
        (tmp_path / name).write_bytes(data)
        expected += [
            (name, entry.offset, entry.length, entry[-1]) for entry in read(data)
        ]

    rows = (
        scan_warc(spark, str(tmp_path), split_bytes=4000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    actual = [
        (
            row.file.rpartition("/")[2],
            row.offset,
            row.length,
            row.gap_reason or row.payload,
        )
        for row in rows
    ]
    assert sorted(actual) == sorted(expected)
    assert len({row.task for row in rows if row.file.endswith("damaged.warc")}) > 1


def test_payload_digests_match_generated_pages(spark, medium_dir):
    pages = pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    expected = {
        page["page_id"]: hashlib.sha256(page["html"].encode()).hexdigest()
        for page in pages
    }
    assert {
        row.page_id: row.payload_digest
        for row in queries.archived_pages(spark, medium_dir).collect()
    } == expected


def test_empty_table(spark, tmp_path):
    assert (
        write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "crawl")).count()
        == 0
    )
    assert scan_warc(spark, str(tmp_path / "crawl")).count() == 0
