"""Tests that token files store exactly the token IDs produced by the tokenizers library."""

import io
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadtally.llm import queries
from roadtally.llm.planes import CorruptChunkError, pack_chunk, read_chunk
from roadtally.llm.token_files import StorageLayout, read_tokens, write_tokens
from roadtally.llm.tokenizing import BatchEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "a",
    "The",
    "'s",
    "'",
    "7",
    ".",
    "é",
    "😀",
    "<|endoftext|>",
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    encoder = BatchEncoder(Path(tokenizer_path(name)).read_text())
    reference = Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("largest", [0, 1, 255, 50_256, 2**32 - 1])
def test_planes_round_trip(plane_bits, largest):
    ids = np.append(np.random.default_rng(0).integers(largest + 1, size=1002), largest)
    assert (
        read_chunk(io.BytesIO(pack_chunk(ids, plane_bits, 3))).tolist() == ids.tolist()
    )


def test_chunk_compresses_below_two_bytes_per_id_and_detects_corruption(encode):
    ids = np.array(encode(generate_text(0, 20_000)))
    chunk = pack_chunk(ids, 8, 3)
    assert len(chunk) < 1.6 * len(ids)
    for corrupt_chunk in (
        chunk[:-5],
        chunk[:2000] + bytes(8) + chunk[2008:],
        b"XXXX" + chunk[4:],
    ):
        with pytest.raises(CorruptChunkError):
            read_chunk(io.BytesIO(corrupt_chunk))


@pytest.mark.parametrize(
    "layout", [StorageLayout("bit", 64), StorageLayout("byte", 1000)]
)
def test_edge_case_rows_round_trip_across_shards_and_chunks(
    spark, configure, tmp_path, encode, layout
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(key * 7 - 100, generate_text(key, key * 3)) for key in range(40)] + list(
        enumerate(EDGE_CASE_TEXTS, 1000)
    )
    rows += [
        (None, "no id"),
        (2, "twice"),
        (2, "twice"),
        (2, "and another"),
        (3, generate_text(9, 20_000)),
    ]
    path = str(tmp_path / "token files")
    write_tokens(
        make_df(spark, rows).withColumn("start", F.lit("clash")),
        path,
        tokenizer_path(),
        7,
        layout,
    )

    stored_rows = sorted(read_tokens(spark, path).collect(), key=lambda row: row.start)
    offset = 0
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    for row, (doc_id, text) in zip(stored_rows, sorted_rows, strict=True):
        ids = [*encode(text), 7]
        assert tuple(row) == (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        offset += len(ids)
    assert len(list((tmp_path / "token files" / "shards").iterdir())) > 1
    filtered_rows = sorted(read_tokens(spark, path, doc_ids=(3, 20)).collect())
    assert filtered_rows == [row for row in stored_rows if row.doc_id in range(3, 21)]
    with pytest.raises(FileExistsError):
        write_tokens(make_df(spark, rows), path, tokenizer_path())


def test_token_positions_match_reference_on_generated_corpus(
    spark, medium_dir, texts, encode
):
    expected, offset = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, queries.token_positions(spark, medium_dir).collect()))
        == expected
    )


def test_empty_table(spark, tmp_path):
    assert (
        queries.tokenize_and_verify(
            make_df(spark, []), str(tmp_path / "tokens")
        ).count()
        == 0
    )


def test_words_are_cached_once_regardless_of_context(encode):
    words = [f"word{i}" for i in range(30)]
    cyrillic_words = [chr(0x430 + i) * 3 for i in range(30)]
    texts = [
        f"{first}{punctuation}\n{second}"
        for first in words
        for second in words
        for punctuation in ".,?"
    ]
    texts += [
        f"{first} {second}" for first in cyrillic_words for second in cyrillic_words
    ]
    encoder = BatchEncoder(Path(tokenizer_path()).read_text())
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )
    assert len(encoder.known_pieces) == len(words) + len(".,?\n") + 2 * len(
        cyrillic_words
    )


def test_caching_new_words_does_not_copy_existing_entries(encode):
    texts = [" ".join(f"w{batch}x{i}" for i in range(20_000)) for batch in range(9)]
    encoder = BatchEncoder(Path(tokenizer_path()).read_text())
    for text in texts:
        encoder.encode(pa.array([text.encode()]))
    cached_arrays = (encoder.known_pieces, encoder.known_ids)
    bytes_before = pa.total_allocated_bytes()
    mixed_text = " ".join(
        f"w{batch}x{7 * batch + 1} new{batch}" for batch in reversed(range(9))
    )
    assert encoder.encode(pa.array([mixed_text.encode()]))[0].tolist() == encode(
        mixed_text
    )
    assert (
        pa.total_allocated_bytes() - bytes_before
        < sum(array.nbytes for array in cached_arrays) / 4
    )


def test_large_shard_is_encoded_in_small_batches_and_releases_memory(
    spark, configure, monkeypatch, tmp_path
):
    log_path = tmp_path / "calls"

    def log_call(call: object) -> None:
        with log_path.open("a") as stream:
            print(call, file=stream)

    class SpyEncoder(BatchEncoder):
        def encode(self, texts):
            log_call(texts.get_total_buffer_size())
            return super().encode(texts)

    monkeypatch.setattr("roadtally.llm.token_files.BatchEncoder", SpyEncoder)
    monkeypatch.setattr(
        "roadtally.llm.token_files.release_freed_memory",
        lambda: log_call("release"),
        raising=False,
    )
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    docs_df = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.lit(generate_text(0, 1500)).alias("text")
    )
    write_tokens(docs_df, str(tmp_path / "tokens"), tokenizer_path())

    calls = log_path.read_text().split()
    batch_sizes = [int(call) for call in calls if call != "release"]
    assert sum(batch_sizes) > 8 << 20 and max(batch_sizes) < 3 << 20
    assert calls[::2] == ["release"] * (len(batch_sizes) + 1)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "32m"
