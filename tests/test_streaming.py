"""Test that streaming jobs produce the same tables regardless of input order, batching and restarts."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from roadtally.ingest import jobs as ingest
from roadtally.marts import tables
from roadtally.marts.features import feature_matrix
from roadtally.operators.limits import BROADCAST_BYTES
from roadtally.sources.warehouse import Warehouse
from roadtally.streaming import jobs, monitors, values
from roadtally.streaming.runner import TriggerOptions
from tests.samples import (
    HEADER,
    NOTES_HEADER_LINES,
    TITLE_LINES,
    make_message,
    station,
    table,
)
from tests.support import assert_same_rows, collect_by_key, rows_moved

ONE_FILE_PER_BATCH = TriggerOptions(files_per_batch=1)


class IncrementalSource:
    """A copy of a data directory in which one table arrives incrementally, one file at a time."""

    def __init__(self, data_dir: str, source_dir: Path, name: str):
        self.folder = str(source_dir)
        self.arrivals = source_dir / f"{name}.parquet"
        self.rows = pq.read_table(f"{data_dir}/{name}.parquet")
        self.arrivals.mkdir(parents=True)
        for static_table in ("annual_results", "bulletin_lines"):
            shutil.copy(f"{data_dir}/{static_table}.parquet", source_dir)

    def shuffled_pieces(self, num_batches: int) -> list[pa.Table]:
        permutation = np.random.default_rng(7).permutation(self.rows.num_rows)
        return [
            self.rows.take(indices)
            for indices in np.array_split(permutation, num_batches)
        ]

    def deliver(self, rows: pa.Table | list[dict]) -> None:
        batch = (
            rows
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(rows, self.rows.schema)
        )
        pq.write_table(
            batch, self.arrivals / f"{len(list(self.arrivals.iterdir()))}.parquet"
        )


def run_with_crash_and_restart(
    spark, job, source: IncrementalSource, warehouse: Warehouse, monkeypatch
):
    """Run three micro-batches, failing the second right after its first table commit so the restart replays it."""
    publish_view = Warehouse.publish_view

    def commit_then_fail(*args, **kwargs):
        publish_view(*args, **kwargs)
        if "parts" in kwargs:
            raise OSError("made-up crash")

    *initial_batches, final_batch = source.shuffled_pieces(3)
    for batch in initial_batches:
        source.deliver(batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Warehouse, "publish_view", commit_then_fail)
        job(spark, source.folder, warehouse.root, pace=ONE_FILE_PER_BATCH)
    source.deliver(final_batch)
    return job(spark, source.folder, warehouse.root, pace=ONE_FILE_PER_BATCH)


def write_inputs(spark, input_dir: Path, **inputs: list[dict]) -> str:
    for name, rows in inputs.items():
        table(spark, name, rows).write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def test_validation_shuffles_messages_once_regardless_of_station_count(
    spark, tmp_path, warehouse, configure
):
    configure(BROADCAST_BYTES.key, 1_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    feed = [
        make_message(reading_id, reading_id % 32, 1.0, day=1)
        for reading_id in range(3_200)
    ]
    input_dir = write_inputs(
        spark, tmp_path, annual_results=list(map(station, range(30))), monthly_feed=feed
    )
    with rows_moved(spark) as row_metrics:
        counts_df = jobs.stream_feed_validation(spark, input_dir, warehouse.root)
    assert dict(counts_df.select("verdict", "n_messages").collect()) == {
        "accepted": 3_000,
        "unknown_station": 200,
    }
    assert len(feed) <= row_metrics["shuffled"] < 1.5 * len(feed)


@pytest.mark.parametrize(
    "limit",
    [100_000, 1_000, -1],
    ids=["known broadcast", "unknown broadcast", "no broadcast"],
)
def test_validation_handles_null_keys_duplicates_and_empty_batch(
    spark, tmp_path, warehouse, configure, limit
):
    configure(BROADCAST_BYTES.key, limit)
    annual_rows = [*map(station, [1, None, *range(30)]), station(40, metric="AWT")]
    input_dir = write_inputs(
        spark, tmp_path, annual_results=annual_rows, monthly_feed=[]
    )
    assert jobs.stream_feed_validation(spark, input_dir, warehouse.root).isEmpty()

    feed = [
        make_message(reading_id, station_id, None, day=1)
        for reading_id, station_id in enumerate([1, None, 40, 41])
    ] * 2
    feed += [
        make_message(4, 41, 1.0, day=1, month_num=13),
        make_message(5, 1, 1.0, day=1, month_num=None, metric_type=None),
    ]
    table(spark, "monthly_feed", feed).write.parquet(
        f"{input_dir}/monthly_feed.parquet", mode="append"
    )
    jobs.stream_feed_validation(spark, input_dir, warehouse.root)
    assert set(
        collect_by_key(warehouse.read(monitors.ACCEPTED_TABLE), "reading_id")
    ) == {0, 5}
    verdicts = {
        key: row.verdict
        for key, row in collect_by_key(
            warehouse.read(monitors.QUARANTINE_TABLE), "reading_id"
        ).items()
    }
    assert verdicts == dict.fromkeys([1, 2, 3], "unknown_station") | {4: "bad_month"}


def test_plain_csv_files_are_ingested_incrementally(spark, tmp_path, warehouse):
    (tmp_path / "in/office").mkdir(parents=True)
    for edition, name in enumerate(["FIRST", "GENÈVE"]):
        text = "\n".join([*TITLE_LINES, HEADER, f"001,{name},,GE,A 1,ADT,5"])
        (tmp_path / f"in/office/annual_{edition}.csv").write_bytes(
            text.encode("latin-1")
        )
        result_df = jobs.stream_bulletin_ingest(
            spark, str(tmp_path / "in"), warehouse.root
        )
        assert result_df.select("station_name", "n_files").collect() == [
            (name, edition + 1)
        ]


@pytest.mark.parametrize(
    "steps",
    [
        (
            ingest.load_raw_layer,
            jobs.stream_bulletin_ingest,
            ingest.merge_bulletin_deliveries,
        ),
        (
            ingest.merge_bulletin_deliveries,
            jobs.stream_bulletin_ingest,
            ingest.load_raw_layer,
        ),
    ],
)
def test_load_merge_and_stream_share_the_raw_tables(spark, tmp_path, warehouse, steps):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "classes.csv").write_text("\n".join([*TITLE_LINES, HEADER]))
    (input_dir / "notes.csv").write_text("\n".join(NOTES_HEADER_LINES))
    for edition, step in enumerate([ingest.load_raw_layer, *steps], start=1):
        rows = [
            f"{station_id},EDITION {edition},,GE,A 1,ADT,5"
            for station_id in (0, edition)
        ]
        (input_dir / f"annual_{edition}.csv").write_text(
            "\n".join([*TITLE_LINES, HEADER, *rows])
        )
        os.utime(input_dir / f"annual_{edition}.csv", (edition, edition))
        step(spark, str(input_dir), warehouse.root)
        table_df = tables.build_stations(warehouse)
        view_df = tables.build_stations(warehouse, as_view=True)
        assert_same_rows(view_df, table_df)
        expected = {
            (station_id, f"EDITION {station_id or edition}")
            for station_id in range(edition + 1)
        }
        assert set(table_df.select("station_id", "station_name").collect()) == expected


@pytest.mark.parametrize(
    ("job", "derived", "key"),
    [
        (jobs.stream_silent_stations, monitors.STATION_SILENCES_TABLE, ["station_id"]),
        (
            jobs.stream_canton_monthly,
            values.BUCKET_MONTHS_TABLE,
            ["bucket", "month_num"],
        ),
    ],
)
def test_single_station_batch_recomputes_only_one_key(
    spark, small_dir, tmp_path, warehouse, features, job, derived, key
):
    source = IncrementalSource(small_dir, tmp_path / "in", "monthly_feed")
    assert job(spark, source.folder, warehouse.root).count() == 0
    source.deliver(source.rows)
    job(spark, source.folder, warehouse.root)
    source.deliver([make_message(-1, features.first().station_id, 1.0, day=100)])
    job(spark, source.folder, warehouse.root)
    part_paths = [
        f"{warehouse.folder(derived).path}/{part}"
        for part in warehouse.current(derived).details["parts"]
    ]
    full_key_count, incremental_key_count = (
        spark.read.parquet(path).select(key).distinct().count()
        for path in part_paths[-2:]
    )
    assert full_key_count > 20 and incremental_key_count == 1


def test_streams_without_input_return_empty_tables(
    spark, small_dir, tmp_path, warehouse
):
    source = IncrementalSource(small_dir, tmp_path / "in", "monthly_feed")
    (tmp_path / "no files").mkdir()
    assert (
        jobs.stream_bulletin_ingest(
            spark, str(tmp_path / "no files"), warehouse.root
        ).count()
        == 0
    )
    for job in (
        jobs.stream_feed_upsert,
        jobs.stream_feed_validation,
        jobs.stream_projection_monitor,
    ):
        assert job(spark, source.folder, warehouse.root).count() == 0
