"""Tests for parsing delivered files and loading the raw layer."""

import shutil
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadtally.definitions import build_sql_definition
from roadtally.functions.cells import parse_reading_sql, trim_sql
from roadtally.ingest import editions, jobs, loading, parsing
from roadtally.sources.deliveries import Deliveries, MissingDeliveryError
from roadtally.sources.frames import create_small_dataframe
from roadtally.sources.scratch import materialize
from tests import awkward
from tests.samples import (
    HEADER,
    YEAR_START,
    NOTES_HEADER_LINES,
    TITLE_LINES,
    station,
    table,
)
from tests.support import assert_same_rows, collect_by_key, run_sql


def write_csv(path: Path, lines: list[str], newline: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(newline.join(lines).encode("latin-1"))


def test_parse_reading_accepts_only_decimals_with_optional_commas(spark):
    valid_cells = {
        "97,662": 97662.0,
        "  15,106\xa0": 15106.0,
        "0": 0.0,
        "-1,000.25": -1000.25,
        "+3": 3.0,
    }
    invalid_cells = [
        "",
        "-",
        "N/A",
        "7 100",
        "7'100",
        "7,100*",
        "1e3",
        "1.5d",
        "NaN",
        ".5",
        "5.",
        "1_000",
        None,
    ]
    cells_df = create_small_dataframe(
        spark,
        ({"cell": cell} for cell in [*valid_cells, *invalid_cells]),
        "cell string",
    )
    parsed_df = cells_df.selectExpr("cell", parse_reading_sql(trim_sql("cell")))
    assert dict(parsed_df.collect()) == valid_cells | dict.fromkeys(invalid_cells)


def test_parser_forward_fills_station_fields_and_maps_columns_by_header(
    spark, tmp_path
):
    write_csv(tmp_path / "Annual 2025.csv", awkward.MESSY_BULLETIN, "\r\n")
    deliveries = Deliveries(spark, str(tmp_path))
    parsed_df = parsing.parse_bulletin_rows(
        deliveries.lines(deliveries.of_kind("annual"))
    ).orderBy("line_no")
    columns = [
        "station_id",
        "station_name",
        "canton",
        "road",
        "metric_type",
        "adt_01",
        "adt_02",
        "adt_05",
        "annual_avg",
    ]
    assert parsed_df.select(columns).collect() == [
        (9000001, 'CHÂTEAU "D\'OEX", 7', "VD", "A 9", "ADT", 3.5, None, 2500.0, 1000.0),
        (9000001, 'CHÂTEAU "D\'OEX", 7', "VD", "A 9", "AWT", None, None, None, None),
        (9000002, "DROPPED LINE", "GE", "A 9", "ADT", -7.0, None, None, None),
        (9000003, "NO CANTON", "GE", "A 9", "ADT", None, None, None, None),
        (9000003, "", "", "A 9", "AWT", None, None, None, 1.0),
        (9000003, "", "", "A 9", "ADT Sa", None, None, None, None),
        (9000004, "#HASH", "BE", "H 1", "ADT", None, None, None, 1.0),
        (9000004, "#HASH", "BE", "H 1", "ADT", None, None, None, 2.0),
    ]


def test_multi_split_csv_read_matches_archive(
    spark, small_dir, tmp_path, configure, either_plan
):
    shutil.copy(f"{small_dir}/bulletin_files.parquet", tmp_path)
    file_names = {
        row["file_id"]: row["file_name"]
        for row in pq.read_table(tmp_path / "bulletin_files.parquet").to_pylist()
    }
    archive = (
        pq.read_table(f"{small_dir}/bulletin_lines.parquet")
        .sort_by("line_no")
        .sort_by("file_id")
    )
    for file_id, lines in groupby(
        archive.to_pylist(), key=lambda line: line["file_id"]
    ):
        write_csv(
            tmp_path / file_names[file_id],
            [*(line["line_bytes"].decode("latin-1") for line in lines), ""],
        )
    configure("spark.sql.files.maxPartitionBytes", 2000)

    deliveries = Deliveries(spark, str(tmp_path))
    lines_df = deliveries.lines(deliveries.files()).select(*archive.column_names)
    # Simulate executor loss, which also changes the split size.
    configure("spark.sql.files.maxPartitionBytes", 3000)
    assert_same_rows(lines_df, archive)


def test_file_kind_is_inferred_from_name_without_manifest(spark, tmp_path):
    expected_kinds = {
        "Annual_2025.csv": "annual",
        "north + east/Annual stations with classes.csv": "classes",
        "north + east/Annual station 100%.CSV": "notes",
        "stations/legend.csv": "legend",
        "notes/readme.csv": "unknown",
    }
    input_dir = tmp_path / "in box"
    for name in expected_kinds:
        write_csv(input_dir / name, TITLE_LINES)
    deliveries = Deliveries(spark, f"{input_dir}/")

    files = collect_by_key(deliveries.files(), "file_name")
    assert {name: row.kind for name, row in files.items()} == expected_kinds
    assert {row.office for row in files.values()} == {
        "",
        "north + east",
        "stations",
        "notes",
    }
    assert deliveries.lines(deliveries.files()).count() == len(expected_kinds) * len(
        TITLE_LINES
    )


def test_load_fails_before_writing_when_file_kind_is_missing(spark, tmp_path):
    write_csv(tmp_path / "in/annual.csv", [*TITLE_LINES, HEADER, "1,A,,VD,A 1,ADT,5"])
    with pytest.raises(MissingDeliveryError, match="'classes', 'notes'"):
        jobs.load_raw_layer(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    with pytest.raises(MissingDeliveryError, match="does not exist"):
        jobs.load_raw_layer(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_reload_overwrites_and_downstream_reads_only_latest_rows(
    spark, tmp_path, warehouse
):
    write_csv(
        tmp_path / "in/annual.csv",
        [*TITLE_LINES, HEADER, "1,OLD,,VD,A 1,ADT,5", "1,NEW,,VD,A 1,ADT" + ",6" * 12],
    )
    write_csv(tmp_path / "in/classes.csv", [*TITLE_LINES, HEADER])
    write_csv(
        tmp_path / "in/notes.csv",
        [*NOTES_HEADER_LINES, "2,B,,01.01.2025,02.01.2025,No data", "x,C,,,,No data"],
    )
    for _ in range(2):
        assert jobs.load_raw_layer(
            spark, str(tmp_path / "in"), warehouse.root
        ).collect() == [(2, 0, 2, 1, 1, 1, 1)]
    assert spark.table("raw.annual_results").count() == 2
    assert [
        row.station_name for row in loading.current_bulletin(warehouse).collect()
    ] == ["NEW"]


def test_upsert_is_order_independent_and_idempotent(spark):
    def make_edition(file_id: int, *station_ids: int):
        rows = [
            station(station_id, station_name=f"file {file_id}")
            for station_id in station_ids
        ]
        provenance_exprs = (
            f"TIMESTAMP '{YEAR_START}' AS delivered_at",
            f"{file_id}L AS file_id",
            "7L AS line_no",
        )
        return table(spark, "annual_results", rows).selectExpr("*", *provenance_exprs)

    older_df = make_edition(1, 2, 3, 4)
    newer_df = make_edition(2, 2, 3)
    for batches in ([older_df, newer_df], [newer_df, older_df, newer_df, older_df]):
        target_df = table(spark, "annual_results", [station(1), station(1), station(2)])
        for source_df in batches:
            target_df = materialize(editions.upsert_rows(target_df, source_df))
        assert sorted(
            target_df.select("station_id", "station_name", "merge_action").collect()
        ) == [
            (1, "STATION 1", "kept"),
            (2, "file 2", "updated"),
            (3, "file 2", "inserted"),
            (4, "file 1", "inserted"),
        ]


def test_merge_bulletin_deliveries_is_idempotent(spark, small_dir, warehouse):
    jobs.merge_bulletin_deliveries(spark, small_dir, warehouse.root)
    rerun_df = jobs.merge_bulletin_deliveries(spark, small_dir, warehouse.root)
    assert_same_rows(
        rerun_df, run_sql(build_sql_definition("merged_bulletin"), small_dir)
    )
