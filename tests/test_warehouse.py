"""Test overwriting, appending to and upserting into warehouse tables."""

import pytest
from pyspark.sql import functions as F

from roadtally.sources import files
from roadtally.sources.frames import create_small_dataframe
from roadtally.sources.schemas import SchemaError
from roadtally.sources.scratch import new_scratch_path
from roadtally.sources.warehouse import MissingTableError, Warehouse
from tests.samples import note, table
from tests.support import assert_same_rows, rows_moved


def test_overwrite_does_not_affect_existing_readers(spark, warehouse):
    first_df = warehouse.publish("demo.numbers", spark.range(3))
    first_path = warehouse.current("demo.numbers").path
    warehouse.publish("demo.numbers", spark.range(5))
    assert (
        first_df.count(),
        warehouse.read("demo.numbers").count(),
        warehouse.row_count("demo.numbers"),
    ) == (3, 5, 5)
    assert spark.table("demo.numbers").count() == 5
    assert warehouse.superseded_paths() == [first_path]


@pytest.mark.parametrize(
    "layout",
    [{}, {"partition_by": ["kind"]}, {"file_format": "csv"}, {"file_format": "json"}],
)
@pytest.mark.parametrize(
    ("kept", "count"), [("true", 12), ("id % 20 = 19", 0), ("false", 0)]
)
def test_row_count_handles_nulls_duplicates_and_empty_input_without_rereading(
    spark, warehouse, layout, kept, count
):
    numbers_df = (
        create_small_dataframe(spark, ({"id": i} for i in range(12)), "id int")
        .filter(kept)
        .repartition(3)
    )
    df = numbers_df.selectExpr(
        "if(id % 2 = 0, 'even', NULL) AS kind", "nullif(id % 3, 0) AS value"
    )
    with rows_moved(spark) as row_metrics:
        stored_df = warehouse.publish("demo.counted", df, **layout)
    assert warehouse.row_count("demo.counted") == stored_df.count() == count
    assert row_metrics["read"] == 0


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    warehouse.publish("demo.numbers", spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('made-up failure'), id) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.publish("demo.numbers", failing_df)
    assert (
        warehouse.read("demo.numbers").count()
        == spark.table("demo.numbers").count()
        == 3
    )
    assert warehouse.publish("demo.numbers", spark.range(4)).count() == 4


def test_schema_mismatch_is_rejected_before_writing(spark, warehouse):
    notes_df = table(spark, "station_notes", [note(1, "", "")])
    expected_error = (
        "station_id should be bigint but is int; notes should be string but is absent"
    )
    with pytest.raises(SchemaError, match=expected_error):
        warehouse.publish(
            "raw.station_notes",
            notes_df.withColumn("station_id", F.lit(1)).drop("notes"),
        )
    assert not files.exists(spark, warehouse.root)


def test_raw_tables_are_read_from_data_dir_only_if_present(
    spark, warehouse, small_dir, tmp_path
):
    warehouse.publish(
        "raw.station_notes", table(spark, "station_notes", [note(1, "", "")])
    )
    assert (
        Warehouse.open(spark, warehouse.root, str(tmp_path))
        .read("raw.station_notes")
        .count()
        == 1
    )
    assert (
        Warehouse.open(spark, warehouse.root, small_dir)
        .read("raw.station_notes")
        .count()
        > 1
    )


def test_require_error_lists_missing_tables(warehouse):
    with pytest.raises(MissingTableError, match="mart.a, mart.b not found"):
        warehouse.require("mart.a", "mart.b")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_edge_case_strings_round_trip_in_every_format(spark, warehouse, file_format):
    texts = [
        "Neuchâtel – é",
        'a "b", c',
        " padded ",
        "two\nlines",
        "back\\slash\\",
        "",
        None,
        "null",
    ]
    records = (
        {"text": text, "value": n / 3 or None, "flag": n % 2 == 0}
        for n, text in enumerate(texts)
    )
    df = create_small_dataframe(
        spark, records, "text string, value double, flag boolean"
    )
    assert_same_rows(warehouse.publish("demo.texts", df, file_format), df, tolerance=0)
    assert_same_rows(spark.table("demo.texts"), df, tolerance=0)


def test_scratch_runs_use_checkpoint_dir_and_scratch_schemas(spark):
    Warehouse.open(spark).publish("trial.numbers", spark.range(1))
    assert spark.catalog.tableExists(
        "scratch_trial.numbers"
    ) and not spark.catalog.tableExists("trial.numbers")
    assert new_scratch_path(spark).startswith(spark.sparkContext.getCheckpointDir())


def test_managed_table_of_the_same_name_is_not_dropped(spark, warehouse):
    spark.sql("CREATE SCHEMA IF NOT EXISTS theirs")
    spark.range(2).write.saveAsTable("theirs.numbers")
    with pytest.raises(FileExistsError, match="managed"):
        warehouse.publish("theirs.numbers", spark.range(1))
    assert spark.table("theirs.numbers").count() == 2


def test_overwrite_never_drops_catalog_entry(spark, warehouse, monkeypatch):
    warehouse.publish("demo.steady", spark.range(3))
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    assert spark.table("demo.steady").count() == 3
    warehouse.publish("demo.steady", spark.range(5))
    assert [statement.split()[0] for statement in statements] == [
        "ALTER"
    ] and spark.table("demo.steady").count() == 5
