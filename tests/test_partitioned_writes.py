"""Test that partitioned writes do not buffer all of a task's rows in memory."""

from pathlib import Path

from pyspark.sql import functions as F

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_output_files_are_opened_before_task_input_is_exhausted(
    spark, warehouse, tmp_path
):
    output_dir = str(tmp_path)
    original_max_writers = spark.conf.get(MAX_WRITERS_CONF)

    def generate_rows_with_file_count(_):
        for batch in range(2):
            file_count = len(list(Path(output_dir).rglob("part-*.parquet")))
            yield from (
                (i % 3, batch, file_count, f"{i:0500d}")
                for i in range(3 if batch else 60_000)
            )

    rdd = spark.sparkContext.parallelize([0], 1).flatMap(generate_rows_with_file_count)
    df = spark.createDataFrame(rdd, "kind int, batch int, begun int, padding string")
    stored_df = warehouse.publish("trial.kinds", df, partition_by=["kind"])
    assert stored_df.agg(F.count("*"), F.max("begun")).first() == (60_003, 3)
    assert spark.conf.get(MAX_WRITERS_CONF) == original_max_writers
