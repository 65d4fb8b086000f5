"""Tests that training uses few partitions, since Spark ML's network traffic grows with the partition count."""

from roadtally.ml.preparation import TrainingSample
from roadtally.ml.trees import TreeSettings, fit_trees
from roadtally.operators.layout import repartition_deterministically


def test_partition_count_grows_slowly_with_row_count(spark):
    row_counts = [100, 17_000, 200_000, 2_000_000]
    assert [
        repartition_deterministically(
            spark.range(num_rows), "id"
        ).rdd.getNumPartitions()
        for num_rows in row_counts
    ] == [3, 5, 6, 7]


def test_random_forest_does_not_cache_node_ids(spark):
    train_df = spark.range(30).selectExpr(
        "id AS station_id", "double(id) AS adt_jan", "double(2 * id) AS adt_oct"
    )
    model = fit_trees(
        train_df,
        TrainingSample("adt_oct", "true", 30, {"adt_jan": 14.5}, 29.0),
        TreeSettings(2, 2),
        seed=1,
    )
    assert not model.ensemble.getCacheNodeIds()
