"""Test the generic operators against brute-force reference implementations."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadtally.operators.components import connected_components
from roadtally.operators.density import density_clusters
from roadtally.operators.joins import join_lookup
from roadtally.operators.latest import get_latest_rows
from roadtally.operators.layout import repartition_deterministically
from roadtally.operators.neighbours import nearest_neighbours
from roadtally.operators.quantiles import exact_quantiles
from roadtally.operators.running import OrderedGroups, RunningAggregate
from roadtally.sources.frames import create_small_dataframe
from tests.support import collect_by_key, physical_plan


def test_running_aggregates_match_brute_force(spark, either_plan):
    rng = random.Random(1)
    keys = ["hot"] * 60 + [None] * 25 + ["small"] * 2 + ["single"]
    rows = [
        {"key": key, "at": at, "value": rng.choice([None, None, rng.randint(-9, 9)])}
        for key, at in zip(keys, rng.sample(range(-200, 200), len(keys)))
    ]
    df = create_small_dataframe(spark, rows, "key string, at int, value int")
    value = F.col("value")
    result_df = OrderedGroups.measure(
        df, ["key"], ["at"], F.floor(F.col("at") / 16)
    ).with_running(
        df,
        total=RunningAggregate("sum", value),
        lowest=RunningAggregate("min", value),
        previous=RunningAggregate("nearest", value),
        following=RunningAggregate("nearest", value, ahead=True),
    )

    actual = collect_by_key(result_df, "at")
    assert len(actual) == len(rows)
    for row in rows:
        group = sorted(
            (r["at"], r["value"])
            for r in rows
            if r["key"] == row["key"] and r["value"] is not None
        )
        preceding = [value for at, value in group if at < row["at"]]
        following = [value for at, value in group if at > row["at"]]
        preceding_aggs = (
            (sum(preceding), min(preceding), preceding[-1])
            if preceding
            else (None, None, None)
        )
        assert actual[row["at"]] == (
            *row.values(),
            *preceding_aggs,
            following[0] if following else None,
        )


def test_rows_with_same_timestamp_are_distributed_across_tasks(
    spark, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(2002).selectExpr(
        "id", "if(id < 2000, NULL, 'quiet') AS name", "timestamp_seconds(0) AS at"
    )
    aggregates = {
        "before": RunningAggregate("sum", F.lit(1)),
        "next": RunningAggregate("nearest", F.col("id"), ahead=True),
    }
    result_df = OrderedGroups.measure(df, ["name"], ["at", "id"]).with_running(
        df, **aggregates
    )
    actual = result_df.withColumn("task", F.spark_partition_id()).collect()
    expected = {n: (n or None, n + 1) for n in range(1999)} | {
        1999: (1999, None),
        2000: (None, 2001),
        2001: (1, None),
    }
    assert {row.id: (row.before, row.next) for row in actual} == expected
    partition_ids = [row.task for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.6 * len(actual)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    facts_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN 7 WHEN id < 290 THEN id % 30 END AS key"
    )
    lookup_df = spark.range(20).selectExpr("id AS key", "concat('name ', id) AS name")
    joined_df = join_lookup(facts_df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert collect_by_key(joined_df, "id") == collect_by_key(
        facts_df.join(lookup_df, "key", how), "id"
    )


def test_skewed_key_is_distributed_across_tasks_when_lookup_is_large(
    spark, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", False)
    facts_df = spark.range(4000).selectExpr("id", "if(id % 10 < 9, 7, id) AS key")
    joined_df = join_lookup(
        facts_df, spark.range(4000).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert max(partition_sizes) < 4000 / 5


def test_quantiles_of_overlapping_subsets_match_numpy(spark, either_plan):
    rng = np.random.default_rng(2)
    groups = {
        "wide": rng.normal(0, 1e6, 501),
        "narrow": 1000 + rng.random(400) / 1000,
        "ties": rng.integers(-1, 2, 100).astype(float),
        "extremes": np.array([-1e300, 0.0, 5e-324, 1e300]),
        "single": np.array([7.0]),
    }
    rows = [
        {"key": key, "value": v, "number": n}
        for key, values in groups.items()
        for n, v in enumerate(values)
    ]
    df = create_small_dataframe(
        spark,
        [*rows, {"key": "only nulls"}, {"key": "wide"}],
        "key string, value double, number int",
    )
    probabilities = {"least": 0, "quarter": 0.25, "half": 0.5, "most": 1}

    actual = collect_by_key(
        exact_quantiles(
            df, ["key"], "value", probabilities, ["true", "number % 3 = 0"]
        ),
        "key",
        "subset",
    )
    assert len(actual) == 2 * len(groups)
    for (key, subset), row in actual.items():
        values = groups[key][:: (1, 3)[subset]]
        assert row.n_values == len(values)
        assert [row[name] for name in probabilities] == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-14
        )


def test_get_latest_rows_returns_entire_row_including_nulls(spark):
    rows = [
        {"key": 1, "at": 1, "value": "old"},
        {"key": 1, "at": 2},
        {"key": 1, "value": "undated"},
    ]
    latest_df = get_latest_rows(
        create_small_dataframe(spark, rows, "key int, at int, value string"),
        ["key"],
        ["at"],
        n=F.count("*"),
    )
    assert latest_df.collect() == [(1, 2, None, 3)]


def test_deterministic_repartition_is_independent_of_input_partitioning(spark):
    def collect_with_partition_ids(df):
        return (
            repartition_deterministically(df, "id")
            .withColumn("partition", F.spark_partition_id())
            .collect()
        )

    assert collect_with_partition_ids(
        spark.range(100, numPartitions=1)
    ) == collect_with_partition_ids(spark.range(99, -1, -1, numPartitions=7))


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((20, leaf) for leaf in range(5, 15)), (50, 50)]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(chain, 100) | dict.fromkeys(
        [20, *range(5, 15)], 5
    ) | {50: 50}


@pytest.mark.parametrize("radius", [30.5, 5])
def test_density_clusters_match_pairwise_dbscan(spark, radius):
    rng = np.random.default_rng(4)
    int_radius = int(radius)
    points = np.vstack(
        [
            rng.integers(-9 * int_radius, 9 * int_radius, (400, 2)),
            [[10**12, -(10**12)]] * 200,
            [[10**6 + step * int_radius, 0] for step in range(8) for _ in range(2)],
            [[10**6 + 8 * int_radius + 1, 0]],
        ]
    )
    ids = rng.permutation(len(points))

    adjacency = ((points[:, None] - points[None]).astype(float) ** 2).sum(
        axis=2
    ) <= radius**2
    is_core = adjacency.sum(axis=1) >= 5
    labels, previous_labels = np.where(is_core, ids, np.inf), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency & is_core, labels, np.inf).min(axis=1),
            labels,
        )
    roles = np.where(is_core, "core", np.where(np.isfinite(labels), "border", "noise"))
    expected = zip(
        ids,
        adjacency.sum(axis=1),
        roles,
        (int(label) if np.isfinite(label) else None for label in labels),
    )

    df = spark.createDataFrame(
        pd.DataFrame({"id": ids, "x": points[:, 0], "y": points[:, 1]})
    )
    assert set(roles) == {"core", "border", "noise"}
    assert sorted(density_clusters(df, radius, 5).collect()) == sorted(expected)


def compute_neighbours(spark, vectors: np.ndarray) -> pd.DataFrame:
    records = (
        {"id": vector_id, "vector": vector} for vector_id, vector in enumerate(vectors)
    )
    neighbours_df = nearest_neighbours(
        create_small_dataframe(spark, records, "id bigint, vector array<double>"), 5
    )
    return neighbours_df.toArrow().to_pandas().sort_values(["id", "neighbour_rank"])


def test_nearest_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(5)
    cluster = rng.normal(1, 0.03, (8000, 12))
    duplicates = np.ones((4000, 12))
    outliers = rng.random((30, 12)) * 9
    vectors = np.vstack([cluster, duplicates, outliers])
    neighbours = compute_neighbours(spark, vectors)

    assert neighbours.neighbour_rank.tolist() == [1, 2, 3, 4, 5] * len(vectors)
    assert (
        neighbours.id != neighbours.neighbour_id
    ).all() and not neighbours.duplicated(["id", "neighbour_id"]).any()
    assert neighbours.equals(neighbours.sort_values(["id", "distance", "neighbour_id"]))
    np.testing.assert_allclose(
        neighbours.distance,
        np.linalg.norm(
            vectors[neighbours.id] - vectors[neighbours.neighbour_id], axis=1
        ),
    )
    query_ids = range(0, len(vectors), 20)
    kth_distances = [
        np.sort(np.linalg.norm(vectors - vectors[query_id], axis=1))[5]
        for query_id in query_ids
    ]
    assert (
        np.mean(
            neighbours.distance.to_numpy().reshape(-1, 5)[query_ids]
            <= np.c_[kth_distances] + 1e-9
        )
        > 0.97
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_nearest_neighbours_returns_all_pairs_for_fewer_than_k_points(spark, count):
    assert len(compute_neighbours(spark, np.eye(12)[:count])) == count * max(
        count - 1, 0
    )
