"""Test sparse joins, where few fact rows match a lookup row."""

import pytest
from roadtally.operators.joins import join_sparse
from roadtally.operators.limits import BROADCAST_BYTES
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize(
    ("limit", "method"), [(2_000, "ShuffledHashJoin"), (200, "SortMergeJoin")]
)
def test_join_without_hot_keys_uses_sort_merge_only_if_lookup_partitions_are_large(
    spark, as_if_large, configure, limit, method
):
    configure(BROADCAST_BYTES.key, limit)
    facts_df = spark.range(2_000).selectExpr("nullif(id % 900, 7) AS key", "id")
    lookup_df = spark.range(120).selectExpr(
        "nullif(id % 100, 3) * 11 AS key", "id AS label"
    )
    joined_df = join_sparse(facts_df, lookup_df, ["key"], [], "left")
    assert method in physical_plan(joined_df)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))
