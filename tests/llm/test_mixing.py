"""Tests for mixing sources to their exact word budgets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadtally.llm import queries
from roadtally.llm.mixing import MixConfig, mix_corpus, plan_mix
from roadtally.llm.prefix_sums import with_exclusive_prefix_sum
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, generate_text

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def sum_by_source(rows, value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


def test_prefix_sums_carry_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(
        spark,
        [("hot" if key % 5 else f"cold{key % 3}", key) for key in range(200)],
        "group string, key long",
    )
    rows = with_exclusive_prefix_sum(
        df, ["group"], ["key"], F.col("key"), "before"
    ).collect()
    assert len(rows) == 200
    for row in rows:
        assert row.before == sum(
            other.key
            for other in rows
            if other.group == row.group and other.key < row.key
        )


def test_generated_corpus_meets_every_target(spark, medium_dir, texts):
    plan = queries.source_mix(spark, medium_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        key: len(brute_force.words(text)) for key, text in texts.items()
    }
    sizes = sum_by_source(plan, lambda row: row.size)
    sampled_words = sum_by_source(plan, lambda row: row.taken)
    targets = brute_force.compute_mixture_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5, 2
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 2 * row.size
        )
    assert max(sum_by_source(plan, lambda row: row.taken % row.size > 0).values()) == 1


def test_edge_case_rows_and_skewed_source(spark, either_plan):
    rows = [
        (
            key,
            "hot" if key % 3 else [None, "Z", "é"][key % 9 // 3],
            generate_text(key, 5 + key % 40),
        )
        for key in range(90)
    ]
    rows += [(None, "Z", text) for text in EDGE_CASE_TEXTS] + [
        (500, "mute", None),
        (501, "hot", generate_text(1, 30_000)),
        rows[0],
    ]
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"size": F.lit("clash"), "key": F.lit(7), "rest": F.lit(8)}
    )
    plan = plan_mix(docs, queries.TRAINING_MIX).collect()
    assert len(plan) == len(rows) and {(row.key, row.rest) for row in plan} == {(7, 8)}
    sizes = sum_by_source(plan, lambda row: len(brute_force.words(row.text)))
    targets = brute_force.compute_mixture_targets(
        sizes, {"Z": 5, "hot": 2, "mute": 1, "é": 5, None: 2}, 1.5, 2
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(sum_by_source(plan, lambda row: row.taken)) == pytest.approx(
        targets, abs=0.5
    )


def test_mix_repeats_epochs_and_truncates_last_document(spark):
    rows = [(key, "abc"[key % 3], "  " + generate_text(key, 30)) for key in range(30)]
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumn("row", F.lit(1))
    config = MixConfig({"a": 5.7, "b": 1}, max_epochs=3)
    mixed = mix_corpus(docs, config).collect()
    assert sum_by_source(mixed, lambda row: len(brute_force.words(row.text))) == {
        "a": 766,
        "b": 134,
    }
    assert all(
        rows[row.doc_id][2].startswith(row.text) and row.row == 1 for row in mixed
    )
    assert set(Counter(row.doc_id for row in mixed if row.source == "a").values()) == {
        2,
        3,
    }
    assert sorted(mix_corpus(docs.repartition(5), config).collect()) == sorted(mixed)
    assert sorted(
        mix_corpus(docs, MixConfig(config.weights, max_epochs=3, seed=1)).collect()
    ) != sorted(mixed)


def test_duplicate_rows_split_remaining_budget_evenly(spark):
    plan = plan_mix(
        make_df(spark, [(1, "a", "w " * 10)] * 3, DOCUMENTS_SCHEMA),
        MixConfig({"a": 1}, total=0.5),
    )
    assert [row.taken for row in plan.collect()] == [5, 5, 5]


def test_empty_table(spark):
    assert (
        mix_corpus(make_df(spark, [], DOCUMENTS_SCHEMA), queries.TRAINING_MIX).count()
        == 0
    )
