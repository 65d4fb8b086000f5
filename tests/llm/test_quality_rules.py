"""Tests for text statistics and for learning rules that filter out low-quality documents."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadtally.llm import queries
from roadtally.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from roadtally.llm.quality_rules import apply_quality_rules, learn_quality_rules
from roadtally.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, generate_text
from tests.support import physical_plan

LABELS_SCHEMA = "doc_id long, quality int"


def test_statistics_for_edge_case_and_repetitive_texts(spark):
    passage = generate_text(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 400_000),
        "a " * 8,
        "a " * 9,
        f"{passage} x {passage}",
        passage,
        passage,
    ]
    texts += [
        "l\nl\n \n \nl\r\nl",
        "<b> #1 & 100% | $*",
        "long" * 50 + " " + "long" * 50 + "er",
    ]
    docs = make_df(spark, [(None, text) for text in texts]).withColumns(
        {"n_words": F.lit("clash"), "kept": F.lit(1)}
    )
    rows = apply_quality_rules(docs, []).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force.compute_text_stats(row.text)
        assert {name: row[name] for name in expected} == expected
        assert (
            row.base_failed
            == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
            == (not row.kept)
        )


def test_generated_corpus_matches_brute_force_without_shuffle(spark, medium_dir, texts):
    result_df = queries.quality_verdicts(spark, medium_dir)
    assert "Exchange" not in physical_plan(result_df)
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force.compute_text_stats(texts[row.doc_id])
        assert all(
            row[name] == value for name, value in expected.items() if name in row
        )
        assert row.kept == (not row.base_failed and row.rule is None)


def test_rules_generalize_to_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 3 != 0"))
    result_df = apply_quality_rules(docs, rules).where("NOT base_failed")
    held_out = result_df.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert sum(row.quality == 0 and not row.kept for row in held_out) >= 3
    assert np.mean([row.kept == bool(row.quality) for row in held_out]) > 0.97


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        (examples.a > 0.7) & (examples.b <= 0.4) | (examples.c > 0.9)
    ).to_numpy()
    rules = learn_rules(examples, true_labels ^ (rng.random(6000) < 0.03))
    actual = [
        {
            (cond.feature, cond.above, round(cond.threshold, 1))
            for cond in rule.conditions
        }
        for rule in rules
    ]
    assert sorted(actual, key=len) == [
        {("c", True, 0.9)},
        {("a", True, 0.7), ("b", False, 0.4)},
    ]


def test_learns_no_rules_from_single_class_or_identical_examples():
    examples = pd.DataFrame({"a": np.ones(30)})
    for labels in (np.zeros(30, bool), np.ones(30, bool), np.arange(30) < 15):
        assert learn_rules(examples, labels) == []


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("id", True, 2), Condition("id", False, 3))),
        Rule((Condition("id", True, 1),)),
    ]
    rows = (
        spark.range(1, 5)
        .select(first_matching_rule(rules, {"id": F.col("id")}))
        .collect()
    )
    assert [row[0] for row in rows] == [None, "id > 1", "id > 2 AND id <= 3", "id > 1"]


def test_edge_case_labels_and_sample_size_limit(spark):
    rows = [
        (key, generate_text(key, 40).replace(" ", "$$$ " if key % 2 else " "))
        for key in range(40)
    ]
    labels = [(key, 1 - key % 2) for key in range(40)] + [
        (None, 0),
        (2, None),
        (1, 1),
        (999, 0),
    ]
    docs = make_df(spark, [*rows, rows[0], (None, None)])
    labels = make_df(spark, labels, LABELS_SCHEMA)
    passing_rows = (
        apply_quality_rules(docs, learn_quality_rules(docs, labels))
        .where("kept")
        .collect()
    )
    assert sorted(row.doc_id for row in passing_rows) == [0, *range(0, 40, 2)]
    assert learn_quality_rules(docs, labels, max_examples=2) == []


def test_empty_tables(spark):
    docs = make_df(spark, [])
    assert (
        apply_quality_rules(
            docs, learn_quality_rules(docs, make_df(spark, [], LABELS_SCHEMA))
        ).count()
        == 0
    )
