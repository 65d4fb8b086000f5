"""Tests for exact substring deduplication, checked against a brute-force scan of all earlier documents."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtally.llm import queries
from roadtally.llm.bwt_merge import merge_bwts, transform
from roadtally.llm.repeats import remove_duplicate_substrings
from roadtally.llm.suffixes import sort_rotations
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, perturb_text, make_df, generate_text


def assert_matches_brute_force(spark, texts: list, width: int = 50, **options) -> None:
    doc_ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    expected = brute_force.remove_repeated_spans(dict(zip(doc_ids, texts)), width)
    rows = remove_duplicate_substrings(
        make_df(spark, list(zip(doc_ids, texts))), width, **options
    ).collect()
    assert {
        row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in rows
    } == expected
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)


@pytest.mark.parametrize("stride", [1, 5])
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=40), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_merged_bwt_order_and_lcp_match_full_sort(stride, texts, num_symbols):
    depth = stride * num_symbols
    shards = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    orders = [sort_rotations(shard, depth) for shard in shards]
    merged = merge_bwts(
        [transform(shard, order, stride) for shard, order in zip(shards, orders)],
        num_symbols,
    )
    contexts = [
        (text * (depth + 1))[start : start + depth]
        for text, order in zip(texts, orders)
        for start in order
    ]
    merged_contexts = [contexts[row] for row in np.argsort(merged.rows)]
    assert merged_contexts == sorted(contexts)
    adjacent_pairs = zip(["", *merged_contexts], merged_contexts)
    assert merged.common_prefix.tolist() == [
        len(os.path.commonprefix(pair)) // stride for pair in adjacent_pairs
    ]


def test_boundary_lengths_and_edge_case_texts(spark, either_plan):
    base = generate_text(1, 300)
    long_text = generate_text(2, 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        perturb_text(base, 1, 4),
        long_text,
        perturb_text(long_text, 2, 30),
        base[:49],
        base[:49],
        base[:50],
    ]
    texts += [
        f"#{base[100:149]}#",
        f"#{base[200:250]}#",
        base[300:330],
        base[330:360],
        generate_text(3, 40) * 5,
    ]
    texts += [
        "a" * 70_000,
        "b" + "a" * 60,
        "ab" * 200,
        "ba" * 100,
        "é" * 40 + "è",
        "é" * 25 + "ê",
        "\x00" * 60,
    ]
    assert_matches_brute_force(spark, texts)


def test_skew_from_common_passage_and_near_duplicates(spark):
    passage = generate_text(4, 30)
    base = generate_text(5, 80)
    texts = [
        f"{generate_text(seed, 12)} {passage} {generate_text(-seed, 12)}"
        for seed in range(10, 150)
    ]
    texts += [perturb_text(base, seed, 2) for seed in range(80)] + [
        f"{passage} {passage} and {passage}"
    ]
    assert_matches_brute_force(spark, texts, bucket_bytes=256)


@pytest.mark.parametrize("width", [8, 17])
def test_random_texts_over_binary_alphabet(spark, width):
    rng = random.Random(width)
    assert_matches_brute_force(
        spark,
        ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(150)],
        width,
    )


def test_null_and_duplicate_ids_and_column_name_collisions(spark):
    text = generate_text(6, 30)
    rows = [(None, text), (1, text), (1, text), (1, ""), (2, text)]
    docs = make_df(spark, rows).withColumns({"kept": F.lit(1), "route": F.lit("own")})
    actual = sorted(
        (row.doc_id or 0, row.kept.decode(), row.route)
        for row in remove_duplicate_substrings(docs).collect()
    )
    assert actual == [(0, text, "own"), (1, text, "own"), (2, "", "own")]


def test_generated_corpus_matches_brute_force(spark, medium_dir, texts):
    expected = set()
    for doc_id, (spans, remaining) in brute_force.remove_repeated_spans(
        texts, 50
    ).items():
        n_bytes = len(texts[doc_id].encode())
        expected.add(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert (
        set(map(tuple, queries.repeated_passages(spark, medium_dir).collect()))
        == expected
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).count() == 0
