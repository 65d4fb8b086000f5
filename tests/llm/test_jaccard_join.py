"""Tests for the Jaccard similarity join and its connected components, checked against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadtally.llm import queries, token_groups
from roadtally.llm.jaccard_join import find_similar_pairs, find_similarity_components
from roadtally.llm.shingles import (
    SimilarityConfig,
    signatures,
    num_skippable_signatures,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, perturb_text, make_df, generate_text


def expected_classes(texts: dict, similarity: SimilarityConfig) -> set[tuple]:
    shingle_sets = {
        doc_id: brute_force.shingles(text, similarity.width)
        for doc_id, text in texts.items()
    }
    components = brute_force.connected_components(
        shingle_sets, brute_force.links(shingle_sets, similarity.percent)
    )
    return {
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    }


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.fixture(scope="module")
def tangle() -> dict[int, str]:
    """Build a corpus with near-threshold clusters, a long chain, a common passage, threshold ties and edge cases."""
    texts = [
        perturb_text(generate_text(seed % 6, 20 + 35 * (seed % 6)), seed, seed % 5)
        for seed in range(240)
    ]
    texts += [make_numbered_words(start, start + 100) for start in range(0, 120, 4)]
    texts += [
        f"{generate_text(99, 80)} {generate_text(seed, seed % 30)}"
        for seed in range(100, 160)
    ]
    texts += [
        make_numbered_words(1000, 1000 + num_words)
        for num_words in (8, 9, 11, 12, 91, 92, 102)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "words two",
        generate_text(7, 20_000),
        perturb_text(generate_text(7, 20_000), 1, 150),
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(token_groups, "GROUP_SETS", 8)


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_share_more_signatures_than_can_be_skipped(tangle, percent):
    batch = pa.record_batch(
        {
            "doc_id": list(tangle),
            "text": [(text or "").encode() for text in tangle.values()],
        }
    )
    doc_signatures = {doc_id: set() for doc_id in tangle}
    for entries in signatures(batch, SimilarityConfig(3, percent)):
        for key, doc_id, level in zip(*entries):
            doc_signatures[doc_id].add((level, key))
    sets = {doc_id: brute_force.shingles(text, 3) for doc_id, text in tangle.items()}
    for a, b in brute_force.links(sets, percent):
        by_level = np.bincount(
            [level for level, _ in doc_signatures[a] & doc_signatures[b]] or [0]
        )
        assert sets[a] == sets[b] or any(
            count > num_skippable_signatures(2**level)
            for level, count in enumerate(by_level)
        )


def test_components_with_split_groups_and_salted_joins(
    spark, tangle, small_groups, as_if_large
):
    components_df = find_similarity_components(
        make_df(spark, list(tangle.items())), SimilarityConfig(3, 90)
    )
    assert set(map(tuple, components_df.collect())) == expected_classes(
        tangle, SimilarityConfig(3, 90)
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(
    spark, tangle, small_groups
):
    pairs = find_similar_pairs(make_df(spark, list(tangle.items())))
    sets = {doc_id: brute_force.shingles(text, 5) for doc_id, text in tangle.items()}
    canonical_ids = {
        key: (
            min(other for other in sets if sets[other] == shingles) if shingles else key
        )
        for key, shingles in sets.items()
    }
    assert {
        row.doc_id: row.original for row in pairs.membership.collect()
    } == canonical_ids
    expected = brute_force.links(
        {doc_id: sets[doc_id] for doc_id in canonical_ids.values()}, 80
    )
    assert sorted(map(tuple, pairs.links.collect())) == sorted(
        pair + sizes for pair, sizes in expected.items()
    )


def test_large_cluster_needs_few_visits_per_group(spark, small_groups, monkeypatch):
    visit_counts = []
    original_search = token_groups.search

    def search_spy(visits, *args, **kwargs):
        visit_counts.append(visits.count())
        return original_search(visits, *args, **kwargs)

    monkeypatch.setattr(token_groups, "search", search_spy)
    near_duplicates = [
        (doc_id, f"{generate_text(1, 300)} copy{doc_id}") for doc_id in range(800)
    ]
    assert {
        row.component_id
        for row in find_similarity_components(make_df(spark, near_duplicates)).collect()
    } == {0}
    assert sum(visit_counts) < 5 * len(near_duplicates) / 8


def test_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (1, None), (2, "A B")]
    docs = make_df(spark, rows).withColumns(
        {"n_shingles": F.lit("clash"), "original": F.lit(9)}
    )
    assert set(map(tuple, find_similarity_components(docs).collect())) == {
        (None, 1, None),
        (1, 1, 1),
        (2, 1, 1),
    }


def test_generated_corpus_matches_brute_force(spark, medium_dir, texts):
    rows = queries.near_duplicate_classes(spark, medium_dir).collect()
    assert set(map(tuple, rows)) == expected_classes(texts, SimilarityConfig(3, 90))


def test_empty_table(spark):
    assert find_similarity_components(make_df(spark, [])).count() == 0
