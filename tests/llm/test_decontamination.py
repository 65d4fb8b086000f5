"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtally.llm import arrays, queries
from roadtally.llm.decontamination import find_contamination
from roadtally.llm.fm_index import FmIndex
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, generate_text
from tests.support import collect_by_key, physical_plan

ITEMS_SCHEMA = "item_id long, text string"


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.lists(st.integers(0, 5), min_size=1, max_size=4)),
)
def test_fm_index_finds_every_occurrence(text, patterns):
    lengths = np.array(list(map(len, patterns)), int)
    symbols = np.array([symbol for pattern in patterns for symbol in pattern], int)
    hits = FmIndex(np.array(text, int)).find(
        symbols, arrays.offsets(lengths)[:-1], lengths
    )
    candidates = (
        (i, start) for i in range(len(patterns)) for start in range(len(text))
    )
    assert sorted(zip(*hits)) == [
        (i, start)
        for i, start in candidates
        if text[start:][: lengths[i]] == patterns[i]
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_edge_case_documents_and_items_match_brute_force(spark, block_bytes):
    question = " ".join(f"q{i}" for i in range(30))
    words = question.split()
    items = [
        (10, question),
        (9, " ".join(words[5:20])),
        (9, "Lone"),
        (3, "two words"),
        (3, "two words"),
        (4, None),
    ]
    items += [(5, "?!"), (None, "çödé"), (6, "na " * 14), (7, generate_text(0, 40))]
    texts = [
        *EDGE_CASE_TEXTS,
        question.upper().replace(" ", ", "),
        " ".join(words[:12]),
        " ".join(words[12:24]),
        "na " * 900,
    ]
    texts += [
        " ".join(words[:13]),
        f"{generate_text(1, 450_000)} {question} lone",
        "a LONE_wolf; Çödé",
    ]
    docs = (
        make_df(spark, list(enumerate(texts)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    rows = find_contamination(
        docs, make_df(spark, items, ITEMS_SCHEMA), block_bytes=block_bytes
    ).collect()
    expected = brute_force.find_benchmark_hits(dict(enumerate(texts)), items)
    assert {
        row.doc_id: (row.n_words, list(map(tuple, row.spans)), row.item_ids)
        for row in rows
    } == expected
    assert all(
        len(brute_force.tokenize_words(row.clean_text)) == row.n_words - row.n_hit
        for row in rows
    )


def test_threshold_clean_text_and_duplicate_rows(spark):
    rows = [
        (None, "Leak, " + "w " * 19),
        (2, "leak " + "w " * 20),
        (2, "leak " + "w " * 20),
        (3, None),
    ]
    docs = make_df(spark, rows).withColumns(
        {"spans": F.lit(1), "n_hit": F.lit("clash"), "item_id": F.lit(5)}
    )
    result = find_contamination(
        docs, make_df(spark, [(1, "leak")], ITEMS_SCHEMA)
    ).collect()
    assert sorted(
        (row.doc_id or 0, row.contaminated, row.item_id, row.clean_text)
        for row in result
    ) == [
        (0, True, 5, ", " + "w " * 19),
        *[(2, False, 5, " " + "w " * 20)] * 2,
        (3, False, 5, None),
    ]


def test_generated_corpus_matches_brute_force_without_shuffle(spark, medium_dir, texts):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{medium_dir}/benchmark.parquet").to_pylist()
    ]
    overlap_df = queries.benchmark_overlap(spark, medium_dir)
    assert "Exchange" not in physical_plan(overlap_df)
    rows = collect_by_key(overlap_df, "doc_id")
    assert any(row.contaminated for row in rows.values())
    for doc_id, (n_words, spans, item_ids) in brute_force.find_benchmark_hits(
        texts, items
    ).items():
        n_hit = sum(end - start for start, end in spans)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert tuple(rows[doc_id]) == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, "leak")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            make_df(spark, [(1, "some words")]), make_df(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .n_hit
        == 0
    )
