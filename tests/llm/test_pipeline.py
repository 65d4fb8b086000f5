"""End-to-end tests that the output of each pipeline stage is reflected in the token files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    perturb_text,
    make_df,
    generate_text,
)

QUESTION = generate_text(777, 30)
CLEAN_DOCS = [
    (key, generate_text(key, 200, lang), lang, f"s{key % 4}", 0)
    for key, lang in enumerate([*SYLLABLES] * 8)
]
EDGE_CASE_DOCS = [
    *((100 + i, text, "en", "s0", 0) for i, text in enumerate([None, "", "12 34"])),
    (200, CLEAN_DOCS[0][1], "en", "s1", 0),
    (201, perturb_text(CLEAN_DOCS[0][1], 1, 2), "en", "s1", 0),
    CLEAN_DOCS[1],
    (300, f"{generate_text(300, 100)} {QUESTION}", "en", "s2", 0),
    (301, f"{generate_text(301, 20_000)} {QUESTION}", None, None, None),
    (None, generate_text(400, 50), "en", "s0", 0),
]


def write_data_dir(spark, tmp_path, rows) -> str:
    colliding_cols = {
        name: F.lit("clash")
        for name in ("score", "component_id", "contaminated", "taken", "start")
    }
    make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(colliding_cols).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    output_rows = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, CLEAN_DOCS + EDGE_CASE_DOCS)
    ).collect()
    output_dir = output_rows[0].dataset.rpartition("/")[0]
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/*/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs)
    identified, deduplicated, decontaminated, mixed = (df.collect() for df in stage_dfs)

    def count_ids(rows) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert count_ids(decontaminated) == Counter([*range(24), 301, None])
    assert count_ids(deduplicated) - count_ids(decontaminated) == {300: 1}
    assert count_ids(identified) - count_ids(deduplicated) == {1: 1, 200: 1, 201: 1}
    assert {row.lang for row in decontaminated if row.doc_id == 301} == {"en"}
    n_words, n_mixed_words = (
        sum(len(brute_force.words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_words, abs=3) and all(
        row.n_chars == len(row.text) for row in mixed
    )
    assert count_ids(output_rows) == count_ids(mixed)


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).count() == 0
