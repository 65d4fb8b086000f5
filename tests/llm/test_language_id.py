"""Tests for training the byte-level CNN and identifying the language of whole documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtally.llm import queries
from roadtally.llm.byte_cnn import WINDOW_BYTES, ByteNetwork
from roadtally.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import SYLLABLES, make_df, generate_text
from tests.support import collect_by_key

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xx"), ("123", "xx"), ("unlabelled", None)]
    return train_language_model(
        make_df(spark, EXAMPLES + invalid_rows, LABELLED_SCHEMA), steps_per_language=30
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = ByteNetwork.initial(3, rng)
    network = ByteNetwork(
        *(weights.astype(float) for weights in vars(initial).values())
    )
    windows = rng.integers(256, size=(4, WINDOW_BYTES), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        weights, base_loss = getattr(network, name), compute_loss()
        step = (
            1e-7
            * rng.normal(size=weights.shape)
            * (weights != 0 if name == "filters" else 1)
        )
        weights += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step


def test_held_out_accuracy_on_generated_corpus(spark, medium_dir, documents):
    rows = queries.predicted_languages(spark, medium_dir).collect()
    assert len(rows) == len(documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )


def test_edge_case_and_mixed_language_texts(spark, model):
    texts = [
        None,
        "",
        "12 + 34 😀",
        "é",
        f"{generate_text(1, 30_000, 'de')} {generate_text(2, 400_000, 'fr')}",
        generate_text(3, 40).upper(),
    ]
    docs = make_df(spark, list(enumerate(texts))).withColumns(
        {"score": F.lit("clash"), "lang": F.lit("de")}
    )
    predictions = collect_by_key(identify_languages(docs, model), "doc_id")
    assert model.languages == ("de", "en", "fr")
    assert [
        (predictions[doc_id].lang_pred, predictions[doc_id].score)
        for doc_id in range(3)
    ] == [("und", 0)] * 3
    assert (
        predictions[3].lang_pred in model.languages and predictions[5].lang_pred == "en"
    )
    assert predictions[4].lang_pred == "fr" and 0.85 < predictions[4].score < 0.96


def test_training_is_invariant_to_partitioning_and_duplicates(spark, model):
    retrained = train_language_model(
        make_df(spark, EXAMPLES[::-1] * 2, LABELLED_SCHEMA).repartition(5),
        steps_per_language=30,
    )
    assert np.array_equal(retrained.network.filters, model.network.filters)


def test_capped_sample_keeps_rare_languages(spark):
    english_rows = [(generate_text(seed, 20), "en") for seed in range(2000)]
    docs = make_df(spark, english_rows + EXAMPLES[-3:], LABELLED_SCHEMA)
    assert train_language_model(
        docs, max_examples=20, steps_per_language=1
    ).languages == ("de", "en")


def test_empty_table(spark, model):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, model).count() == 0
    assert (
        identify_languages(
            make_df(spark, [(1, "text")]), train_language_model(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )
