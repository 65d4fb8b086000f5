"""Language identification with a byte-level CNN trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm import arrays, byte_cnn
from roadtally.llm.batches import Columns, with_batch_columns, encode_utf8
from roadtally.llm.byte_cnn import PADDING_BYTE, STRIDE, WINDOW_BYTES, ByteNetwork
from roadtally.llm.sampling import OVERSAMPLING_FACTOR, uniform

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1_000
EXCERPT_BYTES = 4 * STRIDE


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. With no training data, the labels are empty and the network is None."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def train_language_model(
    docs: DataFrame,
    max_examples: int = 20_000,
    steps_per_language: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_examples`` rows, sampled equally per language.

    Rows are sampled by a hash of their text, so duplicates count once. Each contributes an excerpt at a random offset,
    which bounds the sample at ``max_examples`` times :data:`EXCERPT_BYTES`. Rows with a null ``lang`` or no letters
    are skipped. More than :data:`MAX_LANGUAGES` distinct labels is treated as bad input and raises ``ValueError``.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull() & has_letter()
    )
    counts_df = labelled_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    lang_counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not lang_counts:
        return LanguageModel((), None)

    sample = _sample_excerpts(labelled_df, lang_counts, max_examples, seed).toArrow()
    languages = tuple(sorted(set(sample["lang"].to_pylist())))
    windows, offsets, _ = _split_into_windows(sample["excerpt"].to_pylist())
    labels = np.array([languages.index(lang) for lang in sample["lang"].to_pylist()])[
        arrays.segment_ids(offsets)
    ]
    return LanguageModel(
        languages,
        byte_cnn.train(windows, labels, steps_per_language * len(languages), seed),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` (0 to 1), using only ``text``.

    The full text is split into windows and the score is their byte-weighted mean probability, so a bilingual text
    scores roughly the share of its dominant language. Ties go to the first language in code point order. Null texts,
    texts with no letters, and all texts under an untrained model get ``und`` and 0. Rows are processed independently:
    duplicate rows and other columns pass through, but existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        valid_rows = [row for row, text in enumerate(texts) if text]
        if valid_rows and model.languages:
            windows, offsets, weights = _split_into_windows(
                [texts[row] for row in valid_rows]
            )
            prob_sums = np.add.reduceat(
                model.network.probabilities(windows) * weights[:, None], offsets[:-1]
            )
            predictions[valid_rows] = np.array(model.languages, object)[
                prob_sums.argmax(axis=1)
            ]
            scores[valid_rows] = prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        return {"lang_pred": predictions, "score": scores}

    text = F.when(has_letter(), encode_utf8("text")).otherwise(F.lit(b""))
    return with_batch_columns(
        docs, predict_batch, "lang_pred string, score double", text=text
    )


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script."""
    return F.col("text").rlike(r"\p{L}")


def _sample_excerpts(
    labelled_df: DataFrame, lang_counts: dict[str, int], sample_size: int, seed: int
) -> DataFrame:
    """Draw a stratified sample: estimate each text's hash rank within its language and keep the lowest overall."""
    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    rank = uniform(F.xxhash64(F.lit(seed), "text")) * lang_count
    num_starts = F.greatest(F.octet_length("text") - EXCERPT_BYTES + 1, F.lit(1))
    start = F.pmod(F.xxhash64("text", F.lit(seed)), num_starts).cast("int") + 1
    excerpt = F.substring(encode_utf8("text"), start, EXCERPT_BYTES)
    ranked_df = labelled_df.select(rank.alias("rank"), "lang", excerpt.alias("excerpt"))
    max_rank = OVERSAMPLING_FACTOR * sample_size / len(lang_counts) + 100
    return (
        ranked_df.filter(F.col("rank") <= max_rank)
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .limit(sample_size)
    )


def _split_into_windows(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sliding windows over the texts, each text's offsets into them, and each window's weight in bytes.

    ASCII letters are lowercased, and each text is wrapped in spaces so its first and last words look like any other.
    """
    padding = bytes([PADDING_BYTE]) * WINDOW_BYTES
    lengths = np.array([len(text) + 2 for text in texts])
    data = np.frombuffer(
        b"".join(b" %b %b" % (text, padding) for text in texts).lower(), np.uint8
    )
    window_counts = -(-(lengths - 1) // STRIDE)
    relative_starts = STRIDE * arrays.concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    starts = (
        np.repeat(arrays.offsets(lengths + WINDOW_BYTES)[:-1], window_counts)
        + relative_starts
    )
    weights = np.minimum(
        np.repeat(lengths, window_counts) - relative_starts, STRIDE
    ).astype(float)
    return (
        sliding_window_view(data, WINDOW_BYTES)[starts],
        arrays.offsets(window_counts),
        weights,
    )
