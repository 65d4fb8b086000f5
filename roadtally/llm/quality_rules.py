"""Quality filtering with two fixed rules and a decision list learned from labelled documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.decision_lists import Rule, first_matching_rule, learn_rules
from roadtally.llm.sampling import bounded_sample
from roadtally.llm.text_statistics import with_statistics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Features available to learned rules, as (numerator, denominator) pairs of text statistics.
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> list[Rule]:
    """Learn rules that flag low-quality documents from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``max_examples`` labelled documents, sampled by a hash of their id, are featurized and used for training.
    Labels with a null id, a null quality or no matching document are ignored. Duplicate ids are reduced to their
    lowest label and a single text. Returns an empty list if there are no usable labels.
    """
    deduped_labels_df = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("poor"))
    )
    sampled_labels_df = F.broadcast(
        bounded_sample(deduped_labels_df, F.xxhash64("doc_id"), max_examples)
    )
    stats_df = with_statistics(
        docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    )
    example = F.struct(
        "poor", *(column.alias(name) for name, column in _feature_columns().items())
    )
    examples_df = stats_df.groupBy(F.xxhash64("doc_id").alias("draw")).agg(
        F.min(example).alias("example")
    )
    train_pdf = (
        examples_df.select("draw", "example.*").toArrow().sort_by("draw").to_pandas()
    )
    return learn_rules(
        train_pdf.drop(columns=["draw", "poor"]), train_pdf["poor"].to_numpy(bool)
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the statistics of ``text``, ``base_failed``, the first matching learned ``rule``, and ``kept``.

    The base rules reject texts with fewer than 20 words (including null and empty texts) or with over 30% of their
    words in repeated n-grams. A document is kept if it passes them and matches no learned rule. Each row is evaluated
    independently on its full text, regardless of id. Other columns are preserved unless an output column replaces them.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    rule_columns = {
        "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
        "rule": first_matching_rule(rules, _feature_columns()),
    }
    return (
        with_statistics(docs)
        .withColumns(rule_columns)
        .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
    )


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }
    return ratios | {"n_words": F.col("n_words").cast("double")}
