"""Queries that run each operator with production settings on a full table in a data directory.

The reports contain counts and digests in place of texts, spans and files; call the operators directly to get those.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import warc
from roadtally.llm.decontamination import find_contamination
from roadtally.llm.jaccard_join import find_similarity_components
from roadtally.llm.language_id import identify_languages, train_language_model
from roadtally.llm.main_text import extract_main_text
from roadtally.llm.mixing import MixConfig, plan_mix
from roadtally.llm.quality_rules import apply_quality_rules, learn_quality_rules
from roadtally.llm.repeats import remove_duplicate_substrings
from roadtally.llm.secret_scan import BASE_RULES, scan_secrets
from roadtally.llm.shingles import SimilarityConfig
from roadtally.llm.tables import read_corpus_table
from roadtally.llm.token_files import read_tokens, write_tokens
from roadtally.sources.scratch import new_scratch_path

# Source weights cycle through 5, 2, 1. The mix targets 1.5x the corpus size, with at most two epochs per source.
TRAINING_MIX = MixConfig(
    lambda position: F.lit([5, 2, 1])[position % 3], total=1.5, max_epochs=2
)
TOKENIZER_FILE = "byte_bpe_50k.json"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document."""
    plan_df = plan_mix(_read_documents(spark, data_dir, "source"), TRAINING_MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and those learned from ``labels``."""
    docs = _read_documents(spark, data_dir)
    evaluated_df = apply_quality_rules(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select("doc_id", *stat_cols, "base_failed", "kept", "rule")


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in the corpus's token files, with a checksum of the token ids read back."""
    return tokenize_and_verify(
        _read_documents(spark, data_dir), new_scratch_path(spark)
    )


def tokenize_and_verify(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``path`` and summarize their contents. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    write_tokens(
        docs,
        path,
        str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)),
    )
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each web page as plain text."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates 50+ bytes of an earlier one, and a digest of the remaining text."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, a summary of matched items, and a contamination flag."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's detected secrets as ``kind:start:end``, with counts and a digest for the base rules.

    If ``ledger_path`` is omitted, the scan creates a new ledger in the shared scratch directory.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        _read_documents(spark, data_dir),
        ledger_path or new_scratch_path(spark),
        ["doc_id"],
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive and read back each page's record. Any gap in the archive fails the job."""

    def get_header(name: str) -> Column:
        return F.col("headers")[name.lower()]

    path = new_scratch_path(spark)
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    gap_error = F.raise_error(
        F.format_string("%s at byte %d of %s", "gap_reason", "offset", "file")
    )
    is_revisit = F.col("record_type") == "revisit"
    payload_size = F.when(
        is_revisit, get_header(warc.PAYLOAD_LENGTH).cast("long")
    ).otherwise(F.length("payload"))
    digest = F.when(
        is_revisit, F.substring_index(get_header("WARC-Payload-Digest"), ":", -1)
    )
    return (
        warc.scan_warc(spark, path)
        .filter(F.when(F.col("gap_reason").isNull(), True).otherwise(gap_error))
        .select(
            get_header(warc.PAGE_ID).cast("long").alias("page_id"),
            payload_size.alias("payload_bytes"),
            digest.otherwise(F.sha2("payload", 256)).alias("payload_digest"),
            "record_type",
            get_header(warc.REFERS_TO_PAGE).cast("long").alias("refers_to"),
        )
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training to evaluate accuracy."""
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking pairs with 90%+ Jaccard similarity on 3-word shingles."""
    return find_similarity_components(
        _read_documents(spark, data_dir), SimilarityConfig(width=3, percent=90)
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
