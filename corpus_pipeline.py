"""From raw documents to token files: language filter, near-duplicate removal, decontamination, mixing, tokenising.

Each stage takes a session, the previous stage's output and the data directory. All but the last return only the
columns of ``documents``. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.decontamination import find_contamination
from roadtally.llm.documents import deduplicate_by_id
from roadtally.llm.jaccard_join import find_similarity_components
from roadtally.llm.language_id import (
    has_letter,
    identify_languages,
    train_language_model,
)
from roadtally.llm.mixing import mix_corpus
from roadtally.llm.queries import TRAINING_MIX, tokenize_and_verify
from roadtally.llm.shingles import SimilarityConfig
from roadtally.llm.tables import read_corpus_table
from roadtally.operators.joins import broadcast_if_small
from roadtally.sources.scratch import materialize, new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATES = SimilarityConfig(width=5, percent=80)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or a language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own labels, and a missing ``lang`` is filled with its prediction. If no
    document is labelled, only those without letters are dropped. Each row is evaluated independently.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    identified_df = identify_languages(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id, then keep the document with the smallest id in each cluster of exact and near duplicates.

    Documents without words or without an id are never treated as duplicates and are retained.
    """
    docs = deduplicate_by_id(docs.select(DOCUMENT_COLUMNS))
    duplicate_ids_df = materialize(
        find_similarity_components(docs, NEAR_DUPLICATES)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids_df), "doc_id", "anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark passages; all other rows are unchanged."""
    flagged_df = find_contamination(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep, truncate or drop each document to meet its source's budget.

    Repeated documents keep their id and ``n_chars`` is recomputed. A null source is treated as its own source, and
    documents without words are dropped.
    """
    return mix_corpus(docs.select(DOCUMENT_COLUMNS), TRAINING_MIX).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of every row, including repeats, and return each row's position, checksum and ``dataset`` path.

    Null or empty text is encoded as the end token alone. Rows with a null document id are ordered first.
    """
    path = new_scratch_path(spark)
    return tokenize_and_verify(docs, path).withColumn("dataset", F.lit(path))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
