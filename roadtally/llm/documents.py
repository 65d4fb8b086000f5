"""Deduplication helpers for operators that compare documents with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.joins import broadcast_if_small, join_lookup
from roadtally.sources.scratch import materialize


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the one whose ``text`` sorts last. All rows with a null id are kept.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    duplicate_ids = materialize(
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit("")))
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_text_row.alias("row"))
        .select("row.*")
    )
    return docs.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)


def find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return rows that share a ``fingerprint`` with a smaller ``doc_id``, adding the smallest id as ``original``."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    originals = materialize(groups.filter("original < last").drop("last"))
    return materialize(
        join_lookup(fingerprints, originals, ["fingerprint"], ["doc_id"]).filter(
            "doc_id > original"
        )
    )
