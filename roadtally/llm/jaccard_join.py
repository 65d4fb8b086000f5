"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are represented by the one with the smallest id. Representatives that share enough
signatures (:mod:`roadtally.llm.shingles`) to be match candidates are partitioned into groups by their *anchor*, the
first document they share a signature with. The groups form the token-group matrix (:mod:`roadtally.llm.token_groups`).
Signatures route each query batch to the few groups that may contain a match, each group's token union gives an upper
bound on the overlap, and exact overlaps are computed only for groups that pass. Shingles are compared by 64-bit hashes.

Edge cases, for both public functions: a null, empty or blank text has an empty set and matches nothing; a text shorter
than the shingle width becomes a single shingle. Rows with the same id are deduplicated, keeping the text that sorts
last. Rows with a null id match nothing and get a null component. Other columns are ignored, and empty input produces
empty results.
"""

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm import token_groups
from roadtally.llm.batches import Columns, with_batch_columns, encode_utf8
from roadtally.llm.documents import find_exact_duplicates, deduplicate_by_id
from roadtally.llm.shared_keys import find_shared_keys
from roadtally.llm.shingles import (
    LEVELS,
    Sets,
    SimilarityConfig,
    signatures,
    num_skippable_signatures,
)
from roadtally.llm.token_groups import assign_groups, collect_group_members, group_id
from roadtally.operators.components import connected_components
from roadtally.operators.joins import broadcast_if_small, join_lookup
from roadtally.sources.scratch import materialize_as_table, materialize


class SimilarPairs(NamedTuple):
    """``links`` (a < b, n_shared, n_union) between representatives; ``membership`` (doc_id, n_shingles, original)."""

    links: DataFrame
    membership: DataFrame


class _SignatureIndex(NamedTuple):
    """``probes`` holds the signatures each set uses to look up candidates; ``members`` holds its tokens and group."""

    membership: DataFrame
    probes: DataFrame
    members: DataFrame
    matrix: DataFrame


def find_similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The first pass compares each group with itself and its closest related groups. The second pass checks only
    signatures that still span multiple components, querying only from documents outside each signature's most frequent
    component. Runtime for a near-duplicate cluster is thus linear in its size, not quadratic, and no connection is missed.
    """
    index = _build_index(docs, similarity)
    search = partial(
        token_groups.search,
        matrix=index.matrix,
        percent=similarity.percent,
        spanning=True,
    )
    group_assignments = index.members.select("doc_id", "anchor", "block", "group_id")
    components = connected_components(
        search(_plan_local_comparisons(index.probes, group_assignments), index.matrix)
    )

    labels = group_assignments.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labels = materialize(
        labels.selectExpr("doc_id", "group_id", "coalesce(component, doc_id) AS label")
    )
    cross_component_probes = _find_cross_component_probes(
        index.probes.join(broadcast_if_small(labels), "doc_id")
    )
    if not cross_component_probes.isEmpty():
        query_probes = cross_component_probes.filter("label != leader").select(
            "doc_id", "key"
        )
        query_docs = index.members.select(
            "doc_id", "n_shingles", "anchor", "tokens"
        ).join(query_probes, "doc_id", "semi")
        query_docs = materialize_as_table(assign_groups(query_docs))
        comparisons = _plan_comparisons(
            query_probes.join(query_docs.select("doc_id", "group_id"), "doc_id"),
            cross_component_probes,
        )
        components = connected_components(
            search(comparisons, collect_group_members(query_docs)).union(components)
        )

    components_by_original = broadcast_if_small(
        components.withColumnRenamed("node", "original")
    )
    return index.membership.join(components_by_original, "original", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component, original) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, and the ``original`` that represents each document's set."""
    index = _build_index(docs, similarity)
    group_probes = index.probes.join(
        index.members.select("doc_id", "group_id"), "doc_id"
    )
    comparisons = _plan_comparisons(group_probes, group_probes).filter(
        "query_id <= group_id"
    )
    links = token_groups.search(
        comparisons, index.matrix, index.matrix, similarity.percent, spanning=False
    )
    return SimilarPairs(links, index.membership)


def _build_index(docs: DataFrame, similarity: SimilarityConfig) -> _SignatureIndex:
    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        shingle_sets = Sets.of_texts(batch["text"], similarity.width)
        return {
            "n_shingles": shingle_sets.sizes,
            "fingerprint": shingle_sets.fingerprints(),
        }

    def tokenize(batch: pa.RecordBatch) -> Columns:
        shingle_sets = Sets.of_texts(batch["text"], similarity.width)
        return {"n_shingles": shingle_sets.sizes, "tokens": shingle_sets.pack()}

    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).withColumn("text", encode_utf8("text"))
    fingerprints = materialize_as_table(
        with_batch_columns(
            texts,
            compute_fingerprints,
            "n_shingles long, fingerprint binary",
            text=F.col("text"),
        ).drop("text")
    )
    duplicates = broadcast_if_small(
        find_exact_duplicates(fingerprints.filter("n_shingles > 0")).select(
            "doc_id", "original"
        )
    )
    membership = fingerprints.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(original, doc_id) AS original"
    )

    originals = texts.filter("doc_id IS NOT NULL").join(duplicates, "doc_id", "anti")
    probes = _build_probes(
        originals, similarity, fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    )
    anchors = probes.groupBy("doc_id").agg(F.min("first_doc").alias("anchor"))
    candidates = texts.join(broadcast_if_small(materialize(anchors)), "doc_id")
    token_sets = materialize_as_table(
        with_batch_columns(
            candidates, tokenize, "n_shingles long, tokens binary", text=F.col("text")
        ).drop("text")
    )
    members = assign_groups(token_sets)
    matrix = materialize_as_table(
        token_groups.with_token_union(collect_group_members(members))
    )
    return _SignatureIndex(membership, probes.select("doc_id", "key"), members, matrix)


def _build_probes(
    texts: DataFrame, similarity: SimilarityConfig, total_shingles: int
) -> DataFrame:
    """Return each set's shared signatures, excluding the most frequent ones that can safely be skipped.

    Any two similar sets still have at least one of the remaining signatures in common.
    """
    expected_keys = 2 * similarity.max_difference(total_shingles)
    shared_keys = find_shared_keys(
        texts, partial(signatures, similarity=similarity), expected_keys
    )
    shared_keys = materialize_as_table(
        shared_keys.selectExpr(
            "doc_id", "key", "CAST(note AS int) AS level", "holders", "first_doc"
        )
    )
    hot_keys = shared_keys.filter("holders IS NULL").drop("holders", "first_doc")
    hot_key_counts = materialize(
        hot_keys.groupBy("key").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("first_doc")
        )
    )
    with_counts = shared_keys.filter("holders IS NOT NULL").unionByName(
        join_lookup(hot_keys, hot_key_counts, ["key"], ["doc_id"])
    )

    by_frequency = Window.partitionBy("doc_id", "level").orderBy(
        F.desc("holders"), F.desc("key")
    )
    probe_rank = (
        F.row_number().over(by_frequency)
        - F.lit([num_skippable_signatures(2**level) for level in LEVELS])[
            F.col("level")
        ]
    )
    return materialize_as_table(
        with_counts.withColumn("place", probe_rank)
        .filter("place > 0")
        .select("doc_id", "key", "first_doc")
    )


def _plan_local_comparisons(
    probes: DataFrame, group_assignments: DataFrame
) -> DataFrame:
    """Plan first-pass comparisons, which scale linearly with the number of groups but find most connections.

    Each group is compared with itself and with its parent in a binary tree over its anchor's blocks. An anchor's first
    block is also compared with the first block of the lowest anchor it shares a signature with.
    """
    self_and_parent = F.explode(
        F.array("group_id", group_id("anchor", F.expr("block DIV 2")))
    )
    within_anchor_pairs = group_assignments.select(
        F.col("group_id").alias("query_id"), self_and_parent.alias("group_id")
    )
    first_block_probes = probes.join(
        broadcast_if_small(
            group_assignments.filter("block = 0").select("doc_id", "group_id")
        ),
        "doc_id",
    )
    group_ranges = first_block_probes.groupBy("key").agg(
        F.min("group_id").alias("lowest"), F.max("group_id").alias("highest")
    )
    cross_anchor_probes = join_lookup(
        first_block_probes,
        materialize(group_ranges.filter("lowest < highest")),
        ["key"],
        spread_by=["doc_id"],
    )
    return within_anchor_pairs.union(
        cross_anchor_probes.groupBy("group_id").agg(F.min("lowest"))
    ).distinct()


def _find_cross_component_probes(labeled_probes: DataFrame) -> DataFrame:
    """Return probes whose key spans multiple components and groups, with its most frequent component as ``leader``."""
    label_counts = labeled_probes.groupBy("key", "label").agg(
        F.count("*").alias("held"),
        F.min("group_id").alias("lowest"),
        F.max("group_id").alias("highest"),
    )
    is_unresolved = F.expr("count(*) > 1 AND min(lowest) < max(highest) AS is_open")
    top_labels = (
        label_counts.groupBy("key")
        .agg(F.max_by("label", "held").alias("leader"), is_unresolved)
        .filter("is_open")
    )
    return materialize(
        join_lookup(
            labeled_probes, materialize(top_labels), ["key"], spread_by=["doc_id"]
        )
    )


def _plan_comparisons(query_probes: DataFrame, target_probes: DataFrame) -> DataFrame:
    """Return the (query batch, group) pairs that share a key, deduplicating both sides to group level before the join."""
    query_keys = query_probes.selectExpr("key", "group_id AS query_id").distinct()
    return (
        query_keys.join(target_probes.select("key", "group_id").distinct(), "key")
        .select("query_id", "group_id")
        .distinct()
    )
