"""Similarity search with a token-group matrix: similar shingle sets are grouped and stored with their token union.

A query's overlap with any group member is at most its overlap with the group's union. This gives an upper bound on
its similarity to every member, so groups whose bound is below the threshold are pruned (Li, Yu and Koudas, 2021).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm import arrays
from roadtally.llm.batches import Columns, arrow_schema, record_batch
from roadtally.llm.shingles import Sets
from roadtally.operators.joins import join_lookup
from roadtally.sources.scratch import materialize

# Target group size in tokens, or in sets when the sets are small.
TOKENS_PER_GROUP = 1 << 16
GROUP_SETS = 256
LINKS_SCHEMA = "a long, b long, n_shared long, n_union long"
_TOKENS_PER_MATMUL = 4096


def group_id(anchor: Column | str, block: Column | str) -> Column:
    return F.xxhash64(
        anchor, (F.col(block) if isinstance(block, str) else block).cast("long")
    )


def assign_groups(sets: DataFrame) -> DataFrame:
    """Add ``block`` and ``group_id`` to (doc_id, n_shingles, anchor) rows, splitting large anchors into blocks."""
    weight = F.greatest("n_shingles", F.lit(TOKENS_PER_GROUP // GROUP_SETS))
    num_blocks = F.least(F.count("*"), F.ceil(F.sum(weight) / TOKENS_PER_GROUP))
    large_anchors = materialize(
        sets.groupBy("anchor").agg(num_blocks.alias("blocks")).filter("blocks > 1")
    )
    return (
        join_lookup(sets, large_anchors, ["anchor"], spread_by=["doc_id"], how="left")
        .withColumn("block", F.expr("pmod(xxhash64(doc_id), coalesce(blocks, 1))"))
        .withColumn("group_id", group_id("anchor", "block"))
        .drop("blocks")
    )


def collect_group_members(members: DataFrame) -> DataFrame:
    """Return one row per group, with each member's doc_id and packed tokens collected into ``members``."""
    return members.groupBy("group_id").agg(
        F.collect_list(F.struct("doc_id", "tokens")).alias("members")
    )


def with_token_union(groups: DataFrame) -> DataFrame:
    """Add ``token_union``, the sorted union of the members' tokens. This is the group's row in the matrix."""

    @F.arrow_udf("binary")
    def token_union(members: pa.Array) -> pa.Array:
        sets = Sets.unpack(members.flatten())
        return Sets.distinct(
            sets.tokens.copy(), sets.bounds[arrays.offsets(members.value_lengths())]
        ).pack()

    return groups.withColumn("token_union", token_union(F.col("members.tokens")))


def search(
    visits: DataFrame,
    queries: DataFrame,
    matrix: DataFrame,
    percent: int,
    spanning: bool,
) -> DataFrame:
    """Find similar pairs between batches of ``queries`` and their candidate groups in ``visits`` (query_id, group_id).

    With ``spanning``, each batch-group comparison returns only the edges ``a``, ``b`` of a spanning forest, which
    preserves its connected components.
    """
    ddl = "a long, b long" if spanning else LINKS_SCHEMA
    schema = arrow_schema(ddl)
    reduce_links = _spanning_forest_edges if spanning else _deduplicate_pairs

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _to_record_batches(
                _process_group_batch(batch, percent, reduce_links), schema
            )

    # Nothing downstream depends on the join partitioning, so adaptive query execution can split skewed groups.
    query_batches = queries.selectExpr("group_id AS query_id", "members AS queries")
    candidates = visits.join(query_batches, "query_id").join(matrix, "group_id")
    return candidates.select("queries", "token_union", "members").mapInArrow(
        search_partition, ddl
    )


def _process_group_batch(
    batch: pa.RecordBatch, percent: int, reduce_links: Callable[[Columns], Columns]
) -> Iterator[Columns]:
    for queries, union, members in zip(*batch.columns):
        if links := _find_similar_pairs(
            queries.values, np.frombuffer(union.as_py(), "<u8"), members.values, percent
        ):
            yield reduce_links(links)


def _to_record_batches(
    results: Iterator[Columns], schema: pa.Schema, rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for columns in results:
        buffer.append(record_batch(columns, schema))
        row_count += len(buffer[-1])
        if row_count >= rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _find_similar_pairs(
    queries: pa.StructArray, union: np.ndarray, members: pa.StructArray, percent: int
) -> Columns | None:
    """Return the pairs that meet the Jaccard threshold, or None if the token-union bound prunes every query."""
    query_sets = Sets.unpack(queries.field("tokens"))
    max_overlap = arrays.segment_sums(
        _token_column_indices(query_sets, union) >= 0, query_sets.bounds
    )
    candidates = np.flatnonzero(100 * max_overlap >= percent * query_sets.sizes)
    if not len(candidates):
        return None
    query_sets = query_sets.select(candidates)
    member_sets = Sets.unpack(members.field("tokens"))
    n_shared = np.zeros((len(candidates), len(members)), np.int64)
    for left, right in zip(
        _iter_incidence_matrices(query_sets, union),
        _iter_incidence_matrices(member_sets, union),
    ):
        n_shared += (left @ right.T).astype(np.int64)
    n_union = query_sets.sizes[:, None] + member_sets.sizes - n_shared
    query_idx, member_idx = np.nonzero(100 * n_shared >= percent * n_union)
    return {
        "a": queries.field("doc_id").to_numpy()[candidates[query_idx]],
        "b": members.field("doc_id").to_numpy()[member_idx],
        "n_shared": n_shared[query_idx, member_idx],
        "n_union": n_union[query_idx, member_idx],
    }


def _token_column_indices(sets: Sets, union: np.ndarray) -> np.ndarray:
    """Return each token's index in the union, or -1 if it is absent."""
    positions = np.searchsorted(union, sets.tokens)
    return np.where(union.take(positions, mode="clip") == sets.tokens, positions, -1)


def _iter_incidence_matrices(sets: Sets, union: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the set-by-token incidence matrix in dense chunks of at most ``_TOKENS_PER_MATMUL`` columns."""
    columns = _token_column_indices(sets, union)
    order = np.argsort(columns)
    rows = arrays.segment_ids(sets.bounds)[order]
    columns = columns[order]
    for start in range(0, len(union), _TOKENS_PER_MATMUL):
        chunk = slice(*np.searchsorted(columns, [start, start + _TOKENS_PER_MATMUL]))
        matrix = np.zeros(
            (len(sets.sizes), min(_TOKENS_PER_MATMUL, len(union) - start)), np.float32
        )
        matrix[rows[chunk], columns[chunk] - start] = 1
        yield matrix


def _deduplicate_pairs(links: Columns) -> Columns:
    """Order each pair with the smaller id first, then drop duplicates and self-pairs."""
    pairs = np.column_stack(
        [np.minimum(links["a"], links["b"]), np.maximum(links["a"], links["b"])]
    )
    pairs, first_idx = np.unique(pairs, axis=0, return_index=True)
    first_idx, (a, b) = (
        first_idx[pairs[:, 0] < pairs[:, 1]],
        pairs[pairs[:, 0] < pairs[:, 1]].T,
    )
    return {
        "a": a,
        "b": b,
        "n_shared": links["n_shared"][first_idx],
        "n_union": links["n_union"][first_idx],
    }


def _spanning_forest_edges(links: Columns) -> Columns:
    """Return an edge from each non-root document to its root, the smallest id in its connected component."""
    nodes, endpoints = np.unique(
        np.stack([links["a"], links["b"]]), return_inverse=True
    )
    labels = np.arange(len(nodes))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(labels, endpoints.ravel(), labels[endpoints[::-1]].ravel())
        labels = labels[labels]
    is_non_root = labels < np.arange(len(nodes))
    return {"a": nodes[is_non_root], "b": nodes[labels[is_non_root]]}
