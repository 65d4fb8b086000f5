"""Approximate nearest neighbour search for vectors with about a dozen dimensions.

Points are sorted along several Z-order curves, each with a different random rotation and shift, and each point is
compared only with those near it in each sort order. A curve may separate close points, but rarely will all of them.
Sorting adapts to any density, so the work per point is constant even where many points coincide, and nothing that
grows with the data is broadcast.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.operators.limits import ROWS_PER_TASK
from roadtally.sources.scratch import materialize

# Pickle this module's functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each doubling of the point count adds a boundary that may separate neighbours; add this many curves to maintain recall.
CURVES_PER_DOUBLING = 2
EXTRA_CURVES = 2
# Each block of this many consecutive points on a curve is compared with itself and the two adjacent blocks.
RUN_LENGTH = 96
MIN_ROWS_PER_TASK = 10_000

Batches = Iterator[pa.RecordBatch]


def nearest_neighbours(points_df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each point, with a recall of about 98%.

    ``points_df`` must have a unique ``id`` and a ``vector`` array. Returns ``id``, ``neighbour_rank``,
    ``neighbour_id`` and the exact ``distance``.
    """
    points_df = materialize(points_df)
    num_points, max_norm = points_df.selectExpr(
        "count(*)", "max(sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x)))"
    ).first()
    num_curves = (
        math.ceil(CURVES_PER_DOUBLING * math.log2(num_points / RUN_LENGTH))
        + EXTRA_CURVES
        if num_points > RUN_LENGTH
        else 1
    )
    target_parallelism = min(
        points_df.sparkSession.sparkContext.defaultParallelism,
        num_points * num_curves // MIN_ROWS_PER_TASK,
    )
    num_partitions = max(
        1,
        target_parallelism,
        math.ceil(num_points * num_curves / ROWS_PER_TASK.default),
    )

    sort_columns = ["curve", "place", "id"]
    z_order_df = points_df.mapInArrow(
        partial(
            _compute_z_order_keys, curves=num_curves, extent=max_norm or 1.0, seed=seed
        ),
        "curve int, place binary, id bigint, vector array<double>",
    )
    candidates_df = (
        z_order_df.repartitionByRange(num_partitions, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("place")
        .mapInArrow(
            partial(_find_neighbours_along_curves, k=k),
            "id bigint, ids array<bigint>, distances array<double>",
        )
    )
    return (
        candidates_df.repartition("id")
        .selectExpr(
            "id", "inline(arrays_zip(ids, distances)) AS (neighbour_id, distance)"
        )
        .groupBy("id", "neighbour_id")
        .agg(F.min("distance").alias("distance"))
        .withColumn(
            "neighbour_rank",
            F.row_number().over(
                Window.partitionBy("id").orderBy("distance", "neighbour_id")
            ),
        )
        .filter(f"neighbour_rank <= {k}")
        .select("id", "neighbour_rank", "neighbour_id", "distance")
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _compute_z_order_keys(
    batches: Batches, curves: int, extent: float, seed: int
) -> Batches:
    """Yield each point once per curve with its Z-order key (``place``), the interleaved bits of its 32-bit coordinates."""
    for batch in batches:
        vectors = _batch_to_matrix(batch)
        num_rows, num_dims = vectors.shape
        for curve in range(curves):
            rng = np.random.default_rng([seed, curve])
            rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
            unit_cube_coords = vectors @ rotation / (4 * extent) + rng.uniform(
                0.26, 0.74, num_dims
            )
            bits = np.unpackbits(
                (unit_cube_coords * 2**32).astype(">u4").view(np.uint8)
            ).reshape(num_rows, num_dims, 32)
            key_bytes = np.packbits(bits.transpose(0, 2, 1))
            z_order_keys = pa.Array.from_buffers(
                pa.binary(4 * num_dims), num_rows, [None, pa.py_buffer(key_bytes)]
            )
            columns = [
                np.full(num_rows, curve, np.int32),
                z_order_keys.cast(pa.binary()),
                batch["id"],
                _matrix_to_list_array(vectors),
            ]
            yield pa.record_batch(columns, names=["curve", "place", "id", "vector"])


def _find_neighbours_along_curves(batches: Batches, k: int) -> Batches:
    """Yield each point's ``k`` nearest neighbours within its window on the curve. Batches must be sorted by curve and key."""
    for batch in batches:
        curve_boundaries = np.flatnonzero(np.diff(batch["curve"].to_numpy())) + 1
        for ids, vectors in zip(
            np.split(batch["id"].to_numpy(), curve_boundaries),
            np.split(_batch_to_matrix(batch), curve_boundaries),
        ):
            if len(ids) > 1:
                nearest_indices = _find_nearest_in_window(vectors, min(k, len(ids) - 1))
                distances = np.linalg.norm(
                    vectors[nearest_indices] - vectors[:, None], axis=2
                )
                yield pa.record_batch(
                    [
                        ids,
                        _matrix_to_list_array(ids[nearest_indices]),
                        _matrix_to_list_array(distances),
                    ],
                    names=["id", "ids", "distances"],
                )


def _find_nearest_in_window(vectors: np.ndarray, k: int) -> np.ndarray:
    block_size = max(RUN_LENGTH, k)
    nearest_indices = []
    for block_start in range(0, len(vectors), block_size):
        window_start = max(block_start - block_size, 0)
        window = (
            vectors[window_start : block_start + 2 * block_size] - vectors[block_start]
        )
        query_indices = (
            np.arange(block_start, min(block_start + block_size, len(vectors)))
            - window_start
        )
        distance_scores = (window * window).sum(axis=1) - 2 * window[
            query_indices
        ] @ window.T
        distance_scores[np.arange(len(query_indices)), query_indices] = np.inf
        nearest_indices.append(
            window_start + np.argpartition(distance_scores, k - 1, axis=1)[:, :k]
        )
    return np.concatenate(nearest_indices)
