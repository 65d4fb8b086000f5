"""Binned, chunked training data for the passes shared by all models of a hyperparameter search, and the fitted models."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.marts.features import FEATURE_COLUMNS
from roadtally.ml.preparation import TrainingSample, unpivot_features
from roadtally.ml.splitting import NUM_BINS, NODE_DTYPE, descend
from roadtally.ml.trees import MAX_TREE_DEPTH
from roadtally.operators.limits import BROADCAST_BYTES
from roadtally.sources.scratch import RollingCheckpoint, kept, get_shared_dir

ROWS_PER_CHUNK = 8192
MIN_CHUNKS = 2
CHUNKS_PER_TASK = 64
# Number of steps that a target's range is quantized into.
TARGET_QUANTIZATION_STEPS = 2**26
# Each model row holds an array of nodes and the indices of its roots. A prediction sums one leaf per root.
MODEL_PARTS_SCHEMA = "part long, roots array<int>, nodes binary, gains array<double>"


@dataclass(frozen=True)
class BinEncoding:
    """Maps a sample's features to bin indices, and its target to an integer offset from ``origin`` in ``step`` units."""

    medians: dict[str, float]
    edges: dict[str, list[float]]
    origin: float
    step: float

    def bins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the bin indices, with one row per station and one column per feature that has a median."""
        imputed = {
            name: batch[name].cast(pa.float64()).fill_null(median)
            for name, median in self.medians.items()
        }
        return np.column_stack(
            [np.searchsorted(self.edges[name], imputed[name]) for name in imputed]
        ).astype(np.uint8)


def fit_bin_encodings(
    stations: DataFrame, samples: Sequence[TrainingSample]
) -> list[BinEncoding]:
    """Fit a bin encoding for each sample, using only that sample's rows.

    Bin edges are quantiles, denser towards both ends because traffic is long-tailed. They are computed from counts of
    the values rounded to three significant digits, which leaves at most 900 values per feature and power of ten.
    """
    sample_filters = [F.expr(f"({sample.condition}) IS TRUE") for sample in samples]
    targets = [
        F.when(in_sample, F.col(sample.target))
        for in_sample, sample in zip(sample_filters, samples)
    ]
    target_stats = stations.agg(
        *(F.array(F.avg(target), F.max(target) - F.min(target)) for target in targets)
    ).first()
    value_counts = (
        unpivot_features(stations, FEATURE_COLUMNS)
        .where("value IS NOT NULL")
        .groupBy("feature", F.expr("double(format_string('%.2e', value)) AS value"))
        .agg(
            *(
                F.count_if(in_sample).alias(f"in_{sample_idx}")
                for sample_idx, in_sample in enumerate(sample_filters)
            )
        )
    )
    counts_by_feature = dict(
        list(value_counts.toArrow().sort_by("value").to_pandas().groupby("feature"))
    )
    quantiles = (1 - np.cos(np.pi * np.arange(1, NUM_BINS) / NUM_BINS)) / 2

    def compute_edges(name: str, sample_idx: int) -> list[float]:
        sample_counts = counts_by_feature[name].query(f"in_{sample_idx} > 0")
        values = sample_counts["value"].to_numpy()
        cum_counts = sample_counts[f"in_{sample_idx}"].cumsum().to_numpy()
        return np.unique(
            values
            if len(values) < NUM_BINS
            else values[cum_counts.searchsorted(quantiles * cum_counts[-1])]
        ).tolist()

    encodings = []
    for sample_idx, (sample, (mean, target_range)) in enumerate(
        zip(samples, target_stats)
    ):
        step = (
            2.0 ** math.ceil(math.log2(target_range or abs(mean) or 1))
            / TARGET_QUANTIZATION_STEPS
        )
        bin_edges = {name: compute_edges(name, sample_idx) for name in sample.medians}
        encodings.append(
            BinEncoding(sample.medians, bin_edges, round(mean / step) * step, step)
        )
    return encodings


def chunks(
    stations: DataFrame,
    samples: Sequence[TrainingSample],
    encodings: Sequence[BinEncoding],
) -> RDD:
    """Encode the stations with a non-null target as ``(sample index, (ids, bins, targets, training mask))`` chunks.

    This is an RDD of arrays because a search makes hundreds of short passes, each of which would take longer to plan
    as a query than to run. A sample's chunks are co-located, so tasks can combine their statistics before the shuffle.
    """
    spark = stations.sparkSession
    targets = [sample.target for sample in samples]
    chunks_per_sample = max(
        MIN_CHUNKS, math.ceil(max(sample.n_rows for sample in samples) / ROWS_PER_CHUNK)
    )
    total_chunks = len(samples) * chunks_per_sample
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        total_chunks,
        num_cores * math.ceil(total_chunks / (num_cores * CHUNKS_PER_TASK)),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sample_idx, (target, encoding) in enumerate(zip(targets, encodings)):
                if len(rows := batch.filter(batch[target].is_valid())):
                    quantized_targets = np.rint(
                        (rows[target].to_numpy() - encoding.origin) / encoding.step
                    )
                    fields = (
                        rows["station_id"],
                        encoding.bins(rows),
                        quantized_targets,
                        rows[f"in_{sample_idx}"],
                    )
                    serialized = [np.asarray(values).tobytes() for values in fields]
                    chunk_id = (
                        sample_idx * chunks_per_sample + TaskContext.get().partitionId()
                    )
                    yield pa.record_batch({"place": [chunk_id], "fields": [serialized]})

    def decode(item: tuple) -> tuple[int, tuple]:
        chunk_id, fields = item
        ids, bins, quantized_targets, train_mask = map(
            np.frombuffer, fields, (np.int64, np.uint8, float, bool)
        )
        return chunk_id // chunks_per_sample, (
            ids,
            bins.reshape(len(ids), -1),
            quantized_targets,
            train_mask,
        )

    sample_flags = (
        f"({sample.condition}) IS TRUE AS in_{sample_idx}"
        for sample_idx, sample in enumerate(samples)
    )
    repartitioned_df = stations.selectExpr("*", *sample_flags).repartition(
        chunks_per_sample
    )
    encoded_df = repartitioned_df.mapInArrow(encode, "place long, fields array<binary>")
    get_shared_dir(spark)
    return kept(
        encoded_df.rdd.partitionBy(
            num_tasks, lambda chunk_id: chunk_id * num_tasks // total_chunks
        ).map(decode)
    )


def collect_by_key(rdd: RDD) -> dict:
    """Collect a small pair RDD as a dict. Its shuffle files are released right away, since hundreds of passes follow."""
    results = rdd.collectAsMap()
    rdd.cleanShuffleDependencies()
    return results


@dataclass(frozen=True)
class BinnedModel:
    """A tree ensemble whose nodes are stored in a DataFrame, so that trees of unlimited depth scale with the data."""

    model_type: str
    coding: BinEncoding
    voters: int
    parts: DataFrame

    def score(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the prediction as column ``output``. The model parts are broadcast in size-bounded batches."""
        rows, checkpoint = rows.withColumn(output, F.lit(0.0)), RollingCheckpoint(
            rows.sparkSession.sparkContext
        )
        for batch_idx, parts_batch in enumerate(self._loads()):
            rows = checkpoint.keep_table(rows) if batch_idx else rows
            rows = rows.withColumn(output, F.col(output) + self._leaf_sum(parts_batch))
        return rows.withColumn(
            output, self.coding.origin + F.col(output) * self.coding.step / self.voters
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error."""
        feature_indices = range(len(self.coding.medians))
        gains = self.parts.agg(
            *(
                F.expr(f"double(sum(CAST(gains[{i}] AS decimal(38, 0))))")
                for i in feature_indices
            )
        ).first()
        return {
            name: gain / (sum(gains) or 1)
            for name, gain in zip(self.coding.medians, gains)
        }

    def save(self, path: str) -> dict[str, Any]:
        """Write the trees to ``path`` and return the remaining model metadata."""
        self.parts.write.parquet(path, compression="zstd")
        return {
            "model_type": self.model_type,
            "coding": asdict(self.coding),
            "voters": self.voters,
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, description: dict[str, Any]) -> Self:
        """Load a model written by :meth:`save`."""
        encoding = BinEncoding(**description["coding"])
        parts = spark.read.schema(MODEL_PARTS_SCHEMA).parquet(path)
        return cls(description["model_type"], encoding, description["voters"], parts)

    def _loads(self) -> Iterator[DataFrame]:
        first_part, batch_bytes = 0, 0
        for part, part_bytes in sorted(
            self.parts.select("part", F.length("nodes")).collect()
        ):
            if batch_bytes and batch_bytes + part_bytes > BROADCAST_BYTES.of(
                self.parts
            ):
                yield self.parts.where(F.col("part").between(first_part, part - 1))
                first_part, batch_bytes = part, 0
            batch_bytes += part_bytes
        yield self.parts.where(F.col("part") >= first_part)

    def _leaf_sum(self, parts_batch: DataFrame) -> Column:
        trees = [
            (np.array(row.roots), np.frombuffer(row.nodes, NODE_DTYPE))
            for row in parts_batch.collect()
        ]
        encoding = self.coding
        broadcast_trees = parts_batch.sparkSession.sparkContext.broadcast(trees)

        @F.arrow_udf("double")
        def leaf_sum(features: pa.Array) -> pa.Array:
            bins = encoding.bins(pa.RecordBatch.from_struct_array(features))
            total = np.zeros(len(features))
            for roots, nodes in broadcast_trees.value:
                total += nodes["value"][
                    descend(
                        nodes,
                        roots[:, None],
                        bins,
                        np.arange(len(bins)),
                        MAX_TREE_DEPTH,
                    )
                ].sum(axis=0)
            return pa.array(total)

        return leaf_sum(F.struct(*encoding.medians))
