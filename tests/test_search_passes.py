"""Test the partitioning of hyperparameter search chunks, which determines how many statistics each pass sends."""

from roadtally.ml import binned
from roadtally.ml.preparation import TrainingSample


def test_each_partition_contains_chunks_from_few_samples(spark, monkeypatch):
    monkeypatch.setattr(binned, "ROWS_PER_CHUNK", 10)
    df = spark.range(160).selectExpr(
        "id AS station_id", "double(id) AS adt_jan", "double(id) AS adt_oct"
    )
    samples = [TrainingSample("adt_oct", "true", 160, {"adt_jan": 80.0}, 80.0)] * 6
    chunks = binned.chunks(
        df,
        samples,
        [binned.BinEncoding({"adt_jan": 80.0}, {"adt_jan": [80.0]}, 0.0, 1.0)] * 6,
    )
    keys_by_partition = chunks.keys().glom().collect()
    assert sum(len(set(keys)) for keys in keys_by_partition) < len(
        keys_by_partition
    ) + len(samples)
    assert chunks.map(lambda item: len(item[1][0])).sum() == 6 * 160
