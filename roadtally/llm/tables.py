"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any extra columns present in its files.

    * ``documents``: doc_id, text, lang, source, n_chars
    * ``labels``: doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
    * ``benchmark``: item_id, text, the test items that training data must not contain
    * ``pages``: page_id, url, html
    """
    return spark.read.parquet(table_path(data_dir, name))
