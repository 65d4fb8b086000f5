"""Column-level profiling of a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.literals import sql_list


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and exact row, null and distinct counts.

    The table is scanned once. It is unpivoted and grouped by column and value, which distributes the distinct counts
    across the cluster. Values keep their original type so that numbers are compared numerically.
    """
    data_types = sorted({data_type for _, data_type in df.dtypes})
    value_columns = [f"as_type_{index}" for index in range(len(data_types))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(position),
                *(
                    f"`{column}`" if value_type == data_type else "NULL"
                    for value_type in data_types
                ),
            ]
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    is_null_sql = " AND ".join(
        f"{value_column} IS NULL" for value_column in value_columns
    )
    counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (ordinal_position, {', '.join(value_columns)})"
        )
        .groupBy("ordinal_position", *value_columns)
        .count()
        .groupBy("ordinal_position")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(count) FILTER (WHERE {is_null_sql}) AS null_count"),
            F.expr(f"count_if(NOT ({is_null_sql})) AS distinct_count"),
        )
    )
    metadata_columns = ["table_name", "column_name", "ordinal_position", "data_type"]
    metadata_rows_sql = ", ".join(
        f"({sql_list([table_name, column, position, data_type])})"
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    metadata = df.sparkSession.sql(f"VALUES {metadata_rows_sql}").toDF(
        *metadata_columns
    )
    return (
        metadata.join(counts, "ordinal_position", "left")
        .select(*metadata_columns, *counts.columns[1:])
        .fillna(0)
    )
