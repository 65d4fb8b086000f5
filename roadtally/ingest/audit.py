"""Data quality checks for delivered bulletins. Loading is permissive, so these checks report what it discards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.domain import VALUE_COLUMNS
from roadtally.functions.cells import parse_reading_sql
from roadtally.functions.literals import sql_list
from roadtally.ingest import parsing


def audit_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each bulletin file's line count, missing month headers, annual value position and status."""
    line_counts = lines.groupBy("file_id").count()
    header_layouts = parsing.headers(lines).selectExpr(
        "file_id",
        "filter(sequence(1, 12), month -> element_at(value_cells, month) IS NULL) AS missing_months",
        "element_at(value_cells, -1) AS annual_cell",
    )
    status_sql = """CASE
        WHEN count IS NULL THEN 'missing'
        WHEN missing_months IS NULL THEN 'no_header'
        WHEN size(missing_months) > 0 OR annual_cell IS NULL THEN 'incomplete'
        ELSE 'ok'
    END AS status"""
    return (
        files.join(line_counts, "file_id", "left")
        .join(header_layouts, "file_id", "left")
        .withColumn("line_count", F.zeroifnull("count"))
        .selectExpr(
            "file_id",
            "file_name",
            "kind",
            "line_count",
            status_sql,
            "missing_months",
            "annual_cell",
        )
    )


def preview_files(lines: DataFrame) -> DataFrame:
    """Return the raw header ``title`` and first data line's ``first_value`` for each file and non-empty cell."""
    is_header = f"line_no = {parsing.BULLETIN_HEADER_LINE}"
    return (
        parsing.parse_leading_lines(lines)
        .selectExpr(
            "file_id", "kind", "line_no", "posexplode(cells) AS (position, cell)"
        )
        .filter("cell IS NOT NULL")
        .groupBy("file_id", "kind", F.expr("position + 1 AS cell_no"))
        .agg(
            F.expr(f"max(cell) FILTER (WHERE {is_header}) AS title"),
            F.expr(f"max(cell) FILTER (WHERE NOT {is_header}) AS first_value"),
        )
    )


def find_rejected_cells(lines: DataFrame) -> DataFrame:
    """Return one row per line dropped for an invalid station number and one per unparseable value.

    Bulletins use an empty cell or a dash for a missing value, so neither is reported.
    """
    value_map_sql = f"map_from_arrays(array({sql_list(VALUE_COLUMNS)}), texts)"
    cells = parsing.parse_metric_lines(lines).selectExpr(
        "file_id",
        "line_no",
        "if(station_id IS NULL, 'bad_station_number', 'bad_value') AS reason",
        f"explode(if(station_id IS NULL, map('station_id', number), {value_map_sql})) AS (column_name, cell_text)",
    )
    is_unparseable = (
        f"cell_text NOT IN ('', '-') AND {parse_reading_sql('cell_text')} IS NULL"
    )
    rejected = cells.filter(f"column_name = 'station_id' OR {is_unparseable}")
    return rejected.select("file_id", "line_no", "column_name", "reason", "cell_text")
