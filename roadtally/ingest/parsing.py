"""Parse the lines of report-style CSV files into rows.

The files are formatted for print: title lines, then a header, then one block of lines per station, in which only
the first line identifies the station. The order and spelling of value columns vary by office, so month positions
are resolved from each file's header.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.domain import MONTH_NAMES, VALUE_COLUMNS
from roadtally.functions.cells import (
    split_cells_sql,
    parse_reading_sql,
    parse_station_number_sql,
    trim_sql,
    unquote_sql,
)
from roadtally.functions.literals import sql_literal
from roadtally.operators.running import OrderedGroups, RunningAggregate

ENCODING = "ISO-8859-1"
BULLETIN_HEADER_LINE = 6
NOTES_HEADER_LINE = 5

# Cell positions are 1-based. The first six cells have fixed meanings; value cells follow.
BULLETIN_BLOCK_CELLS = {"number": 1, "station_name": 2, "canton": 4, "road": 5}
METRIC_CELL = 6
NOTES_BLOCK_CELLS = {"number": 1, "station_name": 2}
NOTE_CELLS = {"gap_from": 4, "gap_until": 5, "notes": 6}
FIXED_CELLS = 6

# One header regex per value column: months by number or English name (May also as "Mai"), then the annual value.
_MONTH_NAME_PATTERNS = {"May": "May|Mai"}
HEADER_PATTERNS = (
    *(
        rf"(?i)\A({month:02d}|{_MONTH_NAME_PATTERNS.get(name, name)})\z"
        for month, name in enumerate(MONTH_NAMES, start=1)
    ),
    r"\A(Year|20[0-9]{2}\z)",
)

# Columns that identify a row's source, in the sort order used to pick the latest row.
PROVENANCE_COLUMNS = ("delivered_at", "file_id", "line_no")

LINES_PER_SEGMENT = 65_536


def parse_bulletin_rows(lines: DataFrame) -> DataFrame:
    """Return one row per station and metric line, with its file's ``kind`` and provenance. Duplicates are kept."""
    metadata_cols = [
        *PROVENANCE_COLUMNS,
        "kind",
        "station_id",
        "station_name",
        "canton",
        "road",
        "metric_type",
    ]
    return (
        parse_metric_lines(lines)
        .filter("station_id IS NOT NULL")
        .selectExpr(
            *metadata_cols,
            f"transform(texts, text -> {parse_reading_sql('text')}) AS readings",
        )
        .selectExpr(
            *metadata_cols,
            *(
                f"readings[{index}] AS {column}"
                for index, column in enumerate(VALUE_COLUMNS)
            ),
        )
    )


def parse_metric_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that have a metric, with value cells in ``texts``. Invalid station numbers are kept."""
    data_lines = _parse_data_lines(
        lines, BULLETIN_HEADER_LINE, BULLETIN_BLOCK_CELLS, _locate_value_cells()
    )
    return data_lines.selectExpr(
        "*",
        f"{trim_sql(_cell_sql(METRIC_CELL))} AS metric_type",
        f"transform(header, cell_no -> {trim_sql(_cell_sql('cell_no'))}) AS texts",
    ).filter("metric_type != ''")


def headers(lines: DataFrame) -> DataFrame:
    """Return each bulletin's header line with its ``cells`` and ``value_cells``, the value columns' positions."""
    header_lines = lines.filter(F.col("line_no") == BULLETIN_HEADER_LINE)
    return _with_cells(header_lines).withColumn("value_cells", _locate_value_cells())


def parse_leading_lines(lines: DataFrame) -> DataFrame:
    """Split the header line and the line after it into ``cells``. Empty cells are null."""
    leading_lines = lines.filter(
        F.col("line_no").between(BULLETIN_HEADER_LINE, BULLETIN_HEADER_LINE + 1)
    )
    return _with_cells(leading_lines).withColumn(
        "cells", F.expr(f"transform(cells, cell -> {unquote_sql('cell')})")
    )


def note_rows(lines: DataFrame) -> DataFrame:
    """Return one row per note line. Dates remain strings, and notes with an invalid station number get a null id."""
    note_exprs = [
        f"coalesce({trim_sql(_cell_sql(cell_no))}, '') AS {name}"
        for name, cell_no in NOTE_CELLS.items()
    ]
    return (
        _parse_data_lines(
            lines, NOTES_HEADER_LINE, NOTES_BLOCK_CELLS, header=F.lit(True)
        )
        .selectExpr("file_id", "station_id", "station_name", *note_exprs)
        .filter("notes != ''")
    )


def _with_cells(lines: DataFrame) -> DataFrame:
    """Replace ``line_bytes`` with a ``cells`` string array. It is sized per line, so wide lines do not pad others.

    ``explode`` makes the split a separate plan step; otherwise every filter on a single cell would re-evaluate it.
    """
    cells_sql = split_cells_sql(f"decode(line_bytes, '{ENCODING}')")
    return lines.selectExpr(
        "* EXCEPT (line_bytes)", f"explode_outer(array({cells_sql})) AS cells"
    )


def _cell_sql(cell_no: int | str) -> str:
    """Return the SQL expression for a cell's value, which is null if the cell is empty or out of range."""
    return unquote_sql(f"try_element_at(cells, {cell_no})")


def _locate_value_cells() -> Column:
    """Return the position of the first matching header cell for each value column, or null if none matches."""
    cases = " ".join(
        f"WHEN title RLIKE {sql_literal(pattern)} THEN {i}"
        for i, pattern in enumerate(HEADER_PATTERNS)
    )
    titles = f"transform(cells, cell -> {trim_sql(unquote_sql('cell'))})"
    pattern_indices = f"transform({titles}, (title, index) -> CASE WHEN index < {FIXED_CELLS} THEN NULL {cases} END)"
    positions = ", ".join(
        f"nullif(int(array_position(named, {i})), 0)"
        for i in range(len(HEADER_PATTERNS))
    )
    return F.expr(
        f"transform(array({pattern_indices}), named -> array({positions}))[0]"
    )


def _parse_data_lines(
    lines: DataFrame, header_line: int, block_cells: Mapping[str, int], header: Column
) -> DataFrame:
    """Return the data lines of files with a header, with ``cells``, forward-filled block cells and ``station_id``.

    ``header`` is evaluated on the header line and forward-filled through the file like a block cell, which avoids a
    join on ``file_id``.
    """
    body = lines.filter(F.col("line_no") >= header_line)
    file_groups = OrderedGroups.measure(
        body, ["file_id"], ["line_no"], F.expr(f"line_no div {LINES_PER_SEGMENT}")
    )
    block_exprs = {
        name: f"if(line_no > {header_line}, {_cell_sql(cell_no)}, NULL)"
        for name, cell_no in block_cells.items()
    }
    forward_filled = file_groups.with_running(
        _with_cells(body),
        header=RunningAggregate(
            "nearest", F.when(F.col("line_no") == header_line, header)
        ),
        **{
            name: RunningAggregate("nearest", F.expr(expr))
            for name, expr in block_exprs.items()
        },
    )
    return (
        forward_filled.filter("header IS NOT NULL")
        .withColumns(
            {
                name: F.expr(trim_sql(f"coalesce({expr}, {name})"))
                for name, expr in block_exprs.items()
            }
        )
        .withColumn("station_id", F.expr(parse_station_number_sql("number")))
    )
