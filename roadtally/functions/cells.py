"""Parse and clean bulletin text cells. Helpers return SQL strings so they can be used inside array functions."""

from roadtally.functions.literals import sql_literal

# All Latin-1 whitespace characters, including the no-break space.
WHITESPACE = " \t\n\v\f\r\x85\xa0"

_READING_PATTERN = sql_literal(r"\A[+-]?[0-9]+(\.[0-9]+)?\z")
_STATION_NUMBER_PATTERN = sql_literal(r"\A[0-9]{1,18}\z")
_QUOTED_CELL_PATTERN = r'"((?:[^"]++|"")*+)"?'


def split_cells_sql(line: str) -> str:
    """Return SQL that splits a CSV line into a variable-length array of cells, preserving their quotes."""
    return f"regexp_extract_all(',' || {line}, {sql_literal(f',((?:{_QUOTED_CELL_PATTERN})?[^,]*+)')}, 1)"


def unquote_sql(cell: str) -> str:
    """Return SQL that unquotes a cell from :func:`split_cells_sql` and unescapes doubled quotes; null if empty."""
    unquoted_sql = f"""replace(regexp_replace({cell}, {sql_literal(f"^{_QUOTED_CELL_PATTERN}")}, '$1'), '""', '"')"""
    return f"""CASE WHEN {cell} IN ('', '""') THEN NULL WHEN startswith({cell}, '"') THEN {unquoted_sql} ELSE {cell} END"""


def trim_sql(cell: str) -> str:
    """Return SQL that strips leading and trailing whitespace from a cell."""
    return f"btrim({cell}, {sql_literal(WHITESPACE)})"


def parse_reading_sql(cell: str) -> str:
    """Return SQL that parses a trimmed cell such as ``12,345`` as a double.

    Only commas are accepted as thousands separators. Anything else (``7 100``, ``7'100``, ``7,100*``, ``1e3``,
    ``n/a``) yields null, because lenient parsing would turn a typo into a plausible reading.
    """
    number_sql = f"replace({cell}, ',')"
    return f"if({number_sql} RLIKE {_READING_PATTERN}, double({number_sql}), NULL)"


def parse_station_number_sql(cell: str) -> str:
    """Return SQL that parses a trimmed cell of 1 to 18 digits, such as ``064``, as a station id; null otherwise."""
    return f"if({cell} RLIKE {_STATION_NUMBER_PATTERN}, bigint({cell}), NULL)"
