"""Column expressions that classify and rank stations by canton, road and annual traffic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.domain import CANTON_NAMES, REGION_CANTONS
from roadtally.functions.literals import map_lookup, sql_list

# Defined as SQL strings because the station dimension can also be stored as a SQL view.
ROAD_CATEGORY_SQL = "CASE left(road, 1) WHEN 'A' THEN 'Motorway' WHEN 'H' THEN 'National Road' ELSE 'Other' END"
IN_REGION_SQL = f"(canton IS NOT NULL AND canton IN ({sql_list(REGION_CANTONS)}))"
WINTER_NOTE_SQL = "notes RLIKE '(?i)winter'"
ESTIMATE_NOTE_SQL = "notes RLIKE '(?i)estimated'"


def road_category() -> Column:
    """``Motorway`` for A roads, ``National Road`` for H roads, else ``Other``."""
    return F.expr(ROAD_CATEGORY_SQL)


def in_region() -> Column:
    """Return whether ``canton`` is in the region. The result is never null."""
    return F.expr(IN_REGION_SQL)


def canton_label(canton_codes: Sequence[str]) -> Column:
    """Return a label such as ``Vaud (VD)`` for cantons in ``canton_codes``, falling back to the code for others."""
    return F.coalesce(
        map_lookup(
            "canton", {code: f"{CANTON_NAMES[code]} ({code})" for code in canton_codes}
        ),
        "canton",
    )


def traffic_rank_order(traffic_col: str) -> list[Column]:
    """Return the sort order for all station rankings: traffic descending with nulls last, then station id."""
    return [F.desc_nulls_last(traffic_col), F.asc("station_id")]


def traffic_rank_key(traffic_col: str) -> Column:
    """Return a ``max_by`` key that selects the station ranked first by :func:`traffic_rank_order`."""
    return F.expr(f"struct({traffic_col}, ~station_id)")
