"""Exact density-based clustering (DBSCAN) of points with integer coordinates, without pairwise comparisons.

Points with identical coordinates are aggregated into one weighted location. The disc around a location is decomposed
into horizontal intervals, and the weight in an interval is the difference of two prefix sums, so the cost per location
is independent of density. The plane is also divided into grid cells small enough that all points in a cell are
neighbours, so clusters are the connected components of a graph of cells instead of points.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.components import connected_components
from roadtally.operators.joins import join_lookup
from roadtally.sources.scratch import materialize

_COORDINATE_COLUMNS = ["x", "y"]
_CELL_COLUMNS = ["cell_x", "cell_y"]


@dataclass(frozen=True)
class _Grid:
    """Grid and neighbourhood geometry for a given search radius."""

    squared_radius: int

    @property
    def half_widths(self) -> dict[int, int]:
        """The half-width of the disc at each vertical offset."""
        radius = math.isqrt(self.squared_radius)
        return {
            dy: math.isqrt(self.squared_radius - dy * dy)
            for dy in range(-radius, radius + 1)
        }

    @property
    def side(self) -> int:
        """The side length of the largest cell whose opposite corners are still neighbours."""
        return math.isqrt(self.squared_radius // 2) + 1

    def cell(self, coordinate_sql: str) -> str:
        """Return a SQL expression for the cell index of a coordinate."""
        return f"(({coordinate_sql}) - pmod({coordinate_sql}, {self.side})) div {self.side}"

    def weight_in_reach(
        self, locations_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Sum the ``weight`` of candidates within each location's radius, per non-empty horizontal strip of a cell."""
        prefix_sums_sql = ", ".join(
            f"sum(if(pmod(x, {self.side}) < {end}, weight, 0))"
            for end in range(self.side + 1)
        )
        strips_df = candidates_df.groupBy(F.expr("y AS strip_y"), "cell_x").agg(
            F.expr(f"array({prefix_sums_sql}) AS totals")
        )

        disc_sql = ", ".join(
            f"struct({dy}, {dx})" for dy, dx in self.half_widths.items()
        )
        # Each location explodes into about 200 intervals, which byte-based partition sizing does not account for.
        locations_df = locations_df.repartition(
            locations_df.sparkSession.sparkContext.defaultParallelism
        )
        intervals_df = locations_df.selectExpr(
            *_COORDINATE_COLUMNS, f"inline(array({disc_sql})) AS (dy, dx)"
        ).selectExpr(
            *_COORDINATE_COLUMNS,
            "dx",
            "y + dy AS strip_y",
            f"explode(sequence({self.cell('x - dx')}, {self.cell('x + dx')})) AS cell_x",
        )
        offset_sql = f"x - cell_x * {self.side}"
        interval_weight_sql = f"totals[int(least({offset_sql} + dx + 1, {self.side}))] - totals[int(greatest({offset_sql} - dx, 0))]"
        return (
            join_lookup(
                intervals_df,
                materialize(strips_df),
                ["strip_y", "cell_x"],
                spread_by=_COORDINATE_COLUMNS,
            )
            .selectExpr(
                *_COORDINATE_COLUMNS,
                "cell_x",
                f"{self.cell('strip_y')} AS cell_y",
                f"{interval_weight_sql} AS weight",
            )
            .filter("weight > 0")
        )


def density_clusters(
    points_df: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Cluster points (``id``, ``x``, ``y``) and return ``id``, ``n_neighbours``, ``point_role`` and ``cluster_id``.

    A point counts as its own neighbour. It is ``core`` if it has at least ``min_neighbours``, ``border`` if it is
    within the radius of a core point, and ``noise`` otherwise. A cluster's ID is its minimum core point ID; a border
    point is assigned the minimum cluster ID within its radius.
    """
    grid = _Grid(math.floor(round(radius * radius, 6)))
    points_df = materialize(points_df)
    locations_df = (
        points_df.groupBy(*_COORDINATE_COLUMNS)
        .agg(F.count("*").alias("weight"), F.min("id").alias("lowest_id"))
        .selectExpr("*", f"{grid.cell('x')} AS cell_x", f"{grid.cell('y')} AS cell_y")
    )
    neighbour_counts_df = (
        grid.weight_in_reach(locations_df, locations_df)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.sum("weight").alias("n_neighbours"))
    )
    locations_df = materialize(
        locations_df.join(neighbour_counts_df, _COORDINATE_COLUMNS)
    )

    is_core = f"n_neighbours >= {min_neighbours}"
    role_sql = f"CASE WHEN {is_core} THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS point_role"
    labelled_df = locations_df.join(
        _assign_clusters_within_radius(
            grid, locations_df, locations_df.filter(is_core)
        ),
        _COORDINATE_COLUMNS,
        "left",
    )
    labels_df = materialize(
        labelled_df.selectExpr(
            *_COORDINATE_COLUMNS, "n_neighbours", role_sql, "cluster_id"
        )
    )
    return join_lookup(
        points_df, labels_df, _COORDINATE_COLUMNS, spread_by=["id"]
    ).drop(*_COORDINATE_COLUMNS)


def _assign_clusters_within_radius(
    grid: _Grid, locations_df: DataFrame, cores_df: DataFrame
) -> DataFrame:
    """Return the minimum ``cluster_id`` of the core points within each location's radius, omitting locations with none."""
    cells_df = cores_df.groupBy(*_CELL_COLUMNS).agg(F.min("lowest_id").alias("node"))
    reachable_cells_df = (
        grid.weight_in_reach(locations_df, cores_df)
        .select(*_COORDINATE_COLUMNS, *_CELL_COLUMNS)
        .distinct()
    )
    reachable_cells_df = materialize(
        reachable_cells_df.join(cells_df, _CELL_COLUMNS).select(
            *_COORDINATE_COLUMNS, "node"
        )
    )
    edges_df = (
        cores_df.join(cells_df, _CELL_COLUMNS)
        .selectExpr(*_COORDINATE_COLUMNS, "node AS a")
        .join(reachable_cells_df, _COORDINATE_COLUMNS)
        .selectExpr("a", "node AS b")
    )
    components_df = reachable_cells_df.join(connected_components(edges_df), "node")
    return components_df.groupBy(*_COORDINATE_COLUMNS).agg(
        F.min("component").alias("cluster_id")
    )
