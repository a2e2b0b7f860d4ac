"""Exact nearest-neighbour search that avoids quadratic cost in dense clusters.

A single-level grid join pairs every query with every site in a dense cell. Here, queries are first
joined to per-cell summaries. Each summary has a representative site, whose distance is an upper
bound on the result, and a bounding box, used to prune cells beyond that bound. The remaining dense
cells are subdivided and joined again; sparse cells are searched exhaustively at the end. Candidates
are never capped: a cell is pruned only when it cannot contain the nearest site.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    rint,
    struct,
    xxhash64,
)

from gridrisk.functions.geo import AXES, bounding_box_aggregates, great_circle_metres
from gridrisk.operators.joins import lookup_join
from gridrisk.session import materialize

SPARSE_CELL_THRESHOLD = 64
_SPLIT_FACTOR = 4


def find_nearest_site(
    queries_df: DataFrame,
    sites_df: DataFrame,
    max_distance_m: int,
    sparse_threshold: int = SPARSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return (query, site, distance_m) for each query that has a site within ``max_distance_m``.

    The inputs are (query, x, y, z) and (site, x, y, z). Distances are compared in whole metres,
    and ties are broken by the lowest site ID.
    """
    radius = max_distance_m + 1
    side = 2 * radius
    indexed_sites_df = sites_df.withColumn(
        "area", xxhash64(*(floor(col(axis) / side) for axis in AXES))
    )
    probes_df = queries_df
    for axis in AXES:
        low, high = (
            f"floor(({axis} + {offset}) / {side})" for offset in (-radius, radius)
        )
        probes_df = probes_df.withColumn(
            f"cube_{axis}", expr(f"explode(sequence({low}, {high}))")
        )
    probes_df = probes_df.withColumn(
        "area", xxhash64(*(f"cube_{axis}" for axis in AXES))
    )
    return find_nearest_site_in_areas(
        probes_df, indexed_sites_df, max_distance_m, side, sparse_threshold
    )


def find_nearest_site_in_areas(
    queries_df: DataFrame,
    sites_df: DataFrame,
    max_distance_m: int,
    area_side_m: float,
    sparse_threshold: int = SPARSE_CELL_THRESHOLD,
) -> DataFrame:
    """Like ``find_nearest_site``, but search only the areas listed in each query's rows.

    Both inputs have an additional ``area`` column; ``area_side_m`` is the width of an area.
    ``sites_df`` is scanned once per grid level, so it should be materialized.
    """

    def cell_key(level: int) -> Column:
        if level == 0:
            return col("area")
        side = area_side_m / _SPLIT_FACTOR**level
        return xxhash64("area", lit(level), *(rint(col(axis) / side) for axis in AXES))

    frontier_df = queries_df.selectExpr(
        "query", *AXES, "area AS parent", f"{max_distance_m} AS bound"
    )
    level_dfs = []
    while not level_dfs or not frontier_df.isEmpty():
        depth = len(level_dfs)
        summaries_df = sites_df.groupBy(
            cell_key(depth).alias("parent"), cell_key(depth + 1).alias("cell")
        ).agg(*bounding_box_aggregates("site", "cell"))
        level_dfs.append(
            materialize(_filter_candidate_cells(frontier_df, summaries_df), "nearest")
        )
        dense_df = level_dfs[-1].filter(f"is_open AND cell_size > {sparse_threshold}")
        frontier_df = dense_df.selectExpr("query", *AXES, "cell AS parent", "bound")

    candidates_df = reduce(DataFrame.union, level_dfs)
    cell_sites_df = sites_df.select(
        explode(array(*(cell_key(depth + 1) for depth in range(len(level_dfs))))).alias(
            "cell"
        ),
        "site",
        *(col(axis).alias(f"site_{axis}") for axis in AXES),
    )
    sparse_df = candidates_df.filter(
        f"is_open AND cell_size <= {sparse_threshold}"
    ).select("query", *AXES, "cell")
    sparse_matches_df = lookup_join(
        sparse_df, cell_sites_df, ["cell"], ["query"]
    ).select(
        "query", "site", great_circle_metres(f"{axis} - site_{axis}" for axis in AXES)
    )
    return (
        candidates_df.select("query", "site", "distance_m")
        .union(sparse_matches_df)
        .filter(f"distance_m <= {max_distance_m}")
        .groupBy("query")
        .agg(F.min(struct("distance_m", "site")).alias("best"))
        .select("query", "best.site", "best.distance_m")
    )


def _filter_candidate_cells(
    frontier_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Keep cells that may contain the nearest site; ``is_open`` marks those to search further."""
    box_deltas = (
        f"greatest(cell_low_{axis} - {axis}, {axis} - cell_high_{axis}, 0)"
        for axis in AXES
    )
    site_deltas = (f"{axis} - cell_{axis}" for axis in AXES)
    best = F.min(struct("distance_m", "cell_id")).over(Window.partitionBy("query"))
    return (
        lookup_join(frontier_df, summaries_df, ["parent"], ["query"])
        .withColumns(
            {
                "at_least_m": great_circle_metres(box_deltas),
                "distance_m": great_circle_metres(site_deltas),
            }
        )
        .filter("cell IS NOT NULL AND at_least_m <= bound")
        .withColumn("best", best)
        .filter("(at_least_m, cell_id) <= best")
        .selectExpr(
            "query",
            *AXES,
            "cell",
            "cell_size",
            "cell_id AS site",
            "distance_m",
            "at_least_m < distance_m AS is_open",
            "least(bound, best.distance_m) AS bound",
        )
    )
