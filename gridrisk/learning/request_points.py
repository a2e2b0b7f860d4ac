"""Select a fixed number of weather request points near the stations using k-means."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, least, lit, pandas_udf

DEFAULT_REQUEST_BUDGET = 89
CENTRE_SCHEMA = "zone_no int, centre_lat double, centre_lon double"

# Converged once a centroid update would reduce the total squared distance by less than this ratio.
_CONVERGENCE_TOLERANCE = 0.005
_MEAN_POSITION = "struct(avg(latitude), avg(longitude)) AS mean"

Centres = list[tuple[float, float]]


class _ClusteringResult(NamedTuple):
    """Cluster centres and their total squared distance, before and after a centroid update."""

    total: float
    centres: Centres
    moved_total: float
    moved: Centres


def fit_centres(stations: DataFrame, budget: int = DEFAULT_REQUEST_BUDGET) -> Centres:
    """Return up to ``budget`` converged centres for stations with ``latitude`` and ``longitude``.

    Two initialisations are compared: MLlib's k-means and the cell centroids of the largest square
    grid within the budget. The better one is refined until convergence, so the result is never
    worse than that grid. ``stations`` is scanned several times and should be materialized.
    """
    positions = stations.select("latitude", "longitude")
    distinct_positions = positions.distinct().limit(budget + 1).collect()
    if len(distinct_positions) <= budget:
        return sorted(map(tuple, distinct_positions))
    kmeans_centres = _fit_k_means(positions, budget)
    grid_centres = _compute_grid_centroids(positions, math.isqrt(budget))
    best = min(
        _run_lloyd_step(positions, initial)
        for initial in (kmeans_centres, (grid_centres + kmeans_centres)[:budget])
    )
    while best.moved_total < best.total * (1 - _CONVERGENCE_TOLERANCE):
        candidate = _run_lloyd_step(positions, best.moved)
        if candidate.total >= best.total:
            # The remaining improvement was only floating-point noise.
            break
        best = candidate
    return best.centres


def assign_to_centres(stations: DataFrame, centres: Centres) -> DataFrame:
    """Add ``zone_no``, ``centre_lat`` and ``centre_lon`` of each station's nearest centre."""
    centre_coords = np.array(centres).reshape(-1, 2)

    # One matrix operation per batch is many times faster than a lambda over an array column.
    @pandas_udf(CENTRE_SCHEMA)
    def find_nearest_centre(latitude: pd.Series, longitude: pd.Series) -> pd.DataFrame:
        lat_delta = latitude.to_numpy()[:, None] - centre_coords[:, 0]
        lon_delta = longitude.to_numpy()[:, None] - centre_coords[:, 1]
        zone_no = (lat_delta**2 + lon_delta**2).argmin(axis=1)
        lat, lon = centre_coords[zone_no].T
        return pd.DataFrame({"zone_no": zone_no, "centre_lat": lat, "centre_lon": lon})

    assigned = stations.withColumn(
        "centre", find_nearest_centre("latitude", "longitude")
    )
    return assigned.select(*stations.columns, "centre.*")


def _fit_k_means(positions: DataFrame, n_clusters: int) -> Centres:
    features = positions.select(
        array_to_vector(array("latitude", "longitude")).alias("features")
    )
    model = KMeans(k=n_clusters, seed=0, maxIter=10).fit(features)
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _compute_grid_centroids(positions: DataFrame, cells_per_side: int) -> Centres:
    def to_cell_index(name: str, low: float, high: float) -> Column:
        index = floor((col(name) - low) / (high - low or 1) * cells_per_side)
        return least(index, lit(cells_per_side - 1))

    bounds = positions.agg(
        *(array(F.min(name), F.max(name)) for name in positions.columns)
    ).first()
    cell_indices = (
        to_cell_index(name, *extent) for name, extent in zip(positions.columns, bounds)
    )
    centroids = positions.groupBy(*cell_indices).agg(expr(_MEAN_POSITION))
    return sorted(tuple(row["mean"]) for row in centroids.collect())


def _run_lloyd_step(positions: DataFrame, centres: Centres) -> _ClusteringResult:
    """Run one iteration of Lloyd's algorithm, collecting one row per cluster to the driver."""
    zones = (
        assign_to_centres(positions, centres)
        .groupBy("zone_no")
        .agg(
            expr(
                "sum(pow(latitude - centre_lat, 2) + pow(longitude - centre_lon, 2)) AS total"
            ),
            expr("count(*) * (var_pop(latitude) + var_pop(longitude)) AS moved_total"),
            expr(_MEAN_POSITION),
        )
        .collect()
    )
    centroids = {zone["zone_no"]: tuple(zone["mean"]) for zone in zones}
    return _ClusteringResult(
        sum(zone["total"] for zone in zones),
        centres,
        sum(zone["moved_total"] for zone in zones),
        [centroids.get(zone_no, centre) for zone_no, centre in enumerate(centres)],
    )
