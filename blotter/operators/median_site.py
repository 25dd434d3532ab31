"""Per-group geometric median: the point that minimises the mean great-circle distance.

Weiszfeld's algorithm can take hundreds of iterations, too many to scan the data for each one.
Instead, each pass bins a group's points by ring and sector around its current site. The geometry
bounds the number of bins, so a single task can run any number of iterations on them in memory.

Distance is convex within a quarter of the globe. Merging points can therefore only reduce their
mean distance to any site, so the optimum over the bins is a lower bound on the true optimum. A
group has converged when the exact mean at its site is within the tolerance of that bound, usually
on the second pass.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, bearing, haversine_km, unit_vector
from blotter.functions.numbers import clamp
from blotter.operators.frames import union_by_name, deduplicate_with_weights
from blotter.operators.joins import lookup_join
from blotter.operators.sphere import unit_vectors
from blotter.runtime.session import register_pickle_by_value
from blotter.runtime.workspace import checkpoint

register_pickle_by_value(__name__)

# A bin's width and depth are 5% of its distance from the site, so under 80,000 cover the Earth.
_BIN_WIDTH = 0.05
_INNERMOST_KM = 1e-9

_MAX_PASSES = 30
_MAX_STEPS = 1_000
_BALANCE_TOLERANCE = 1e-6
_COINCIDENCE_TOLERANCE = 1e-13

_SITE_EVALUATION_SCHEMA = (
    "points bigint, mean_km double, bound_km double, next_lat double, next_lon double"
)


def find_geometric_medians(
    points: DataFrame, group: str, tolerance: float = 5e-4
) -> DataFrame:
    """Return each group's ``points`` count, ``site_lat``, ``site_lon`` and exact ``mean_km``.

    The input must have a non-null group column, ``lat`` and ``lon``, and the points of a group must
    lie within 90 degrees of each other. ``mean_km`` is the mean distance to the returned site, and
    is within a relative ``tolerance`` of the true minimum.
    """
    locations = checkpoint(deduplicate_with_weights(points, group, "lat", "lon"))
    sites = checkpoint(_compute_centroids(locations, group))
    site_cols = [group, "site_lat", "site_lon"]
    schema = f"{sites.schema.toDDL()}, {_SITE_EVALUATION_SCHEMA}"
    converged = F.col("mean_km") <= F.col("bound_km") * (1 + tolerance) + _INNERMOST_KM
    results = []
    for _ in range(_MAX_PASSES):
        bins = _bin_around_sites(lookup_join(locations, sites, group), site_cols)
        evaluated = checkpoint(
            bins.groupBy(site_cols).applyInPandas(_evaluate_site, schema)
        )
        results.append(
            evaluated.where(converged).select(
                group, "points", *site_cols[1:], "mean_km"
            )
        )
        sites = (
            evaluated.where(~converged)
            .select(group, "next_lat", "next_lon")
            .toDF(*site_cols)
        )
        if sites.isEmpty():
            return union_by_name(results)
    raise RuntimeError(
        f"some sites did not reach the tolerance in {_MAX_PASSES} passes"
    )


def _compute_centroids(locations: DataFrame, group: str) -> DataFrame:
    """Compute weighted centroids, clamped to each group's range so a single location is exact."""

    def weighted_mean(axis: str) -> Column:
        mean = F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")
        return clamp(mean, F.min(axis), F.max(axis)).alias(f"site_{axis}")

    return locations.groupBy(group).agg(weighted_mean("lat"), weighted_mean("lon"))


def _bin_around_sites(locations: DataFrame, site: list[str]) -> DataFrame:
    endpoints = [F.col(name) for name in ("site_lat", "site_lon", "lat", "lon")]
    ring = F.floor(F.log(F.greatest("km", F.lit(_INNERMOST_KM))) / _BIN_WIDTH)
    sector = F.floor(bearing(*endpoints) / _BIN_WIDTH)
    measures = {
        "km": F.col("km"),
        **dict(zip("xyz", unit_vector(F.col("lat"), F.col("lon")))),
    }
    return (
        locations.withColumn("km", haversine_km(*endpoints))
        .groupBy(*site, ring.alias("ring"), sector.alias("sector"))
        .agg(
            F.sum("weight").alias("points"),
            *(
                F.sum(value * F.col("weight")).alias(name)
                for name, value in measures.items()
            ),
        )
    )


def _evaluate_site(site: tuple, bins: pd.DataFrame) -> pd.DataFrame:
    """Return one group's exact mean distance, a lower bound on the optimum, and the next site."""
    start = unit_vectors(*site[1:])
    vector_sums = bins[["x", "y", "z"]].to_numpy()
    norms = np.linalg.norm(vector_sums, axis=1)
    num_points = bins["points"].sum()
    (x, y, z), lower_bound = _weiszfeld(
        vector_sums / norms[:, None], norms / num_points, start
    )
    next_site = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    result = (
        num_points,
        bins["km"].sum() / num_points,
        lower_bound * EARTH_RADIUS_KM,
        *next_site,
    )
    return pd.DataFrame([(*site, *result)])


def _weiszfeld(
    vectors: np.ndarray, weights: np.ndarray, estimate: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the weighted sum of angles to unit vectors; return the point and a lower bound.

    Uses the update of Vardi and Zhang ("The multivariate L1-median and associated data depth",
    2000), which stays defined when the estimate coincides with an input point. Larger steps and the
    nearest input point are also tried, because the plain update converges slowly where the
    objective is flat and near a heavily weighted point.
    """

    def angles_from(point: np.ndarray) -> np.ndarray:
        return 2 * np.arcsin(np.minimum(np.linalg.norm(vectors - point, axis=1) / 2, 1))

    def cost(point: np.ndarray) -> float:
        return weights @ angles_from(point)

    def apply_step(step: np.ndarray) -> np.ndarray:
        return (estimate + step) / np.linalg.norm(estimate + step)

    lower_bound = 0.0
    for _ in range(_MAX_STEPS):
        angles = angles_from(estimate)
        nonzero = angles > _COINCIDENCE_TOLERANCE
        offsets = vectors[nonzero] - estimate
        tangents = offsets - np.outer(offsets @ estimate, estimate)
        descent = (weights[nonzero] / np.linalg.norm(tangents, axis=1)) @ tangents
        slope = max(np.linalg.norm(descent) - weights[~nonzero].sum(), 0.0)
        # The optimum is at most twice the mean angle away, and the slope bounds the descent rate.
        lower_bound = max(
            lower_bound, (weights @ angles) * (1 - 2 * slope / weights.sum())
        )
        if slope <= _BALANCE_TOLERANCE:
            break
        step = (
            descent
            * slope
            / np.linalg.norm(descent)
            / (weights[nonzero] / angles[nonzero]).sum()
        )
        while cost(apply_step(2 * step)) < cost(apply_step(step)):
            step = 2 * step
        estimate = min(apply_step(step), vectors[angles.argmin()], key=cost)
    return estimate, lower_bound
