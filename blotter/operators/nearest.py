"""Assign points to their nearest site, and move sites to the centroid of their points.

Points have finite ``lat`` and ``lon``; sites have a bigint ``site_id`` and finite ``site_lat`` and
``site_lon``. Ties are broken by lowest id. Up to ``max_broadcast_sites`` sites are sent to every
task and compared with whole Arrow batches of points; above that, a spatial grid join is used.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM
from blotter.operators.frames import union_by_name, deduplicate_with_weights
from blotter.operators.joins import collect_if_within_limit, lookup_join
from blotter.operators.proximity import join_within
from blotter.operators.sphere import nearest_index
from blotter.runtime.workspace import checkpoint

Batches = Iterator[pa.RecordBatch]

SITE_BROADCAST_LIMIT = 1_000

_SITE_COLUMNS = ("site_id", "site_lat", "site_lon")
_SITE_SUMS_SCHEMA = "site bigint, weight double, lat double, lon double"
_INITIAL_SEARCH_RADIUS_KM = 0.5


def with_nearest_site(
    points: DataFrame, sites: DataFrame, max_broadcast_sites: int = SITE_BROADCAST_LIMIT
) -> DataFrame:
    """Add the ``site_id`` of each point's nearest site. Return no rows if ``sites`` is empty."""
    site_rows = collect_if_within_limit(
        sites.select(*_SITE_COLUMNS), max_broadcast_sites
    )
    if site_rows is None:
        return _find_nearest_by_expanding_radius(points, sites.select(*_SITE_COLUMNS))
    if not site_rows:
        return points.withColumn("site_id", F.lit(None).cast("bigint")).filter(
            F.lit(False)
        )
    ids, *site_coords = _site_arrays(site_rows)

    def find_nearest(lat: pa.Array, lon: pa.Array) -> pa.Array:
        return pa.array(
            ids[nearest_index(lat.to_numpy(), lon.to_numpy(), *site_coords)]
        )

    # Mark the UDF non-deterministic so that a join on the result does not evaluate it twice.
    nearest_site_udf = F.arrow_udf(find_nearest, "bigint").asNondeterministic()
    return points.withColumn("site_id", nearest_site_udf("lat", "lon"))


def relocate_sites(
    points: DataFrame,
    sites: DataFrame,
    iterations: int,
    max_broadcast_sites: int = SITE_BROADCAST_LIMIT,
) -> DataFrame:
    """Run Lloyd's algorithm: repeatedly move each site to the mean of the points nearest to it.

    Returns the updated sites with the number of ``points`` assigned in the last iteration. A site
    with no points keeps its position. The input is read once and deduplicated into weighted
    locations.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    site_rows = collect_if_within_limit(
        sites.select(*_SITE_COLUMNS), max_broadcast_sites
    )
    if site_rows:
        return _relocate_broadcast_sites(points, site_rows, iterations)

    locations = checkpoint(deduplicate_with_weights(points, "lat", "lon"))
    weight = F.col("weight")
    centroid_cols = [
        F.coalesce(F.sum(weight * F.col(axis)) / F.sum(weight), F.max(site_col)).alias(
            site_col
        )
        for axis, site_col in (("lat", "site_lat"), ("lon", "site_lon"))
    ]
    point_count = F.coalesce(F.sum(weight), F.lit(0)).alias("points")
    for _ in range(iterations):
        assignments = with_nearest_site(locations, sites, max_broadcast_sites)
        by_site = assignments.unionByName(sites, allowMissingColumns=True).groupBy(
            "site_id"
        )
        sites = checkpoint(by_site.agg(*centroid_cols, point_count))
    return sites


def _site_arrays(sites: Sequence[Row]) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*sorted(sites))]


def _relocate_broadcast_sites(
    points: DataFrame, sites: Sequence[Row], iterations: int
) -> DataFrame:
    """Run Lloyd's algorithm on locations packed once into NumPy blocks to avoid row decoding."""
    ids, site_lat, site_lon = _site_arrays(sites)

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            block = np.array(
                [column.to_numpy() for column in batch.columns], dtype="float64"
            )
            yield pa.record_batch({"block": [block.tobytes()]})

    def sum_per_site(batches: Batches) -> Batches:
        sums = np.zeros((3, len(ids)))
        for block in (block for batch in batches for block in batch["block"]):
            lat, lon, weight = np.frombuffer(block.as_buffer()).reshape(3, -1)
            nearest = nearest_index(lat, lon, site_lat, site_lon)
            sums += [
                np.bincount(nearest, weight * value, len(ids))
                for value in (1, lat, lon)
            ]
        yield pa.record_batch(
            [np.arange(len(ids)), *sums], ["site", "weight", "lat", "lon"]
        )

    blocks = checkpoint(
        deduplicate_with_weights(points, "lat", "lon").mapInArrow(
            pack_batches, "block binary"
        )
    )
    for _ in range(iterations):
        partial_sums = blocks.mapInArrow(sum_per_site, _SITE_SUMS_SCHEMA)
        counts = np.zeros_like(ids)
        for site, weight, lat, lon in (
            partial_sums.groupBy("site").sum("weight", "lat", "lon").collect()
        ):
            if weight:
                counts[site], site_lat[site], site_lon[site] = (
                    weight,
                    lat / weight,
                    lon / weight,
                )
    updated_sites = pa.table(
        [ids, site_lat, site_lon, counts], [*_SITE_COLUMNS, "points"]
    )
    return points.sparkSession.createDataFrame(updated_sites)


def _find_nearest_by_expanding_radius(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each point's nearest site, expanding the search radius for unmatched locations."""
    candidates = sites.withColumnsRenamed(
        {"site_lat": "other_lat", "site_lon": "other_lon"}
    )
    nearest_site_id = F.min_by("site_id", F.struct("km", "site_id")).alias("site_id")
    unmatched = checkpoint(points.select("lat", "lon").distinct())
    matches, radius_km = [], _INITIAL_SEARCH_RADIUS_KM
    while True:
        pairs = join_within(unmatched, candidates, radius_km)
        matches.append(checkpoint(pairs.groupBy("lat", "lon").agg(nearest_site_id)))
        unmatched = checkpoint(unmatched.join(matches[-1], ["lat", "lon"], "left_anti"))
        if unmatched.isEmpty() or radius_km > math.pi * EARTH_RADIUS_KM:
            break
        radius_km *= 4
    join_key = F.struct("lat", "lon").alias("place")
    nearest_sites = union_by_name(matches).select(join_key, "site_id")
    return lookup_join(points.select("*", join_key), nearest_sites, "place").drop(
        "place"
    )
