"""Spatial proximity joins, implemented as equi-joins on grid cells.

The grids divide 3D space around the Earth into cubes. A chord is never longer than its great-circle
arc, so points within a given surface distance are also within that distance on every axis.
"""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from blotter.operators.frames import union_by_name
from blotter.operators.heavy_hitters import heavy_hitters
from blotter.operators.joins import (
    HOT_KEY_FRACTION,
    broadcast_if_small,
    is_broadcastable,
    lookup_join,
)
from blotter.runtime.workspace import Store, checkpoint, scratch_tables

_AXES = ("_x", "_y", "_z")

# Larger cubes replicate each point less, but produce more candidate pairs to filter out.
_SEARCH_CUBE_RADII = 5
_ROUNDING_MARGIN = 1.000001

# The same trade-off applies to time: the length of a period, as a multiple of the lookback window.
_SEARCH_PERIOD_SPANS = 4

# The points of a cube and day are compared individually if there are at most _FEW_SPOTS, or if the
# cube edge is at most _LEAST_EDGE_KM. Otherwise their bounding box is compared, and the cube is
# subdivided by _DIVISIONS on each axis for probes where the box test is inconclusive.
_FEW_SPOTS = 16
_LEAST_EDGE_KM = 1e-6
_DIVISIONS = 4

# A conservative bound on the rounding error of the chord distance between two locations.
_DISTANCE_TOLERANCE_KM = 1e-9

# Points in sparse cubes, points in dense cubes, and the dense cubes' bounding boxes (if any).
_CubeSplit = tuple[DataFrame, DataFrame, DataFrame | None]


def _grid_position(lat: str, lon: str, edge_km: float) -> list[Column]:
    return [
        axis * (EARTH_RADIUS_KM / edge_km)
        for axis in unit_vector(F.col(lat), F.col(lon))
    ]


def _chord_km(radius_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)


def _inner_cube_edge_km(radius_km: float) -> float:
    """Return the edge length of a cube in which any two points are within the radius."""
    return 0.999 * _chord_km(radius_km) / math.sqrt(3)


def _km_to_other() -> Column:
    return haversine_km(
        F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")
    )


def join_within(
    points: DataFrame,
    other_points: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame] = DataFrame.join,
) -> DataFrame:
    """Join points (``lat``, ``lon``) to others (``other_lat``, ``other_lon``) within the radius.

    Pairs must also match on the ``on`` columns, in both type and value. Their distance is added as
    ``km``. Each row of ``points`` is replicated to every cube its search radius touches, fewer than
    three on average; ``other_points`` is not replicated. ``join_fn`` joins ``other_points`` to the
    replicated rows on a named key column.
    """
    edge_km = _SEARCH_CUBE_RADII * radius_km
    buffer = _ROUNDING_MARGIN / _SEARCH_CUBE_RADII
    replicated = points.withColumns(
        dict(zip(_AXES, _grid_position("lat", "lon", edge_km)))
    )
    for axis in _AXES:
        cube_range = F.sequence(
            F.floor(F.col(axis) - buffer), F.floor(F.col(axis) + buffer)
        )
        replicated = replicated.withColumn(axis, F.explode(cube_range))
    replicated = replicated.select(
        *points.columns, F.xxhash64(*_AXES, *on).alias("_cube")
    )
    cube_coords = map(F.floor, _grid_position("other_lat", "other_lon", edge_km))
    indexed = other_points.withColumn("_cube", F.xxhash64(*cube_coords, *on)).drop(*on)

    # Prefilter on latitude, which eliminates most candidates without any trigonometry.
    max_lat_diff = _ROUNDING_MARGIN * math.degrees(radius_km / EARTH_RADIUS_KM)
    lat, other_lat = F.col("lat"), F.col("other_lat")
    lat_filter = (F.abs(lat - other_lat) <= max_lat_diff) | (
        F.greatest(F.abs(lat), F.abs(other_lat)) > 90
    )
    candidates = join_fn(indexed, replicated, "_cube").filter(lat_filter).drop("_cube")
    return candidates.withColumn("km", _km_to_other()).filter(F.col("km") <= radius_km)


def count_near_repeats(
    events: DataFrame, group: str, radius_km: float, days: int
) -> DataFrame:
    """Count each group's ``incidents`` and the ``near_repeats`` among them.

    ``events`` has the group column, ``lat``, ``lon``, ``day`` (a day number) and ``report_no``.
    An event is a near repeat if an event from a different report occurred within the radius, one to
    ``days`` days earlier.

    Events are aggregated into one point per location, day and group. In dense areas, an aggregation
    over small cubes identifies repeats without pairwise comparisons. Only the remaining points, the
    probes, need a neighbour search, which compares them with dense clusters by bounding box.
    """
    if radius_km <= 0 or days < 1:
        raise ValueError("the radius and the number of days must be positive")
    events = checkpoint(
        events.selectExpr(f"{group} AS _group", "lat", "lon", "day", "report_no")
    )
    points = checkpoint(_aggregate_event_points(events))
    with scratch_tables(points.sparkSession) as store:
        cube_split = _split_into_cubes(
            points.withColumn("parent", F.col("day")),
            _inner_cube_edge_km(radius_km),
            store,
        )
        probes = _filter_sparse_points(cube_split, points.columns, radius_km, days)
        matched_probes = _find_probes_with_prior_events(
            probes, cube_split, radius_km, days, store
        )

    # If only one report precedes a point, that report's own events there are not repeats.
    prior_report = F.col("earlier_lowest")
    self_matches = matched_probes.filter(
        (prior_report == F.col("earlier_highest"))
        & prior_report.between(F.col("lowest"), F.col("highest"))
    ).select("lat", "lon", "day", prior_report.alias("report_no"))
    excluded_events = events.join(
        broadcast_if_small(self_matches), self_matches.columns, "left_semi"
    )

    # Count every event as a repeat, then subtract unmatched probes and self-matches.
    partial_counts = [
        points.selectExpr("_group", "events AS incidents", "events AS repeats"),
        probes.selectExpr("_group", "0 AS incidents", "-events AS repeats"),
        matched_probes.selectExpr("_group", "0 AS incidents", "events AS repeats"),
        excluded_events.selectExpr("_group", "0 AS incidents", "-1 AS repeats"),
    ]
    totals = F.sum("incidents").alias("incidents"), F.sum("repeats").alias(
        "near_repeats"
    )
    return (
        union_by_name(partial_counts).groupBy(F.col("_group").alias(group)).agg(*totals)
    )


def _aggregate_event_points(events: DataFrame) -> DataFrame:
    """Count events per location, day and group, with their lowest and highest report number."""
    report_range = F.min("report_no").alias("lowest"), F.max("report_no").alias(
        "highest"
    )
    return events.groupBy("lat", "lon", "day", "_group").agg(
        F.count("*").alias("events"), *report_range
    )


def _filter_sparse_points(
    spots: _CubeSplit, columns: Sequence[str], radius_km: float, days: int
) -> DataFrame:
    """Drop points preceded by two distinct reports in their cube during the lookback window.

    Cubes are small enough that any two points in one are within the radius. Each bounding box is
    evaluated in place of its points, so even the densest cube has only a few rows per day.
    """
    sparse_points, dense_points, boxes = spots
    df = sparse_points.select(*columns)
    if boxes is not None:
        representatives = boxes.select("lat", "lon", "day", "lowest", "highest", "cube")
        df = df.unionByName(representatives, allowMissingColumns=True)
    position = _grid_position("lat", "lon", _inner_cube_edge_km(radius_km))
    lookback = (
        Window.partitionBy(*map(F.floor, position))
        .orderBy("day")
        .rangeBetween(-days, -1)
    )
    at_most_one_report = (
        F.min("lowest").over(lookback).eqNullSafe(F.max("highest").over(lookback))
    )
    has_nulls = F.isnull("lat") | F.isnull("lon") | F.isnull("day")
    flagged = df.withColumn("quiet", at_most_one_report | has_nulls)
    probes = checkpoint(flagged.filter("quiet").drop("quiet"))
    if boxes is None:
        return probes
    box_probes = lookup_join(
        dense_points, probes.select("cube").dropna(), "cube"
    ).select(*columns)
    return union_by_name(
        [probes.filter("cube IS NULL").drop("cube"), checkpoint(box_probes)]
    )


def _split_into_cubes(spots: DataFrame, edge_km: float, store: Store) -> _CubeSplit:
    """Split each ``parent`` into cubes; return the sparse points, dense points and bounding boxes.

    Each box holds the extent and report number range of one dense ``cube``, plus the location of a
    representative point.
    """
    cube_key = F.xxhash64(
        "parent", *map(F.floor, _grid_position("lat", "lon", edge_km))
    )
    spots = spots.withColumn("cube", cube_key)
    counts = spots.groupBy("cube").count()
    dense_cubes = checkpoint(
        counts.filter((F.col("count") > _FEW_SPOTS) & (edge_km > _LEAST_EDGE_KM))
    )
    if dense_cubes.isEmpty():
        return spots, spots.limit(0), None
    flagged = store(lookup_join(spots, dense_cubes, "cube", "left"))
    axes = _grid_position("lat", "lon", 1.0)
    dense_points = flagged.dropna(subset="count")
    boxes = dense_points.groupBy("parent", "cube", "day").agg(
        F.array(*map(F.min, axes)).alias("least"),
        F.array(*map(F.max, axes)).alias("most"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.min(F.struct("lat", "lon")).alias("place"),
    )
    return (
        flagged.filter("count IS NULL"),
        dense_points,
        store(boxes.select("*", "place.*").drop("place")),
    )


def _classify_by_bounding_box(
    box_pairs: DataFrame, probe_cols: Sequence[str], radius_km: float
) -> DataFrame:
    """Keep probe-box pairs that overlap the radius, fully (``within``) or partly (``unsure``).

    A probe that already has two distinct reports within its radius needs no further search, so its
    pairs are never flagged ``unsure``.
    """
    min_distance = max_distance = F.lit(0.0)
    for axis, coord in enumerate(_grid_position("other_lat", "other_lon", 1.0)):
        below = F.col("least")[axis] - coord
        above = coord - F.col("most")[axis]
        min_distance = F.hypot(min_distance, F.greatest(below, above, F.lit(0.0)))
        max_distance = F.hypot(max_distance, F.least(below, above))
    chord = _chord_km(radius_km)
    is_within = F.col("within")
    window = Window.partitionBy(*probe_cols)
    min_report = F.min(F.when(is_within, F.col("lowest"))).over(window)
    max_report = F.max(F.when(is_within, F.col("highest"))).over(window)
    return (
        box_pairs.filter(min_distance <= chord + _DISTANCE_TOLERANCE_KM)
        .withColumn("within", max_distance < chord - _DISTANCE_TOLERANCE_KM)
        .select(*probe_cols, "cube", "lowest", "highest", "within")
        .withColumn("unsure", ~is_within & min_report.eqNullSafe(max_report))
    )


def _join_isolating_hot_keys(
    probes: DataFrame, points: DataFrame, key: str
) -> DataFrame:
    """Inner join probes to points, using a separate lookup join for keys confirmed hot by count.

    Salting the whole join would replicate a period's points to every task for each possibly hot key.
    """
    if is_broadcastable(points):
        return probes.join(F.broadcast(points), key)
    hot_keys = heavy_hitters(probes, key, round(1 / HOT_KEY_FRACTION)).collect()
    is_hot = F.col(key).isin([row[key] for row in hot_keys])
    non_hot_pairs = probes.filter(~is_hot).hint("merge").join(points, key)
    if not hot_keys:
        return non_hot_pairs
    return union_by_name(
        [non_hot_pairs, lookup_join(probes.filter(is_hot), points.filter(is_hot), key)]
    )


def _join_earlier_points(
    points: DataFrame,
    probes: DataFrame,
    radius_km: float,
    days: int,
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    """Join probes to points in the radius whose ``day`` is one to ``days`` before ``other_day``.

    The join key includes the period, so a probe is replicated only if its lookback window spans
    two periods.
    """
    day = F.col("day")
    first_day = F.col("other_day") - days
    last_day = F.col("other_day") - 1

    def to_period(day_col: Column) -> Column:
        return F.floor(day_col / (_SEARCH_PERIOD_SPANS * days))

    def join_within_lookback(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        """Join and filter to the lookback window before any distances are computed."""
        return join_fn(left, right, key).filter(day.between(first_day, last_day))

    points = points.withColumn("period", to_period(day))
    probes = probes.withColumn(
        "period", F.explode(F.sequence(to_period(first_day), to_period(last_day)))
    )
    return join_within(points, probes, radius_km, ["period"], join_within_lookback)


def _answers(
    questions: DataFrame, spots: _CubeSplit, radius_km: float, days: int, store: Store
) -> Iterator[DataFrame]:
    """Yield the probes in ``questions`` paired with prior points and boxes fully in the radius."""
    probe_cols = questions.columns
    edge_km = _inner_cube_edge_km(radius_km)
    sparse_points, dense_points, boxes = spots
    # Without dense cubes, the join key is not skewed on either side.
    join_fn = DataFrame.join if boxes is None else _join_isolating_hot_keys
    yield _join_earlier_points(sparse_points, questions, radius_km, days, join_fn)
    box_pairs = boxes and _join_earlier_points(
        boxes, questions, 2 * radius_km, days, join_fn
    )
    while boxes is not None:
        classified = store(_classify_by_bounding_box(box_pairs, probe_cols, radius_km))
        yield classified.filter("within")
        unresolved = classified.filter("unsure").select(
            *probe_cols, F.col("cube").alias("parent")
        )
        if unresolved.isEmpty():
            return
        child_points = dense_points.selectExpr(
            "lat", "lon", "day", "lowest", "highest", "cube AS parent"
        )
        edge_km /= _DIVISIONS
        sparse_points, dense_points, boxes = _split_into_cubes(
            child_points, edge_km, store
        )
        yield lookup_join(unresolved, sparse_points, "parent").filter(
            _km_to_other() <= radius_km
        )
        box_pairs = boxes and lookup_join(unresolved, boxes, "parent")


def _find_probes_with_prior_events(
    probes: DataFrame, spots: _CubeSplit, radius_km: float, days: int, store: Store
) -> DataFrame:
    """Return probes with nearby events in the lookback window, and those events' report range."""
    aliases = {name: f"other_{name}" for name in probes.columns}
    matches = _answers(
        probes.withColumnsRenamed(aliases), spots, radius_km, days, store
    )
    pairs = union_by_name(
        df.select(*aliases.values(), "lowest", "highest") for df in matches
    )
    report_ranges = pairs.groupBy(*aliases.values()).agg(
        F.min("lowest"), F.max("highest")
    )
    return checkpoint(
        report_ranges.toDF(*probes.columns, "earlier_lowest", "earlier_highest")
    )
