"""Test operators against brute-force results, using both execution strategies where applicable."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from blotter.operators import joins, proximity
from blotter.operators.dictionary import filter_by_dictionary, with_dictionary_matches
from blotter.operators.grid_clusters import with_clusters
from blotter.operators.heavy_hitters import heavy_hitters
from blotter.operators.itemsets import find_frequent_itemsets
from blotter.operators.median_site import find_geometric_medians
from blotter.operators.membership import rows_with_keys, rows_without_keys
from blotter.operators.nearest import relocate_sites, with_nearest_site
from blotter.operators.proximity import count_near_repeats, join_within
from blotter.operators.sampling import sample_per_group
from blotter.operators.set_matching import find_best_matches
from tests.builders import distance_km
from tests.compare import assert_rows_equal, get_physical_plan

POINT_SCHEMA = "lat double, lon double"
SITE_SCHEMA = "site_id bigint, site_lat double, site_lon double"


def generate_points(count, lat=38.5, lon=-117.0, spread=0.01, seed=1):
    rng = random.Random(seed)
    return [(rng.gauss(lat, spread), rng.gauss(lon, spread)) for _ in range(count)]


def test_broadcast_depends_on_measured_bytes(spark, settings):
    settings(
        {
            joins.BROADCAST_LIMIT_SETTING: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def get_join_plan(text):
        lookup_df = spark.range(10).withColumn("text", F.lit(text))
        return get_physical_plan(
            spark.range(100).join(joins.broadcast_if_small(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan("short")
    assert "BroadcastHashJoin" not in get_join_plan("long" * 50)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_reduces_skew_and_matches_plain_join(spark, settings, how):
    settings({"spark.sql.adaptive.enabled": "false"})
    key_expr = "CASE id % 4 WHEN 0 THEN 8 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id div 4 END AS key"
    df = spark.range(20_000, numPartitions=8).selectExpr(key_expr, "id")
    lookup_df = spark.range(4_000).selectExpr("id div 2 AS key", "id AS entry")
    joined_df = joins.lookup_join(df, lookup_df, "key", how)
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how).collect())
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    max_key_rows_per_partition = partition_counts_df.agg(F.max("count")).first()[0]
    assert (
        max_key_rows_per_partition
        <= joined_df.groupBy("key").count().agg(F.max("count")).first()[0] / 2
    )


@pytest.mark.parametrize(
    "limit, way", [(20_000, "BroadcastHashJoin"), (2_400, "SortMergeJoin")]
)
def test_semi_and_anti_joins_with_both_strategies(spark, settings, limit, way):
    settings(
        {
            joins.BROADCAST_LIMIT_SETTING: limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    values = [*range(-2_000, 9_000), *[7] * 3_000, None]
    keys = range(-700, 6_300, 7)
    df, keys_df = (
        spark.createDataFrame([(value,) for value in side], "key bigint")
        for side in (values, keys)
    )
    for filter_fn, keep_matches in ((rows_with_keys, True), (rows_without_keys, False)):
        result_df = filter_fn(df, keys_df, "key")
        assert way in get_physical_plan(result_df)
        assert_rows_equal(
            result_df, [(value,) for value in values if (value in keys) == keep_matches]
        )


@pytest.mark.parametrize("inline_limit", [100, 1], ids=["inlined", "joined"])
def test_dictionary_lookup_does_not_drop_or_duplicate_rows(spark, inline_limit):
    texts = ["a b a", "a b a", "\tc", "ab", "", None]
    entries = [("a", "x"), ("a", "x"), ("a", "y"), ("c", "y"), ("", "x"), (None, "x")]
    result_df = with_dictionary_matches(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        spark.createDataFrame(entries, "token string, label string"),
        ["x", "y", "z"],
        inline_limit,
    )
    expected = [("a b a", ["a", "a"], ["a", "a"], [])] * 2 + [("\tc", [], ["c"], [])]
    assert_rows_equal(result_df, expected + [(text, [], [], []) for text in texts[3:]])


@pytest.mark.parametrize("inline_limit", [100, 1], ids=["inlined", "joined"])
def test_dictionary_filter_keeps_rows_with_matching_token(spark, inline_limit):
    df = spark.createDataFrame(
        zip(["b a a", "b a a", "\tc", "ab", "", None]), "text string"
    )
    dictionary_df = spark.createDataFrame(
        zip(["a", "a", "c", "", None]), "token string"
    )
    result_df = filter_by_dictionary(df, "text", dictionary_df, inline_limit)
    assert_rows_equal(result_df, zip(["b a a", "b a a", "\tc"]))


def test_single_label_matches_whole_tokens_only(spark):
    words = [
        "".join(chars) for size in range(1, 6) for chars in product("0.\\", repeat=size)
    ]
    words += ["é", "\U0001f600", "(", "a|b", "#", "-"]
    vocabulary = {*words[::2], *words[-6:], "0\t0", ""}
    texts = [" ".join(words), "\t".join(reversed(words)) + "\n", "0\t0", "a", "", None]
    result_df = with_dictionary_matches(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        spark.createDataFrame(
            [(word, "x") for word in vocabulary], "token string, label string"
        ),
        ["x"],
    )
    expected = [
        (text, [word for word in (text or "").split() if word in vocabulary])
        for text in texts
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("centre", [(38.5, -117.0), (89.99, -150.0), (0.0, 180.0)])
def test_radius_join_matches_brute_force(spark, centre):
    left, right = (
        generate_points(120, *centre, spread=0.002, seed=seed) for seed in (1, 2)
    )
    right_df = spark.createDataFrame(right, "other_lat double, other_lon double")
    pairs_df = join_within(spark.createDataFrame(left, POINT_SCHEMA), right_df, 0.1)
    expected = [(*a, *b) for a, b in product(left, right) if distance_km(*a, *b) <= 0.1]
    assert expected
    assert_rows_equal(pairs_df.select("lat", "lon", "other_lat", "other_lon"), expected)


@pytest.mark.parametrize("spread, reports", [(0.0005, 500), (0.004, 500), (0.002, 2)])
def test_near_repeats_match_brute_force(spark, spread, reports):
    rng = random.Random(3)
    points = generate_points(60, spread=spread)
    days = range(-30, 30)
    events = [
        (
            rng.choice([1, 2, None]),
            *rng.choice(points),
            rng.choice(days),
            rng.randrange(reports),
        )
        for _ in range(300)
    ]
    # Three reports share a location and day; only the middle report number also occurs a day earlier.
    events += 2 * [
        (1, 40.0, -110.0, *event) for event in ((0, 5), (1, 4), (1, 5), (1, 6))
    ]

    def is_repeat(lat, lon, day, report_no):
        return any(
            1 <= day - other_day <= 7
            and report_no != other_report_no
            and distance_km(lat, lon, *point) <= 0.2
            for _, *point, other_day, other_report_no in events
        )

    totals = Counter(area for area, *_ in events)
    repeats = Counter(area for area, *event in events if is_repeat(*event))
    df = spark.createDataFrame(
        events, f"area bigint, {POINT_SCHEMA}, day int, report_no bigint"
    )
    expected = [(area, total, repeats[area]) for area, total in totals.items()]
    assert_rows_equal(count_near_repeats(df, "area", 0.2, 7), expected)


@pytest.mark.parametrize("days", [1, 7])
def test_near_repeats_lookback_window_is_consistent_across_days(spark, days):
    cases = list(product(range(-30, 30), {0, 1, days, days + 1}))
    events = [
        (gap, 38.0 + i * 0.01 + offset * 0.0015, -117.0, start + offset * gap, offset)
        for i, (start, gap) in enumerate(cases)
        for offset in (0, 1)
    ]
    df = spark.createDataFrame(
        events, f"gap bigint, {POINT_SCHEMA}, day int, report_no bigint"
    )
    expected = {(gap, 120, 60 * (1 <= gap <= days)) for _, gap in cases}
    assert_rows_equal(count_near_repeats(df, "gap", 0.2, days), expected)


def test_near_repeats_handle_nulls_and_duplicates(spark):
    timeline = [(0, 1), (0, 2), (1, 3)]
    events = [(None, 38.5, -117.0, *event) for event in timeline]
    events += [(1, None, -117.0, *event) for event in timeline]
    events += [(2, 38.5, None, *event) for event in timeline]
    events += [(3, 38.5, -117.0, None, report_no) for _, report_no in timeline]
    events += [(4, 39.5, -117.0, day, 1) for day, _ in timeline]
    events += [(5, 40.5, -117.0, *event) for event in ((0, None), (1, 1), (2, None))]
    df = spark.createDataFrame(
        events * 2, f"area bigint, {POINT_SCHEMA}, day int, report_no bigint"
    )
    expected = [(None, 6, 2), (1, 6, 0), (2, 6, 0), (3, 6, 0), (4, 6, 0), (5, 6, 4)]
    assert_rows_equal(count_near_repeats(df, "area", 0.2, 7), expected)
    assert_rows_equal(count_near_repeats(df.limit(0), "area", 0.2, 7), [])


def test_points_are_not_replicated_per_lookback_day(spark, monkeypatch):
    row_counts = []

    def spy_join_within(left_df, right_df, *args):
        row_counts.append(right_df.count())
        return join_within(left_df, right_df, *args)

    monkeypatch.setattr(proximity, "join_within", spy_join_within)
    events = [(1, 38.0 + day * 0.01, -117.0, day, day) for day in range(200)]
    df = spark.createDataFrame(
        events, f"area bigint, {POINT_SCHEMA}, day int, report_no bigint"
    )
    assert_rows_equal(count_near_repeats(df, "area", 0.2, 7), [(1, 200, 0)])
    assert 200 <= sum(row_counts) < 300


def test_colocated_repeats_are_resolved_without_join(spark, monkeypatch):
    original_checkpoint = proximity.checkpoint
    plans = []

    def spy_checkpoint(input_df):
        plans.append(get_physical_plan(input_df))
        return original_checkpoint(input_df)

    monkeypatch.setattr(proximity, "checkpoint", spy_checkpoint)
    events = [(1, 38.5, -117.0, day, day) for day in range(10)]
    df = spark.createDataFrame(
        events, f"area bigint, {POINT_SCHEMA}, day int, report_no bigint"
    )
    assert_rows_equal(count_near_repeats(df, "area", 0.2, 7), [(1, 10, 9)])
    [window_plan] = [plan for plan in plans if ") Window" in plan]
    assert "Join" not in window_plan
    assert window_plan.count(") Exchange") == 1


def test_colocated_repeats_skip_search_across_dense_and_sparse_days(spark, monkeypatch):
    original_answers = proximity._answers
    probes_per_day = Counter()

    def spy_answers(probes_df, *args):
        probes = probes_df.select("other_day", "other_lowest").distinct().collect()
        probes_per_day.update(day for day, _ in probes)
        return original_answers(probes_df, *args)

    monkeypatch.setattr(proximity, "_answers", spy_answers)
    events_per_day = {0: 30, 1: 1, 20: 2, 21: 30, 28: 30, None: 30}
    events = [
        (day, *point, day, 100 * day_index + i)
        for day_index, (day, count) in enumerate(events_per_day.items())
        for i, point in enumerate(generate_points(count, spread=1e-7))
    ]
    df = spark.createDataFrame(
        events, f"area bigint, {POINT_SCHEMA}, day int, report_no bigint"
    )
    expected = [
        (day, count, count * (day in (1, 21, 28)))
        for day, count in events_per_day.items()
    ]
    assert_rows_equal(count_near_repeats(df, "area", 0.2, 7), expected)
    assert probes_per_day == {0: 30, 20: 2, None: 30}


def make_two_day_events(spark, events_per_day, num_reports):
    """Build event clusters on two consecutive days, spaced so only some pairs are within 200 m."""
    earlier, later = (
        generate_points(events_per_day, 38.5 + n * 0.0021, spread=0.0001, seed=n)
        for n in (0, 1)
    )
    events = [
        (day, *point, day, i % num_reports)
        for day, cluster in enumerate((earlier, later))
        for i, point in enumerate(cluster)
    ]
    return events, spark.createDataFrame(
        events, f"area bigint, {POINT_SCHEMA}, day int, report_no bigint"
    )


@pytest.mark.parametrize("reports", [1, 3, 10**6])
def test_near_repeats_between_dense_clusters(spark, reports):
    events, df = make_two_day_events(spark, 1_500, reports)
    _, *earlier_coords, _, earlier_report_nos = np.array(events[:1_500]).T
    repeats = sum(
        (
            (distance_km(lat, lon, *earlier_coords) <= 0.2)
            & (earlier_report_nos != report_no)
        ).any()
        for _, lat, lon, _, report_no in events[1_500:]
    )
    assert reports == 1 or 300 < repeats < 1_200
    assert_rows_equal(
        count_near_repeats(df, "area", 0.2, 7),
        [(0, 1_500, 0), (1, 1_500, int(repeats))],
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_dense_clusters_avoid_quadratic_join_output(spark, monkeypatch):
    original_answers = proximity._answers
    row_counts = []

    def spy_answers(*args):
        for df in original_answers(*args):
            row_counts.append(df.count())
            yield df

    monkeypatch.setattr(proximity, "_answers", spy_answers)
    counts_df = count_near_repeats(
        make_two_day_events(spark, 20_000, 10**6)[1], "area", 0.2, 7
    )
    assert (
        5_000
        < counts_df.filter("area = 1").first().near_repeats
        < sum(row_counts)
        < 20 * 20_000
    )


def test_skew_join_broadcasts_only_hot_key_points(spark, settings):
    settings(
        {
            joins.BROADCAST_LIMIT_SETTING: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    probes_df = spark.range(10_000).selectExpr("if(id % 5 = 0, 7, id) AS key", "id")
    points_df = spark.range(10_000).selectExpr("id div 2 AS key", "id AS point")
    joined_df = proximity._join_isolating_hot_keys(probes_df, points_df, "key")
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "Generate" not in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, probes_df.join(points_df, "key").collect())


@pytest.mark.parametrize("shipped_limit", [100, 1], ids=["shipped", "grid"])
class TestNearestSite:
    def test_breaks_ties_by_lowest_id(self, spark, shipped_limit):
        sites = [
            (10 + i, *point) for i, point in enumerate(generate_points(15, seed=4))
        ]
        sites += [(2, *sites[0][1:]), (8, 38.75, -117.03125), (5, 38.75, -116.96875)]
        points = generate_points(200) * 2
        expected = [
            (*p, min((distance_km(*p, *s), i) for i, *s in sites)[1]) for p in points
        ]
        midpoint = (38.75, -117.0)
        result_df = with_nearest_site(
            spark.createDataFrame([*points, midpoint], POINT_SCHEMA),
            spark.createDataFrame(sites, SITE_SCHEMA),
            shipped_limit,
        )
        assert_rows_equal(result_df, [*expected, (*midpoint, 5)])

    def test_relocation_matches_kmeans(self, spark, shipped_limit):
        points = np.array(generate_points(150, spread=0.003) + [(38.5, -117.0)] * 50)
        initial_sites = [*generate_points(4, spread=0.003, seed=9), (20.0, -150.0)]
        sites = np.array(initial_sites)
        for _ in range(2):
            assignments = distance_km(*points.T[:, :, None], *sites.T).argmin(axis=1)
            for site in set(assignments):
                sites[site] = points[assignments == site].mean(axis=0)
        relocated_df = relocate_sites(
            spark.createDataFrame(points.tolist(), POINT_SCHEMA),
            spark.createDataFrame(
                [(i, *site) for i, site in enumerate(initial_sites)], SITE_SCHEMA
            ),
            2,
            shipped_limit,
        )
        counts = Counter(assignments.tolist())
        assert_rows_equal(
            relocated_df,
            [(i, *site, counts[i]) for i, site in enumerate(sites.tolist())],
        )


def grid_search_min_mean_km(points):
    """Estimate the minimum mean distance by coarse-to-fine grid search, seeded with the points."""
    unique_points, weights = np.unique(points, axis=0, return_counts=True)
    candidates = unique_points
    radius = np.ptp(unique_points, axis=0).max()
    for _ in range(80):
        means = (
            distance_km(*candidates.T[:, :, None], *unique_points.T)
            @ weights
            / weights.sum()
        )
        offsets = np.array(list(product(np.linspace(-radius, radius, 11), repeat=2)))
        candidates = candidates[means.argmin()] + offsets
        radius = radius * 0.8
    return means.min()


def test_geometric_medians_are_within_tolerance_of_optimum(spark):
    shapes = {
        "cloud": generate_points(300),
        "one place": [(38.1234, -116.4321)] * 7,
        "two places": [(38.0, -117.0)] * 100 + [(38.5, -116.0)] * 99,
        "heavy place": generate_points(200) + [(38.52, -117.01)] * 150,
        "far outliers": generate_points(200, spread=0.0001)
        + [(89.0, -179.0), (11.0, -101.0)] * 10,
        "two towns": generate_points(101, spread=0.001)
        + generate_points(100, 45.0, -130.0, spread=0.001),
        "line": [(38.0 + step**2 / 1e4, -117.0) for step in range(60)],
        "corners": [(10.1, -180.0), (10.1, -100.1), (90.0, -140.0)],
        "tiny": generate_points(50, spread=1e-6),
    }
    rows = [(name, *point) for name, points in shapes.items() for point in points]
    medians = find_geometric_medians(
        spark.createDataFrame(rows, f"shape string, {POINT_SCHEMA}"), "shape"
    ).collect()
    assert sorted(median.shape for median in medians) == sorted(shapes)
    for name, count, lat, lon, mean_km in medians:
        points = np.array(shapes[name])
        assert count == len(points)
        assert mean_km == pytest.approx(
            distance_km(*points.T, lat, lon).mean(), rel=1e-6
        )
        assert mean_km <= 1.0005 * grid_search_min_mean_km(points), name
    assert ("one place", 7, 38.1234, -116.4321, 0.0) in medians


@pytest.mark.parametrize("tile_bits", [2, 8])
def test_clusters_match_connected_components_across_tiles(spark, tile_bits):
    rng = random.Random(6)
    cells = {(9000 + rng.randrange(40), -29970 + rng.randrange(40)) for _ in range(600)}
    cells |= {(9100 + step % 2, -30000 + step) for step in range(700)}
    expected, unvisited = [], set(cells)
    for root in sorted(cells):
        frontier = {root} & unvisited
        while frontier:
            unvisited -= frontier
            expected += [(*cell, *root) for cell in frontier]
            cell_offsets = product(frontier, (-1, 0, 1), (-1, 0, 1))
            frontier = {
                (row + dr, col + dc) for (row, col), dr, dc in cell_offsets
            } & unvisited
    df = spark.createDataFrame(sorted(cells), "cell_row int, cell_col int")
    assert_rows_equal(with_clusters(df, tile_bits), expected)


def test_frequent_itemsets_have_no_size_limit(spark):
    rng = random.Random(7)
    baskets = [rng.choices("abcdefghij", k=rng.randrange(6)) for _ in range(300)]
    baskets += [list("gfedcba")] * 8
    support = Counter(
        subset
        for basket in baskets
        for size in range(1, 8)
        for subset in combinations(sorted(set(basket)), size)
    )
    min_support = sum(map(bool, baskets)) / 40
    expected = [
        (" ".join(items), len(items), n)
        for items, n in support.items()
        if n >= min_support
    ]
    df = spark.createDataFrame(
        [(" ".join(basket),) for basket in baskets], "codes string"
    )
    assert ("a b c d e f g", 7, 8) in expected
    assert_rows_equal(
        find_frequent_itemsets(df, "codes", min_rows=2, one_in=40), expected
    )


@pytest.mark.parametrize("min_shared, min_similarity", [(3, 0.5), (1, 0.2), (2, 1.0)])
def test_best_matches_of_small_and_large_sets(
    spark, request, min_shared, min_similarity
):
    if min_shared == 2:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(90)]
    sets = [
        set(rng.choices("abcdefghijklmn", range(14, 0, -1), k=n % 9))
        for n in range(1_200)
    ]
    sets += [
        {*rng.sample(vocabulary, rng.randint(40, 88)), *rng.sample("abcde", 3)}
        for _ in range(40)
    ]
    rows = [
        (set_id, sorted(tokens), rng.random() < 0.7)
        for set_id, tokens in enumerate(sets)
    ]
    expected = []
    for probe_id in (set_id for set_id, _, is_probe in rows if is_probe):
        matches = [
            (probe_id, target_id, overlap, similarity)
            for target_id, _, is_probe in rows
            if not is_probe
            and (overlap := len(sets[probe_id] & sets[target_id])) >= min_shared
            and (similarity := overlap / len(sets[probe_id] | sets[target_id]))
            >= min_similarity
        ]
        expected += sorted(matches, key=lambda match: -match[3])[:1]
    df = spark.createDataFrame(
        rows, "id bigint, tokens array<string>, is_probe boolean"
    )
    assert_rows_equal(find_best_matches(df, min_shared, min_similarity), expected)


def assert_best_matches(spark, sets, min_shared, min_similarity, **options):
    """Check best matches against a brute-force Jaccard search, with every third set as a target."""
    expected = []
    for probe_id in (set_id for set_id in range(len(sets)) if set_id % 3):
        matches = [
            (probe_id, target_id, overlap, similarity)
            for target_id in range(0, len(sets), 3)
            if (overlap := len(sets[probe_id] & sets[target_id])) >= min_shared
            and (similarity := overlap / len(sets[probe_id] | sets[target_id]))
            >= min_similarity
        ]
        expected += sorted(matches, key=lambda match: -match[3])[:1]
    rows = [
        (set_id, sorted(tokens), set_id % 3 > 0) for set_id, tokens in enumerate(sets)
    ]
    df = spark.createDataFrame(
        rows, "id bigint, tokens array<string>, is_probe boolean"
    )
    assert_rows_equal(
        find_best_matches(df, min_shared, min_similarity, **options), expected
    )


def test_best_matches_bound_intermediate_rows_for_high_overlap_sets(spark, monkeypatch):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())
        assert sum(row_counts) <= 5 * len(sets)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    rng = random.Random(3)
    sets = [
        set(rng.sample("abcdefghijklmnopqr", rng.randint(7, 11))) for _ in range(3_000)
    ]
    assert_best_matches(spark, sets, 3, 0.5)
    assert row_counts


@pytest.mark.parametrize("min_shared, min_similarity", [(3, 0.5), (1, 0.0)])
def test_best_matches_handle_oversized_buckets(spark, min_shared, min_similarity):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(50)]
    sets = [set(rng.sample(vocabulary[:25], rng.randint(1, 5))) for _ in range(600)]
    sets += [set(rng.sample(vocabulary, rng.randint(9, 40))) for _ in range(30)]
    assert_best_matches(
        spark, sets + sets[-100:-20], min_shared, min_similarity, block_tokens=150
    )


def test_heavy_hitters_threshold_is_inclusive(spark):
    values = (
        ["hot"] * 400 + ["limit"] * 100 + ["below"] * 99 + [str(n) for n in range(401)]
    )
    df = spark.createDataFrame([(value,) for value in values], "value string")
    assert_rows_equal(heavy_hitters(df, "value", 10), [("hot", 400), ("limit", 100)])


def test_stratified_sample_has_exact_size_and_is_uniform(spark):
    group_col = F.when(F.col("id") < 50_000, "large").when(
        F.col("id") < 50_010, "small"
    )
    df = spark.range(60_000).withColumn("group", group_col)
    sample = sample_per_group(
        df, "group", df.groupBy("group").count(), 1_000, seed=1
    ).collect()
    assert Counter(row.group for row in sample) == {
        "large": 1_000,
        "small": 10,
        None: 1_000,
    }
    assert len(set(sample)) == len(sample)
    decile_counts = Counter(row.id // 5_000 for row in sample if row.group == "large")
    assert all(60 <= decile_counts[decile] <= 140 for decile in range(10))
