"""Tests that estimates meet their error bounds and previews and samples contain only source rows."""

import math
from collections import Counter

import pytest

from blotter.plans import estimates, profiling, stations
from blotter.plans.common_sql import (
    CASES,
    INCIDENT_COLUMNS,
    STORED_INCIDENTS,
    is_mappable,
    is_usable,
)
from blotter.plans.weapons_sql import station_distances
from tests.builders import distance_km
from tests.compare import connect_duckdb


@pytest.fixture(params=["city", "awkward_city", "empty_city"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir, query):
    with connect_duckdb(data_dir) as conn:
        return conn.sql(query).fetchall()


def to_multiset(rows):
    return Counter(repr(tuple(row)) for row in rows)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    query = f"SELECT area, list(km ORDER BY km) FROM {station_distances()} GROUP BY 1"
    distances_by_area = dict(run_duckdb_query(folder, query))
    result = estimates.approx_weapon_distance_quantiles(spark, folder).collect()
    assert {row.area: row.incidents for row in result} == {
        a: len(distances) for a, distances in distances_by_area.items()
    }
    for area, count, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, km in zip((0.5, 0.9, 0.99), quantiles):
            lower_bound = distances_by_area[area][
                max(math.floor((probability - 0.01) * count), 1) - 1
            ]
            upper_bound = distances_by_area[area][
                min(math.ceil((probability + 0.01) * count), count) - 1
            ]
            assert lower_bound * (1 - 1e-9) <= km <= upper_bound * (1 + 1e-9)


def test_distinct_counts_are_within_five_percent(spark, folder):
    query = f"""
        SELECT if(grouping(area), 'city', 'area'), area, count(*), count(DISTINCT report_no),
               count(DISTINCT (lat, lon)) FILTER ({is_usable("lat", "lon")})
        FROM {STORED_INCIDENTS} GROUP BY ROLLUP (area)"""
    exact_counts = {row[:2]: row[2:] for row in run_duckdb_query(folder, query)}
    result = estimates.approx_distinct_locations(spark, folder).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(exact_counts)
    for scope, area, incidents, *approx_counts in result:
        assert incidents == exact_counts[scope, area][0]
        assert approx_counts == pytest.approx(exact_counts[scope, area][1:], rel=0.05)


def test_sample_preserves_source_rows_and_estimates_closure_rate(
    spark, folder, tmp_path
):
    sample_size = 800
    query = (
        f"SELECT trimmed_name, (count(*), avg(closed::INTEGER)) FROM {CASES} GROUP BY 1"
    )
    exact_stats = dict(run_duckdb_query(folder, query))
    result = estimates.approx_closure_rate_sampled(
        spark, folder, str(tmp_path), sample_size
    ).collect()
    assert Counter(row.area_name for row in result) == Counter(exact_stats.keys())
    for area_name, incidents, sampled_rows, closed_rate in result:
        total, exact_rate = exact_stats[area_name]
        assert (incidents, sampled_rows) == (total, min(total, sample_size))
        assert closed_rate == pytest.approx(
            exact_rate, abs=0.05 if total > sample_size else 1e-12
        )
    sample = spark.read.parquet(str(tmp_path / "closure_sample.parquet")).collect()
    assert len(sample) == sum(row.sampled_rows for row in result)
    source_rows = run_duckdb_query(
        folder, f"SELECT {INCIDENT_COLUMNS} FROM {STORED_INCIDENTS}"
    )
    assert to_multiset(sample) <= to_multiset(source_rows)


def test_preview_returns_subset_of_source_rows(spark, folder):
    source_rows = run_duckdb_query(folder, f"FROM {STORED_INCIDENTS}")
    preview_rows = profiling.incident_preview(spark, folder).collect()
    counts_by_period = Counter(period for period, *_ in source_rows)
    assert Counter(row.period for row in preview_rows) == {
        p: min(n, 10) for p, n in counts_by_period.items()
    }
    assert to_multiset(preview_rows) <= to_multiset(source_rows)


def test_best_site_mean_distance_is_no_worse_than_any_incident_location(spark, folder):
    query = f"""SELECT area, (list(lat), list(lon)) FROM {STORED_INCIDENTS}
        WHERE area IS NOT NULL AND {is_mappable("lat", "lon")} GROUP BY 1"""
    coords_by_area = dict(run_duckdb_query(folder, query))
    sites = stations.area_best_station_site(spark, folder).collect()
    assert sorted(site.area for site in sites) == sorted(coords_by_area)
    for area, incidents, lat, lon, mean_km in sites:
        assert incidents == len(coords_by_area[area][0])
        assert mean_km == pytest.approx(
            distance_km(*coords_by_area[area], lat, lon).mean()
        )
        candidate_mean_distances = (
            distance_km(*coords_by_area[area], *location).mean()
            for location in set(zip(*coords_by_area[area]))
        )
        assert mean_km <= 1.0005 * min(candidate_mean_distances)
