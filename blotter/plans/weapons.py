"""Reports on weapon incident locations and their distance to police stations.

A weapon incident has at least one method code whose description contains a weapon keyword.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.functions.dates import is_valid_timestamp, stamp_date
from blotter.functions.text import contains_any_keyword
from blotter.incremental.totals import AdditiveAggregate
from blotter.operators.dictionary import filter_by_dictionary, with_dictionary_matches
from blotter.operators.grid_clusters import with_clusters
from blotter.operators.joins import lookup_join
from blotter.operators.nearest import with_nearest_site
from blotter.operators.proximity import count_near_repeats
from blotter.plans.method_codes import classify_codes
from blotter.plans.stations import is_usable_site, km_to_site, join_stations, read_sites
from blotter.runtime.workspace import checkpoint
from blotter.sources.code_list import read_codes
from blotter.sources.tables import read_incidents


def with_weapon_codes(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Add a ``weapon_codes`` column with each incident's weapon-related method codes."""
    dictionary = classify_codes(codes, {"weapon_codes": rules.WEAPON_KEYWORDS})
    return with_dictionary_matches(incidents, "mocodes", dictionary, ["weapon_codes"])


def involves_weapon() -> Column:
    """Return whether an incident has any ``weapon_codes``."""
    return F.size("weapon_codes") > 0


def weapon_incidents(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Filter to weapon incidents without duplicating rows that match several codes."""
    dictionary = classify_codes(codes, {"weapon": rules.WEAPON_KEYWORDS})
    return filter_by_dictionary(incidents, "mocodes", dictionary)


def read_weapon_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weapon incidents from all reporting periods."""
    return weapon_incidents(
        read_incidents(spark, data_dir), read_codes(spark, data_dir)
    )


def join_usable_stations(incidents: DataFrame, sites: DataFrame) -> DataFrame:
    """Join incidents to their area's stations where both have usable coordinates."""
    return join_stations(
        incidents.filter(rules.is_usable_point()), sites.filter(is_usable_site())
    ).withColumn("area_name", rules.area_name())


def build_station_distance_aggregation(
    codes: DataFrame, sites: DataFrame
) -> AdditiveAggregate:
    """Build an incremental per-area aggregate of weapon incidents and mean station distance."""

    def build_facts(cases: DataFrame) -> DataFrame:
        pairs = join_usable_stations(weapon_incidents(cases, codes), sites)
        return pairs.withColumn(
            "total_km", F.col("distance_km").cast("decimal(38, 18)")
        )

    def with_mean(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "mean_km", F.col("total_km").cast("double") / F.col("incidents")
        )

    columns = ("area", "area_name", "mocodes", "lat", "lon")
    return AdditiveAggregate(
        columns,
        build_facts,
        keys=("area_name",),
        measures=("total_km",),
        present=with_mean,
    )


def _mean_distance_per_area(pairs: DataFrame) -> DataFrame:
    agg_exprs = F.avg("distance_km").alias("mean_km"), F.count("*").alias("incidents")
    return (
        pairs.groupBy("area_name")
        .agg(*agg_exprs)
        .orderBy(F.desc("incidents"), "area_name")
    )


def weapon_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's weapon incident count and mean distance to its police station.

    Rows with unusable coordinates are excluded. An incident is counted once per station in its
    area, so areas without a station are dropped; ``station_match_audit`` lists the affected areas.
    """
    incidents = read_weapon_incidents(spark, data_dir)
    sites = read_sites(spark, data_dir)
    return _mean_distance_per_area(join_usable_stations(incidents, sites))


def weapon_station_distance_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station distances on uncleaned rows to show how bad coordinates bias the mean."""
    incidents = read_weapon_incidents(spark, data_dir)
    sites = read_sites(spark, data_dir)
    return _mean_distance_per_area(join_stations(incidents, sites))


def weapon_codes(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = rules.WEAPON_KEYWORDS
) -> DataFrame:
    """Return the method codes whose description contains a keyword, with one flag per keyword."""
    if not keywords:
        raise ValueError("name at least one keyword")
    description = F.col("description")
    keyword_flags = (
        F.bool_or(contains_any_keyword(description, [keyword])).alias(
            f"mentions_{keyword}"
        )
        for keyword in dict.fromkeys(map(str.lower, keywords))
    )
    matched_codes = read_codes(spark, data_dir).filter(
        contains_any_keyword(description, keywords)
    )
    return matched_codes.groupBy("code").agg(*keyword_flags)


def weapon_flag_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each incident involves a weapon and count its distinct weapon codes."""
    return with_weapon_codes(
        read_incidents(spark, data_dir), read_codes(spark, data_dir)
    ).select(
        "report_no",
        "mocodes",
        involves_weapon().cast("int").alias("weapon_involved"),
        F.size(F.array_distinct("weapon_codes")).alias("weapon_code_count"),
    )


def area_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set closure rate, aggravated assaults and weapon incidents side by side, in one scan."""
    incidents = with_weapon_codes(
        read_incidents(spark, data_dir), read_codes(spark, data_dir)
    )
    has_weapon = involves_weapon()
    is_closed_with_weapon = involves_weapon() & rules.is_closed()
    return incidents.groupBy(rules.report_year(), "area").agg(
        F.count("*").alias("incidents"),
        rules.closed_case_rate(),
        F.count_if(rules.is_aggravated_assault()).alias("assaults"),
        F.count_if(has_weapon).alias("weapon_incidents"),
        F.try_divide(F.count_if(is_closed_with_weapon), F.count_if(has_weapon)).alias(
            "weapon_closed_rate"
        ),
    )


def nearest_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weapon incidents by nearest station: count, mean distance and out-of-area count.

    Every station with usable coordinates is included, even if no incident is assigned to it.
    """
    sites = read_sites(spark, data_dir).filter(is_usable_site())
    incidents = read_weapon_incidents(spark, data_dir).filter(rules.is_usable_point())
    nearest_pairs = lookup_join(with_nearest_site(incidents, sites), sites, "site_id")
    is_other_area = F.coalesce(F.col("area") != F.col("prec"), F.lit(True))
    distances = nearest_pairs.select(
        "site_id", km_to_site().alias("km"), is_other_area.alias("elsewhere")
    )
    all_site_distances = distances.unionByName(
        sites.select("site_id"), allowMissingColumns=True
    )
    return all_site_distances.groupBy(F.col("site_id").alias("station_id")).agg(
        F.count("km").alias("incidents"),
        F.avg("km").alias("mean_km"),
        F.count_if("elsewhere").alias("other_area"),
    )


def weapon_near_repeats(
    spark: SparkSession, data_dir: str, radius_km: float = 0.2, days: int = 7
) -> DataFrame:
    """Count, per area, weapon incidents that follow another within ``radius_km`` and ``days``."""
    has_location_and_date = rules.is_mappable_point() & is_valid_timestamp(
        F.col("date_rptd")
    )
    day = F.unix_date(stamp_date(F.col("date_rptd")))
    events = read_weapon_incidents(spark, data_dir).filter(has_location_and_date)
    return count_near_repeats(events.withColumn("day", day), "area", radius_km, days)


def weapon_hotspot_clusters(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 256, times_mean: int = 2
) -> DataFrame:
    """Find connected clusters of weapon incident hotspots on a latitude/longitude grid.

    A cell is a hotspot if its count is at least ``times_mean`` times the mean of non-empty cells.
    """
    if not 0 < cells_per_degree <= 40_000:
        raise ValueError("cells_per_degree must be between 1 and 40,000")
    cell_keys = (
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(name)
        for axis, name in (("lat", "cell_row"), ("lon", "cell_col"))
    )
    incidents = read_weapon_incidents(spark, data_dir).filter(rules.is_mappable_point())
    cells = checkpoint(
        incidents.groupBy(*cell_keys).agg(F.count("*").alias("incidents"))
    )
    [(num_cells, num_incidents)] = cells.agg(F.count("*"), F.sum("incidents")).collect()
    hotspot_threshold = -(-times_mean * num_incidents // num_cells) if num_cells else 0
    hotspots = checkpoint(
        with_clusters(cells.filter(F.col("incidents") >= hotspot_threshold))
    )
    keyed_hotspots = hotspots.withColumn(
        "cluster", F.struct("cluster_row", "cluster_col")
    )
    totals = keyed_hotspots.groupBy("cluster").agg(
        F.sum("incidents").alias("cluster_incidents")
    )
    return lookup_join(keyed_hotspots, totals, "cluster").drop("cluster")
