"""Reports on incident distances to police stations and on optimal station locations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.functions.geo import haversine_km
from blotter.functions.labels import bucketize, first_matching_label
from blotter.operators.joins import lookup_join
from blotter.operators.median_site import find_geometric_medians
from blotter.operators.nearest import relocate_sites
from blotter.sources.tables import read_incidents, read_table

# Bands of distance to the station, and the lower bounds in kilometres of all but the first band.
DISTANCE_BANDS = ("under_1", "1_to_2", "2_to_5", "5_up")
DISTANCE_BOUNDS = (1, 2, 5)


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stations as ``site_id``, ``site_lat``, ``site_lon`` and ``prec`` (area served)."""
    stations = read_table(spark, data_dir, "stations").select(
        "station_id", "y", "x", "prec"
    )
    return stations.toDF("site_id", "site_lat", "site_lon", "prec")


def is_usable_site() -> Column:
    """Check whether a station's coordinates are usable."""
    return rules.is_usable_point("site_lat", "site_lon")


def km_to_site() -> Column:
    """Compute the haversine distance in kilometres from an incident to its joined station."""
    return haversine_km(
        F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon")
    )


def join_stations(incidents: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each incident to every station in its area and add ``distance_km``."""
    joined = lookup_join(incidents, sites.withColumnRenamed("prec", "area"), "area")
    return joined.withColumn("distance_km", km_to_site())


def incident_station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incident's distance to its area's stations, flagging unusable coordinates."""
    joined = join_stations(read_incidents(spark, data_dir), read_sites(spark, data_dir))
    in_bounds = (rules.is_usable_point() & is_usable_site()).alias("in_bounds")
    return joined.select(
        "report_no", F.col("site_id").alias("station_id"), "distance_km", in_bounds
    )


def closure_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closure rates by distance to the nearest station in the incident's own area.

    Each area has few stations, so they are collected into an array before the join. This avoids
    fanning out the incident rows and re-aggregating them.
    """
    sites = read_sites(spark, data_dir).filter(is_usable_site())
    coordinates = F.collect_set(F.struct("site_lat", "site_lon")).alias("sites")
    sites_by_area = sites.groupBy(F.col("prec").alias("area")).agg(coordinates)
    incidents = lookup_join(
        read_incidents(spark, data_dir), sites_by_area, "area", "left"
    )

    def distance_km(site: Column) -> Column:
        return haversine_km(F.col("lat"), F.col("lon"), site.site_lat, site.site_lon)

    # Lambdas skip codegen, so handle the first station (usually the only one) outside transform.
    other_distances = F.transform(F.slice("sites", 2, F.size("sites")), distance_km)
    min_distance = F.least(distance_km(F.get("sites", 0)), F.array_min(other_distances))
    band = F.coalesce(
        bucketize(F.col("km"), DISTANCE_BOUNDS, DISTANCE_BANDS), F.lit("unknown")
    )
    return (
        incidents.withColumn("km", F.when(rules.is_usable_point(), min_distance))
        .groupBy(band.alias("distance_band"))
        .agg(F.count("*").alias("incidents"), rules.closed_case_rate())
    )


def station_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each area, whether the join to stations drops or duplicates its incidents."""
    stations = read_sites(spark, data_dir).select(
        F.col("prec").alias("area"), is_usable_site().alias("usable")
    )
    incidents = read_incidents(spark, data_dir).select("area")
    area_counts = (
        incidents.unionByName(stations, allowMissingColumns=True)
        .groupBy("area")
        .agg(
            F.count_if(F.col("usable").isNull()).alias("incidents"),
            F.count("usable").alias("station_count"),
            F.count_if("usable").alias("usable_stations"),
        )
    )
    is_null_key = F.col("area").isNull()
    verdict = first_matching_label(
        {
            "null_key": is_null_key,
            "no_station": F.col("station_count") == 0,
            "no_incidents": F.col("incidents") == 0,
            "multiplied": F.col("station_count") > 1,
            "bad_position": F.col("usable_stations") == 0,
        },
        default="ok",
    )
    matched_rows = F.when(is_null_key, 0).otherwise(
        F.col("incidents") * F.col("station_count")
    )
    return area_counts.withColumns({"matched_rows": matched_rows, "verdict": verdict})


def station_relocation(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Iteratively move each station to the centroid of the incidents nearest to it.

    Runs k-means seeded with the current station locations, ignoring areas. ``incidents`` is the
    number of incidents assigned to a station in the final iteration.
    """
    incidents = read_incidents(spark, data_dir).filter(rules.is_mappable_point())
    sites = read_sites(spark, data_dir).filter(
        rules.is_mappable_point("site_lat", "site_lon")
    )
    centroids = relocate_sites(incidents, sites, iterations)
    return centroids.toDF("station_id", "site_lat", "site_lon", "incidents")


def area_best_station_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's geometric median: the site with the minimum mean distance to its incidents.

    The mean distance at the returned site is guaranteed to be within 0.05% of the optimum.
    """
    has_location = F.col("area").isNotNull() & rules.is_mappable_point()
    sites = find_geometric_medians(
        read_incidents(spark, data_dir).filter(has_location), "area"
    )
    return sites.withColumnRenamed("points", "incidents")
