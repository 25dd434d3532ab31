"""Approximate metrics that use sketches and sampling to avoid the cost of exact aggregation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.functions.text import collapse_spaces
from blotter.operators.heavy_hitters import heavy_hitters
from blotter.operators.sampling import sample_per_group
from blotter.plans.stations import read_sites
from blotter.plans.weapons import read_weapon_incidents, join_usable_stations
from blotter.runtime.workspace import checkpoint, resolve_output_folder
from blotter.schemas import INCIDENT_COLUMNS
from blotter.sources.tables import read_incidents, write_table

# 2 ** 15 registers give a standard error below 0.6%.
HLL_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_weapon_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's median, 90th and 99th percentile distance of weapon incidents."""
    percentiles = (50, 90, 99)
    quantiles_expr = F.percentile_approx(
        "distance_km", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    incidents = read_weapon_incidents(spark, data_dir)
    stations = read_sites(spark, data_dir)
    distances = join_usable_stations(incidents, stations)
    area_stats = distances.groupBy("area").agg(
        F.count("*").alias("incidents"), quantiles_expr.alias("km")
    )
    quantile_columns = (
        F.get("km", i).alias(f"p{percentile}_km")
        for i, percentile in enumerate(percentiles)
    )
    return area_stats.select("area", "incidents", *quantile_columns)


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reports and locations per area, and citywide by merging HLL sketches."""
    location_hash = F.when(rules.is_usable_point(), F.xxhash64("lat", "lon"))
    sketch_inputs = {"reports": F.col("report_no"), "locations": location_hash}
    sketches = (
        F.hll_sketch_agg(value, HLL_BITS).alias(name)
        for name, value in sketch_inputs.items()
    )
    by_area = read_incidents(spark, data_dir).groupBy("area")
    area_sketches = by_area.agg(F.count("*").alias("incidents"), *sketches)
    city_sketches = area_sketches.agg(
        F.lit("city").alias("scope"),
        F.sum("incidents").alias("incidents"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    return (
        area_sketches.select(F.lit("area").alias("scope"), "*")
        .unionByName(city_sketches, allowMissingColumns=True)
        .withColumns({name: F.hll_sketch_estimate(name) for name in sketch_inputs})
        .fillna(0, ["incidents", *sketch_inputs])
    )


def approx_busiest_addresses(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Find the addresses that account for at least ``1 / one_in`` of incidents with an address.

    Addresses are normalized by collapsing repeated spaces. A sketch selects the heavy hitter
    candidates, which are then counted exactly.
    """
    incidents = read_incidents(spark, data_dir).filter(F.trim("address") != "")
    addresses = incidents.select(collapse_spaces(F.col("address")).alias("address"))
    return heavy_hitters(addresses, "address", one_in).toDF("address", "incidents")


def approx_closure_rate_sampled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int = 2_000,
    seed: int = 1,
) -> DataFrame:
    """Estimate closure rates from a stratified sample of up to ``sample_size`` cases per area.

    The sampled rows are written unchanged to ``closure_sample.parquet``.
    """

    def stratum() -> Column:
        return rules.area_name().alias("stratum")

    incidents = read_incidents(spark, data_dir).select(*INCIDENT_COLUMNS, stratum())
    stratum_sizes = checkpoint(incidents.groupBy("stratum").count())
    sample_df = sample_per_group(
        incidents, "stratum", stratum_sizes, sample_size, seed
    ).drop("stratum")
    written_df = write_table(
        sample_df, resolve_output_folder(spark, output_dir), "closure_sample"
    )
    rates = written_df.groupBy(stratum()).agg(
        F.count("*").alias("sampled_rows"), rules.closed_case_rate()
    )
    area_counts = stratum_sizes.toDF("area_name", "incidents")
    return area_counts.join(
        rates, F.col("area_name").eqNullSafe(F.col("stratum"))
    ).drop("stratum")
