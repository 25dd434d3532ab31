"""Streaming assault, closure and weapon queries, updated as the feed revises reports.

A streaming aggregate can only add rows, but a revision must also retract the report's previous
version from its group. Each micro-batch is therefore applied through ``IncrementalTotals``.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.incremental.revisions import REVISION_ORDER
from blotter.incremental.totals import IncrementalTotals, AdditiveAggregate
from blotter.plans.assaults import AGE_GROUP_AGGREGATE
from blotter.plans.closure import CLOSURE_AGGREGATION, select_top_areas
from blotter.plans.stations import read_sites
from blotter.plans.weapons import build_station_distance_aggregation
from blotter.runtime import filesystem
from blotter.runtime.workspace import resolve_output_folder
from blotter.sources.code_list import read_codes
from blotter.streaming.feed import Pace, run_foreach_batch, read_feed


def run_streaming_aggregation(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    tally: AdditiveAggregate,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate the feed incrementally, storing state in ``folder``, and return the totals."""
    totals = IncrementalTotals(spark, folder, tally)
    feed_df = read_feed(spark, data_dir, pace).select(
        "report_no", *REVISION_ORDER, *tally.columns
    )
    run_foreach_batch(feed_df, lambda batch_df, _: totals.apply(batch_df), folder, pace)
    return totals.current()


def stream_assault_age_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Keep the aggravated assaults per victim age group current over the feed."""
    folder = filesystem.join(
        resolve_output_folder(spark, output_dir), "live_assault_age_groups"
    )
    return run_streaming_aggregation(spark, data_dir, folder, AGE_GROUP_AGGREGATE, pace)


def stream_closure_top_areas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    top: int = 3,
) -> DataFrame:
    """Incrementally update closure rates from the feed and return each year's top areas."""
    folder = filesystem.join(
        resolve_output_folder(spark, output_dir), "live_closure_ranking"
    )
    return select_top_areas(
        run_streaming_aggregation(spark, data_dir, folder, CLOSURE_AGGREGATION, pace),
        top,
    )


def stream_weapon_station_distance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each area's weapon incident count and mean station distance.

    The code list and the stations must not change while the stored result is in use.
    """
    folder = filesystem.join(
        resolve_output_folder(spark, output_dir), "live_weapon_distances"
    )
    aggregation = build_station_distance_aggregation(
        read_codes(spark, data_dir), read_sites(spark, data_dir)
    )
    totals_df = run_streaming_aggregation(spark, data_dir, folder, aggregation, pace)
    return totals_df.select("area_name", "mean_km", "incidents")
