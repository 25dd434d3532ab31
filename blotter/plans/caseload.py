"""Caseload trends: weekly offence spike alerts and the daily open case backlog."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.functions.dates import stamp_date
from blotter.incremental.revisions import REVISION_ORDER
from blotter.operators.frames import union_by_name, with_column_evaluated_once
from blotter.operators.joins import lookup_join
from blotter.runtime.session import default_settings
from blotter.runtime.workspace import checkpoint
from blotter.sources.tables import read_incidents, read_table

# Approximate row limit per salted slice of a week, to bound the size of each report number set.
_ROWS_PER_SLICE = 100_000

# Sort-based aggregation holds one set at a time. Hash aggregation would fall back to sorting
# anyway, and would store every key twice.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def _count_reports_per_slice(incidents: DataFrame) -> DataFrame:
    """Count distinct ``reports`` per area, offence and salted slice of a week.

    Report numbers are shuffled as sets to avoid repeating the offence description for each one.
    The salt is derived from the report number, so distinct counts are additive across a week's
    slices. ``day`` is the week start in epoch days; the slice key is ``day`` plus a fractional
    salt, which allows sorting on a single column.
    """
    incidents = incidents.withColumn("day", F.unix_date("week_start"))
    # Safe to broadcast: one row per calendar week, regardless of report volume.
    slices_per_week = incidents.groupBy("day").agg(
        F.ceil(F.count("*") / _ROWS_PER_SLICE).alias("slices")
    )
    salt = F.pmod(F.xxhash64("report_no"), F.col("slices")) / F.col("slices")
    return (
        incidents.join(F.broadcast(slices_per_week), "day")
        .withColumn("slice", F.col("day") + salt)
        .groupBy("slice", "area", "crm_cd_desc")
        .agg(F.size(F.collect_set("report_no")).alias("reports"))
        .select(
            "area", "crm_cd_desc", F.floor("slice").cast("int").alias("day"), "reports"
        )
    )


def offence_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    baseline_weeks: int = 52,
    min_reports: int = 3,
    deviations: float = 3.0,
) -> DataFrame:
    """Detect spikes in weekly report counts per area and offence against a rolling baseline.

    A week triggers an alert if it has at least ``min_reports`` distinct reports and exceeds the
    baseline mean by more than ``deviations`` standard deviations. Weeks without reports count as 0.
    A week is evaluated only if the data covers its entire baseline window.
    """
    if baseline_weeks < 1 or deviations < 0:
        raise ValueError(
            "the baseline needs a week, and the deviations must not be negative"
        )
    week_start = F.trunc(stamp_date(F.col("date_rptd")), "week")
    incidents = with_column_evaluated_once(
        read_incidents(spark, data_dir), "week_start", week_start
    )
    with default_settings(spark, _SORT_AGGREGATE_CONF):
        counts = checkpoint(
            _count_reports_per_slice(incidents.dropna(subset="week_start"))
        )
    day = F.col("day")
    baseline_days = 7 * baseline_weeks
    [(min_day,)] = counts.agg(F.min(day)).collect()

    # Sum slices with the baseline window's partitioning and order; a groupBy would add a shuffle.
    series_window = Window.partitionBy("area", "crm_cd_desc").orderBy(day)
    week_total = F.sum("reports").over(series_window.rangeBetween(0, 0))
    is_last = ~F.lead(day).over(series_window).eqNullSafe(day)
    weekly_counts = counts.withColumns(
        {"reports": week_total, "is_last": is_last}
    ).filter("is_last")

    # Square both sides of the threshold check and scale to integers so the comparison is exact.
    baseline_window = series_window.rangeBetween(-baseline_days, -1)
    reports = F.col("reports").cast("decimal(13, 0)")
    z_squared = Fraction(str(deviations)) ** 2
    total, sum_squares = (
        F.coalesce(F.sum(term).over(baseline_window), F.lit(0))
        for term in (reports, reports * reports)
    )
    excess = baseline_weeks * reports - total
    scaled_variance = baseline_weeks * sum_squares - total * total
    is_spike = (excess > 0) & (
        excess * excess * z_squared.denominator > scaled_variance * z_squared.numerator
    )
    flagged_weeks = weekly_counts.select(
        "area",
        "crm_cd_desc",
        F.date_from_unix_date(day).alias("week_start"),
        "reports",
        (total.cast("double") / baseline_weeks).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_weeks).alias("baseline_sd"),
        (is_spike & (reports >= min_reports) & (day - baseline_days >= min_day)).alias(
            "alert"
        ),
    )
    return flagged_weeks.filter("alert").drop("alert")


def _backlog_state() -> Column:
    """Build a struct of a case version's area, open flag and report date in epoch days."""
    report_day = F.unix_date(stamp_date(F.col("date_rptd")))
    return F.struct(
        "area", (~rules.is_closed()).alias("is_open"), report_day.alias("since")
    )


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean age of open cases per area for each revision date in the feed.

    To avoid materializing daily snapshots, each case version emits a positive delta when it takes
    effect and a negative delta when it is superseded. Daily metrics are running totals of the deltas.
    """
    feed = read_table(spark, data_dir, "incident_feed")
    feed = feed.withColumn("day", F.unix_date(F.col("revised_at").cast("date")))
    latest_state = F.max_by(_backlog_state(), F.struct(*REVISION_ORDER))
    daily_revisions = checkpoint(
        feed.groupBy("report_no", "day").agg(latest_state.alias("case"))
    )
    first_revisions = daily_revisions.groupBy("report_no").agg(
        F.min("day").alias("until")
    )
    initial_cases = lookup_join(
        read_incidents(spark, data_dir), first_revisions, "report_no", "left"
    )
    valid_to = F.lead("day").over(Window.partitionBy("report_no").orderBy("day"))
    versions = daily_revisions.select(
        "case", "day", valid_to.alias("until")
    ).unionByName(
        initial_cases.select(_backlog_state().alias("case"), "until"),
        allowMissingColumns=True,
    )

    # A null day sorts first and represents the initial state before the feed starts.
    sign = F.when(F.col("case.is_open"), 1 - 2 * F.col("leaves")).cast("bigint")
    since = F.col("case.since")
    deltas = (
        versions.select(
            "case", F.posexplode(F.array("day", "until")).alias("leaves", "day")
        )
        .filter("leaves = 0 OR day IS NOT NULL")
        .select("case.area", "day", sign, F.when(since.isNotNull(), sign), sign * since)
        .toDF("area", "day", "cases", "dated", "since")
    )
    revision_days = [
        day for (day,) in daily_revisions.select("day").distinct().collect()
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("cases", "dated", "since")]
    deltas = checkpoint(deltas.groupBy("area", "day").agg(*sum_exprs))
    areas = union_by_name([deltas.select("area"), feed.select("area")]).distinct()
    date_spine = areas.withColumn(
        "day", F.explode(F.lit(revision_days).cast("array<int>"))
    )
    running_window = Window.partitionBy("area").orderBy("day")
    open_cases, dated_cases, since = (
        F.sum(name).over(running_window) for name in ("cases", "dated", "since")
    )
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("area", "day")
        .agg(*sum_exprs)
        .select(
            F.date_from_unix_date("day").alias("backlog_day"),
            "area",
            F.coalesce(open_cases, F.lit(0)).alias("open_cases"),
            F.try_divide(F.col("day") * dated_cases - since, dated_cases).alias(
                "mean_age_days"
            ),
        )
        .dropna(subset="backlog_day")
    )
