"""Data profiling for the staged tables: coverage, duplicates and data quality."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.functions.dates import is_valid_timestamp, stamp_time
from blotter.functions.labels import first_matching_label
from blotter.operators.frames import aggregate_per_label, union_by_name
from blotter.operators.membership import rows_with_keys
from blotter.plans.income import read_zip_tables
from blotter.runtime.workspace import checkpoint
from blotter.schemas import INCIDENT_COLUMNS, PERIODS
from blotter.sources.tables import read_incidents, read_table

MAX_PREVIEW_ROWS = 10_000


def incident_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` rows from each incident table.

    Each table's rows are collected separately, which reads one file; a limit inside a larger plan
    would open them all. Raises ``ValueError`` unless ``rows`` is between 0 and 10,000.
    """
    if not 0 <= rows <= MAX_PREVIEW_ROWS:
        raise ValueError(f"a preview has at most {MAX_PREVIEW_ROWS} rows of each table")
    previews = (
        read_table(spark, data_dir, name)
        .select(F.lit(period).alias("period"), "*")
        .limit(rows)
        for period, name in PERIODS.items()
    )
    return union_by_name(
        spark.createDataFrame(preview.toArrow(), preview.schema) for preview in previews
    )


def incident_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per period, the missing or invalid values that the analyses would drop or misread."""
    area_name = F.col("area_name")
    quality_checks = {
        "bad_date": ~is_valid_timestamp(F.col("date_rptd")),
        "bad_age": F.col("age").isNull(),
        "negative_age": F.col("age") < 0,
        "null_status": F.col("status").isNull(),
        "no_codes": F.col("mocodes").isNull() | ~F.col("mocodes").rlike(r"\S"),
        "zero_point": (F.col("lat") == 0) & (F.col("lon") == 0),
        "unusable_point": ~rules.is_usable_point(),
        "padded_name": area_name.startswith(" ") | area_name.endswith(" "),
    }
    count_exprs = [
        F.count_if(failed).alias(label) for label, failed in quality_checks.items()
    ]
    return union_by_name(
        read_table(spark, data_dir, table)
        .withColumn("age", rules.victim_age())
        .agg(
            F.lit(period).alias("period"),
            F.count("*").alias("total_rows"),
            *count_exprs,
        )
        for period, table in PERIODS.items()
    )


def report_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's first and last report timestamps and its count of distinct report days."""
    timestamps = read_incidents(spark, data_dir).select(
        stamp_time(F.col("date_rptd")).alias("at")
    )
    coverage = timestamps.groupBy(F.year("at").alias("report_year")).agg(
        F.min("at").alias("first_reported"),
        F.max("at").alias("last_reported"),
        F.count_distinct(F.col("at").cast("date")).cast("int").alias("report_days"),
    )
    return coverage.filter(F.col("report_days") > 0).orderBy("report_year")


def report_delay_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of days from incident to report, per area.

    Reports with a missing date or a negative delay are excluded. The percentiles are exact and
    computed from a histogram of delays, which avoids sorting each area's reports.
    """
    days, report_count = F.col("days"), F.col("count")
    delays = read_incidents(spark, data_dir).select(
        "area", rules.days_to_report().alias("days")
    )
    histogram = delays.groupBy("area", days).agg(F.count_if(days >= 0).alias("count"))
    area_window = Window.partitionBy("area")
    cumulative = histogram.filter(report_count > 0).withColumns(
        {
            "so_far": F.sum(report_count).over(area_window.orderBy(days)),
            "total": F.sum(report_count).over(area_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("total"), days))

    return cumulative.groupBy("area").agg(
        F.sum(report_count).alias("incidents"),
        (F.sum(report_count * days) / F.sum(report_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def area_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name variants of each area number and how they differ from its canonical name.

    Closure rates group by name while stations join on number, so inconsistent names split an area.
    ``usual_name`` is the most frequent name ignoring padding and case, in its most common spelling.
    """
    area_name = F.col("area_name")
    canonical_name = F.col("usual_name")
    spellings = read_incidents(spark, data_dir).groupBy("area", area_name)
    trimmed = F.trim(area_name)
    normalized = F.lower(F.trim(area_name))
    frequency_cols = {
        "name_uses": F.sum("incidents").over(Window.partitionBy("area", normalized)),
        "spelling_uses": F.sum("incidents").over(Window.partitionBy("area", trimmed)),
    }
    frequency_window = Window.partitionBy("area").orderBy(
        area_name.isNull(),
        F.desc("name_uses"),
        normalized,
        F.desc("spelling_uses"),
        trimmed,
    )
    verdict = first_matching_label(
        {
            "no_number": F.col("area").isNull(),
            "no_name": area_name.isNull(),
            "usual": area_name == canonical_name,
            "padded": trimmed == canonical_name,
            "other_case": normalized == F.lower(canonical_name),
        },
        default="other_name",
    )
    most_frequent_name = F.when(
        F.col("area").isNotNull(), F.first(trimmed).over(frequency_window)
    )
    return (
        spellings.agg(F.count("*").alias("incidents"))
        .withColumns(frequency_cols)
        .withColumn("usual_name", most_frequent_name)
        .withColumn("verdict", verdict)
        .drop(*frequency_cols)
    )


def _find_duplicate_report_versions(incidents: DataFrame) -> DataFrame:
    """Return the distinct versions of each duplicated report, with row counts per period.

    Duplicates are detected by report number first, so only those rows, plus any with a null report
    number, need to be compared across all columns.
    """
    duplicate_keys = checkpoint(
        incidents.groupBy("report_no").count().filter(F.col("count") > 1)
    )
    null_key_rows = incidents.filter(F.col("report_no").isNull())
    candidates = rows_with_keys(incidents, duplicate_keys, "report_no").unionByName(
        null_key_rows
    )
    count_exprs = (
        F.count_if(F.col("period") == period).alias(f"rows_{period}")
        for period in PERIODS
    )
    return candidates.groupBy(*INCIDENT_COLUMNS).agg(*count_exprs)


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicated report numbers and distinguish exact duplicates from amended rows.

    ``versions`` is 1 for exact duplicates. ``closure_differs`` flags a report that has both open
    and closed rows.
    """
    keyed_incidents = read_incidents(spark, data_dir).filter(
        F.col("report_no").isNotNull()
    )
    versions = _find_duplicate_report_versions(keyed_incidents)
    return versions.groupBy("report_no").agg(
        *(F.sum(f"rows_{period}").alias(f"rows_{period}") for period in PERIODS),
        F.count("*").alias("versions"),
        (F.bool_or(rules.is_closed()) & F.bool_or(~rules.is_closed())).alias(
            "closure_differs"
        ),
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct rows for each table, all incidents and the census-income join."""
    stations = _count_row_occurrences(read_table(spark, data_dir, "stations"))
    return union_by_name(
        [
            _incident_row_counts(read_incidents(spark, data_dir)),
            _sum_row_counts(stations, {"stations": (F.col("copies"), F.lit(1))}),
            _zip_row_counts(*read_zip_tables(spark, data_dir)),
        ]
    )


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def _incident_row_counts(incidents: DataFrame) -> DataFrame:
    """Count incident rows, deriving the distinct count by subtracting duplicates from the total."""
    period_flags = {
        f"rows_{period}": (F.col("period") == period).cast("int") for period in PERIODS
    }
    all_rows = incidents.withColumns(period_flags).select(
        *period_flags, F.lit(False).alias("is_version")
    )
    versions = _find_duplicate_report_versions(incidents).select(
        *period_flags, F.lit(True).alias("is_version")
    )
    row_counts = {name: F.col(f"rows_{period}") for period, name in PERIODS.items()}
    row_counts["incidents_all"] = sum(row_counts.values())

    def get_count_deltas(count: Column) -> tuple[Column, Column]:
        is_version = F.col("is_version")
        duplicate_count = F.greatest(count - 1, F.lit(0))
        return F.when(~is_version, count), F.when(
            is_version, -duplicate_count
        ).otherwise(count)

    count_deltas = {
        source: get_count_deltas(count) for source, count in row_counts.items()
    }
    return _sum_row_counts(all_rows.unionByName(versions), count_deltas)


def _zip_row_counts(census: DataFrame, income: DataFrame) -> DataFrame:
    """Count census, income and joined rows, multiplying per-zip counts to avoid a row-level join."""

    def count_by_zip(df: DataFrame) -> DataFrame:
        count_exprs = F.sum("copies").alias("total"), F.count("*").alias("different")
        return _count_row_occurrences(df).groupBy("zip_code").agg(*count_exprs)

    left = count_by_zip(census)
    right = count_by_zip(income)
    count_deltas = {
        "zip_census": (left.total, left.different),
        "zip_income": (right.total, right.different),
        "census_income": (left.total * right.total, left.different * right.different),
    }
    return _sum_row_counts(left.join(right, "zip_code", "full"), count_deltas)


def _sum_row_counts(
    df: DataFrame, count_deltas: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Sum the per-row (total, distinct) count deltas into one row per source."""
    sum_exprs = {
        source: [F.coalesce(F.sum(delta), F.lit(0)) for delta in deltas]
        for source, deltas in count_deltas.items()
    }
    return aggregate_per_label(df, sum_exprs, ["source", "total_rows", "distinct_rows"])
