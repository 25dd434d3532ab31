"""Case closure rates and rankings by area.

Every job aggregates incidents to one row per group first, so window functions run only on totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.functions.dates import TIMESTAMP_PATTERN, year_in_text
from blotter.functions.numbers import rounded_ratio, wilson_lower_bound
from blotter.functions.text import strip_whitespace
from blotter.incremental.totals import AdditiveAggregate
from blotter.operators.frames import with_column_evaluated_once
from blotter.operators.ranking import top_per_group, with_rank
from blotter.schemas import INCIDENT_TABLES
from blotter.sources.tables import read_incidents, register_views

TOP_AREAS_QUERY = f"""
SELECT report_year, area_name, closed_rate, area_rank
FROM (
    SELECT report_year, area_name, closed_rate,
           row_number() OVER (PARTITION BY report_year ORDER BY closed_rate DESC, area_name)
               AS area_rank
    FROM (
        SELECT if(date_rptd RLIKE r'{TIMESTAMP_PATTERN}', int(substr(date_rptd, 7, 4)), NULL)
                   AS report_year,
               area_name,
               count_if(status NOT IN {rules.OPEN_STATUSES}) / count(*) AS closed_rate
        FROM (TABLE incidents_2010s UNION ALL TABLE incidents_2020s)
        GROUP BY ALL
    )
)
WHERE area_rank <= 3
ORDER BY report_year, area_rank
"""


def case_facts(incidents: DataFrame) -> DataFrame:
    """Add ``report_year`` and ``closed_cases`` (0 or 1) to every case and trim its area name."""
    return incidents.withColumns(
        {
            "report_year": rules.report_year(),
            "area_name": rules.area_name(),
            "closed_cases": rules.is_closed().cast("bigint"),
        }
    )


def with_closed_rate(totals: DataFrame) -> DataFrame:
    """Add ``closed_rate`` as ``closed_cases / incidents``, or null if there are no incidents."""
    return totals.withColumn("closed_rate", F.try_divide("closed_cases", "incidents"))


def compute_closure_rates(facts: DataFrame) -> DataFrame:
    """Compute the case count, closed case count and closure rate per year and area."""
    agg_exprs = F.count("*").alias("incidents"), F.sum("closed_cases").alias(
        "closed_cases"
    )
    return with_closed_rate(facts.groupBy("report_year", "area_name").agg(*agg_exprs))


def rank_areas(rates: DataFrame) -> DataFrame:
    """Add ``area_rank`` within each year by descending closure rate, breaking ties by name."""
    return with_rank(
        rates, "report_year", [F.desc("closed_rate"), F.asc("area_name")], "area_rank"
    )


def select_top_areas(ranked_areas: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` highest-ranked areas per year, ordered by year and rank."""
    top_areas = ranked_areas.filter(F.col("area_rank") <= top).orderBy(
        "report_year", "area_rank"
    )
    return top_areas.select("report_year", "area_name", "closed_rate", "area_rank")


CLOSURE_AGGREGATION = AdditiveAggregate(
    columns=("date_rptd", "area_name", "status"),
    facts=case_facts,
    keys=("report_year", "area_name"),
    measures=("closed_cases",),
    present=lambda totals: rank_areas(with_closed_rate(totals)),
)


def closure_rate_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count, closed case count and closure rate per area and report year."""
    return compute_closure_rates(case_facts(read_incidents(spark, data_dir)))


def closure_top_areas(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the areas with the highest closure rate in each report year.

    There is no minimum case count, and ties are broken by area name. Reports without a valid date
    are ranked under a null year so that they stay visible.
    """
    return select_top_areas(rank_areas(closure_rate_by_area_year(spark, data_dir)), top)


def closure_top_areas_sql(
    spark: SparkSession, data_dir: str, question: str = TOP_AREAS_QUERY
) -> DataFrame:
    """Run the SQL query in ``question`` against the two incident views.

    The default query returns the top areas per year and does not trim area names.
    """
    register_views(spark, data_dir, INCIDENT_TABLES)
    return spark.sql(question)


def closure_top_areas_rounded(
    spark: SparkSession, data_dir: str, top: int = 3, places: int = 5
) -> DataFrame:
    """Return the top areas per year using lenient parsing and rounded closure rates.

    The year is extracted from the date string even if the date is invalid, a missing status counts
    as closed, and rates are rounded before ranking.
    """
    facts = read_incidents(spark, data_dir).select(
        year_in_text(F.col("date_rptd")).alias("report_year"),
        strip_whitespace(F.col("area_name")).alias("area_name"),
        rules.is_closed(missing_is_closed=True).cast("bigint").alias("closed_cases"),
    )
    rounded_rate = rounded_ratio(F.col("closed_cases"), F.col("incidents"), places)
    return select_top_areas(
        rank_areas(
            compute_closure_rates(facts).withColumn("closed_rate", rounded_rate)
        ),
        top,
    )


def closure_top_areas_confident(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the top areas per year, ranked by the Wilson lower bound of the closure rate.

    The confidence bound penalizes small samples. Ranking by the raw rate would put a misspelt area
    name with a single closed case first.
    """
    lower_bound = wilson_lower_bound(F.col("closed_rate"), F.col("incidents"))
    rates = closure_rate_by_area_year(spark, data_dir).withColumn(
        "rate_floor", lower_bound
    )
    order_by = [F.desc("rate_floor"), F.asc("area_name")]
    top_areas = top_per_group(rates, "report_year", order_by, "area_rank", top)
    return top_areas.orderBy("report_year", "area_rank")


def closure_rate_mix_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's closed case count with the count expected from its offence mix.

    Closure rates vary widely by offence. ``expected_closed`` applies the citywide rate for each
    offence to the area's cases; a ``closure_ratio`` above 1 means more closures than expected.
    """
    offence_counts = (
        read_incidents(spark, data_dir)
        .groupBy(rules.area_name(), "crm_cd_desc")
        .agg(F.count("*").alias("cases"), F.count_if(rules.is_closed()).alias("closed"))
    )
    offence_window = Window.partitionBy("crm_cd_desc")
    city_rate = F.sum("closed").over(offence_window) / F.sum("cases").over(
        offence_window
    )
    return (
        offence_counts.withColumn("expected", F.col("cases") * city_rate)
        .groupBy("area_name")
        .agg(
            F.sum("cases").alias("incidents"),
            F.sum("closed").alias("closed_cases"),
            F.sum("expected").alias("expected_closed"),
        )
        .withColumn("closure_ratio", F.try_divide("closed_cases", "expected_closed"))
    )


def closure_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's year-over-year closure rate change and previous calendar year's rank."""
    area_window = Window.partitionBy("area_name").orderBy("report_year")

    def previous_year_value(column: str) -> Column:
        return F.max(column).over(area_window.rangeBetween(-1, -1))

    year = F.col("report_year")
    rates = with_column_evaluated_once(
        closure_rate_by_area_year(spark, data_dir), "report_year", year
    )
    return rank_areas(rates.filter(year.isNotNull())).select(
        "report_year",
        "area_name",
        "closed_rate",
        "area_rank",
        (F.col("closed_rate") - previous_year_value("closed_rate")).alias(
            "rate_change"
        ),
        previous_year_value("area_rank").alias("previous_rank"),
    )


def top_offences_per_area(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return each area's most frequent offences, with their closure rates."""
    offences = (
        read_incidents(spark, data_dir)
        .filter(F.col("crm_cd_desc") != "")
        .groupBy(rules.area_name(), "crm_cd_desc")
        .agg(F.count("*").alias("incidents"), rules.closed_case_rate())
    )
    order_by = [F.desc("incidents"), F.asc("crm_cd_desc")]
    top_offences = top_per_group(offences, "area_name", order_by, "offence_rank", top)
    return top_offences.select(
        "area_name", "offence_rank", "crm_cd_desc", "incidents", "closed_rate"
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per raw status value and flag the statuses that count as closed."""
    counts = (
        read_incidents(spark, data_dir)
        .groupBy("status")
        .agg(F.count("*").alias("incidents"))
    )
    return counts.withColumn("is_closed", rules.is_closed())
