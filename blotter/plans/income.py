"""Income per person reports by zip code.

Both zip tables grow with geographic coverage, so neither has a broadcast hint: Spark picks the join
strategy from their sizes, and adaptive query execution handles skewed zip codes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.labels import bucketize, first_matching_label
from blotter.functions.numbers import (
    is_valid_divisor,
    parse_dollar_marked,
    parse_money,
    safe_divide,
)
from blotter.operators.ranking import top_overall
from blotter.schemas import TABLES
from blotter.sources.csv_records import build_file_layouts, parse_records
from blotter.sources.raw import read_csv_lines, read_first_lines
from blotter.sources.tables import read_table

# Bands of annual income per person, and the lower bounds in dollars of all but the first band.
INCOME_BANDS = ("under_15k", "15k_to_30k", "30k_to_60k", "60k_up")
INCOME_BOUNDS = (15_000, 30_000, 60_000)


def household_income() -> Column:
    """Parse the income table's median household income as a number."""
    return parse_money(F.col("estimated_median_income"))


def _per_person(amount: Column) -> Column:
    return safe_divide(amount, F.col("average_household_size"))


def read_zip_tables(
    spark: SparkSession, data_dir: str, raw: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the staged census and income tables, or their source CSV files if ``raw`` is set."""
    if not raw:
        return read_table(spark, data_dir, "zip_census"), read_table(
            spark, data_dir, "zip_income"
        )
    datasets = ["zip_census", "zip_income"]
    lines = read_csv_lines(spark, data_dir, datasets)
    required_cols = ["zip_code", "average_household_size", "estimated_median_income"]
    layouts = build_file_layouts(
        read_first_lines(spark, data_dir, datasets), required_cols, spaced_only=True
    )

    def parse_dataset(dataset: str) -> DataFrame:
        schema = StructType(
            [field for field in TABLES[dataset] if field.name in required_cols]
        )
        return parse_records(lines.filter(F.col("dataset") == dataset), layouts, schema)

    return parse_dataset("zip_census"), parse_dataset("zip_income")


def match_incomes(census: DataFrame, income: DataFrame) -> DataFrame:
    """Join census and income on zip code and add ``median_income`` and ``income_per_person``."""
    parsed_income = income.withColumn("median_income", household_income())
    joined = census.join(parsed_income, "zip_code")
    return joined.withColumn("income_per_person", _per_person(F.col("median_income")))


def income_per_person(
    spark: SparkSession, data_dir: str, raw: bool = False
) -> DataFrame:
    """Divide each zip code's median household income by its average household size.

    Only zip codes present in both tables are returned, and they are not deduplicated. The value is
    null where the income cannot be parsed or the household size is missing or zero.
    """
    joined = match_incomes(*read_zip_tables(spark, data_dir, raw))
    return joined.select(
        "zip_code", "average_household_size", "median_income", "income_per_person"
    )


def income_per_person_from_csv(
    spark: SparkSession, data_dir: str, raw: bool = True
) -> DataFrame:
    """Compute income per person directly from the raw CSV files, without staging them."""
    return income_per_person(spark, data_dir, raw).select(
        "zip_code", "income_per_person"
    )


def income_per_person_rounded(
    spark: SparkSession, data_dir: str, places: int = 2
) -> DataFrame:
    """Compute income per person to ``places`` decimals, parsing only amounts with a dollar sign."""
    census, income = read_zip_tables(spark, data_dir)
    per_person = _per_person(parse_dollar_marked(F.col("estimated_median_income")))
    joined = census.join(income, "zip_code")
    return joined.select(
        "zip_code", F.round(per_person, places).alias("income_per_person")
    )


def zip_income_lookup(
    spark: SparkSession, data_dir: str, zip_codes: Sequence[int] = (90002, 90011)
) -> DataFrame:
    """Look up income per person for ``zip_codes``. The filter is pushed down to both scans."""
    zip_filter = F.col("zip_code").isin(sorted(set(zip_codes)))
    joined = match_incomes(
        *(df.filter(zip_filter) for df in read_zip_tables(spark, data_dir))
    )
    return joined.select(
        "zip_code",
        "community",
        "average_household_size",
        "median_income",
        "income_per_person",
    )


def top_income_zips(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the top zip codes by income per person, using the highest estimate for each."""
    census, income = read_zip_tables(spark, data_dir)
    by_zip = income.withColumn("amount", household_income()).groupBy("zip_code")
    income_ranges = by_zip.agg(
        F.min("amount").alias("least"), F.max("amount").alias("most")
    )
    # If the household size is negative, the minimum income gives the highest per-person value.
    max_per_person = F.greatest(_per_person(F.col("least")), _per_person(F.col("most")))
    joined = census.join(income_ranges, "zip_code")
    estimates = joined.select(
        "zip_code", max_per_person.alias("income_per_person")
    ).dropna()
    return top_overall(
        estimates, [F.desc("income_per_person"), F.asc("zip_code")], "zip_rank", top
    )


def income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the census zip codes by income per person and sum the population of each band.

    Each zip code counts once, using its mean parsed income. Null values go in the ``unknown`` band.
    """
    census, income = read_zip_tables(spark, data_dir)
    mean_income = income.groupBy("zip_code").agg(
        F.avg(household_income()).alias("amount")
    )
    joined = census.join(mean_income, "zip_code", "left").withColumn(
        "value", _per_person(F.col("amount"))
    )
    band = F.coalesce(
        bucketize(F.col("value"), INCOME_BOUNDS, INCOME_BANDS), F.lit("unknown")
    )
    return joined.groupBy(band.alias("income_band")).agg(
        F.count("*").alias("zips"),
        F.sum(F.coalesce("total_population", F.lit(0))).alias("population"),
        F.avg("value").alias("mean_income_per_person"),
    )


def zip_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zip codes with missing or multiple income per person values, with the reason."""
    census, income = read_zip_tables(spark, data_dir)
    income_counts = income.groupBy("zip_code").agg(
        F.count("*").alias("income_rows"),
        F.count_distinct(household_income()).alias("amounts"),
    )
    size_checks = census.select(
        "zip_code", is_valid_divisor(F.col("average_household_size")).alias("sized")
    )
    problem = first_matching_label(
        {
            "no_census": F.col("sized").isNull(),
            "no_income": F.col("income_rows") == 0,
            "bad_size": ~F.col("sized"),
            "no_amount": F.col("amounts") == 0,
            "conflict": F.col("amounts") > 1,
            "repeated": F.col("income_rows") > 1,
        }
    )
    return (
        size_checks.join(income_counts, "zip_code", "full")
        .fillna(0, ["income_rows", "amounts"])
        .select("zip_code", "income_rows", "amounts", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )
