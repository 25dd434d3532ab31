"""Which age groups suffer the most aggravated assaults?"""

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.functions.labels import LabelRule, make_udf_label_rule
from blotter.incremental.totals import AdditiveAggregate
from blotter.operators.frames import with_column_evaluated_once
from blotter.sources.tables import read_incidents


def label_victims(
    incidents: DataFrame,
    rule: LabelRule = rules.age_group,
    keep_negative_ages: bool = False,
) -> DataFrame:
    """The aggravated assaults whose victim's ``age`` is known and gets an ``age_group``.

    ``rule`` maps an age column to a label column; ``python_rule`` makes one of a plain function.
    """
    assaults = incidents.filter(rules.is_aggravated_assault())
    age = F.col("age")
    return (
        with_column_evaluated_once(assaults, "age", rules.victim_age())
        .filter(age.isNotNull() if keep_negative_ages else age >= 0)
        .withColumn("age_group", rule(age))
        .filter(F.col("age_group").isNotNull())
    )


AGE_GROUP_AGGREGATE = AdditiveAggregate(
    columns=("crm_cd_desc", "vict_age"), facts=label_victims, keys=("age_group",)
)


def count_age_groups(victims: DataFrame) -> DataFrame:
    """Count ``incidents`` per age group, largest group first."""
    counts = victims.groupBy("age_group").agg(F.count("*").alias("incidents"))
    return counts.orderBy(F.desc("incidents"), "age_group")


def assault_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aggravated assaults by the victim's age group, largest group first.

    Ages that are negative or not whole numbers are left out; an age of 0 is a child's.
    """
    return count_age_groups(label_victims(read_incidents(spark, data_dir)))


def assault_age_groups_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aggravated assaults by age group, taking negative ages for children."""
    return count_age_groups(
        label_victims(read_incidents(spark, data_dir), keep_negative_ages=True)
    )


def assault_age_groups_python_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aggravated assaults by age group, with the groups given as a Python function."""
    groups = rules.AGE_GROUPS
    bounds = rules.AGE_BOUNDS
    rule = make_udf_label_rule(lambda age: groups[bisect_right(bounds, age)])
    return count_age_groups(label_victims(read_incidents(spark, data_dir), rule))


def assault_victims_labelled(
    spark: SparkSession, data_dir: str, rule: LabelRule = rules.age_group
) -> DataFrame:
    """List every aggravated assault with the victim's age and the label a rule gives it."""
    victims = label_victims(read_incidents(spark, data_dir), rule)
    return victims.select("report_no", "crm_cd_desc", "age", "age_group")


def assault_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each age group's number and share of the aggravated assaults of every year."""
    victims = label_victims(read_incidents(spark, data_dir))
    counts = victims.groupBy(rules.report_year(), "age_group").agg(
        F.count("*").alias("incidents")
    )
    year_total = F.sum("incidents").over(Window.partitionBy("report_year"))
    return counts.withColumn("year_share", F.col("incidents") / year_total)
