"""From a raw delivery to the answers to all four questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.frames import union_by_name
from blotter.plans.assaults import assault_age_groups
from blotter.plans.closure import closure_top_areas
from blotter.plans.income import income_per_person
from blotter.plans.staging import ingest_all_sources
from blotter.plans.weapons import weapon_station_distance
from blotter.runtime.workspace import resolve_output_folder

_COLUMN_TYPES = {
    "label": "string",
    "report_year": "int",
    "area_rank": "int",
    "incidents": "bigint",
    "measure": "double",
}

# Each question, and which of its columns serve as the label and the measure.
_QUESTIONS = {
    assault_age_groups: {"age_group": "label"},
    closure_top_areas: {"area_name": "label", "closed_rate": "measure"},
    income_per_person: {"zip_code": "label", "income_per_person": "measure"},
    weapon_station_distance: {"area_name": "label", "mean_km": "measure"},
}


def answer_all_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the assault, closure, income and weapon questions from staged tables, in one table."""

    def in_common_shape(question: str, answer: DataFrame) -> DataFrame:
        columns = (
            (F.col(name) if name in answer.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in _COLUMN_TYPES.items()
        )
        return answer.select(F.lit(question).alias("question"), *columns)

    return union_by_name(
        in_common_shape(job.__name__, job(spark, data_dir).withColumnsRenamed(roles))
        for job, roles in _QUESTIONS.items()
    )


def raw_files_to_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a raw delivery, then answer all four questions from the staged tables alone."""
    staged = resolve_output_folder(spark, output_dir)
    ingest_all_sources(spark, data_dir, staged)
    return answer_all_questions(spark, staged)
