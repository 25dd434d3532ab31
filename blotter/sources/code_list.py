"""Lookup table of method codes, which describe how an offence was committed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.raw import read_code_lines
from blotter.sources.tables import has_table, read_table


def split_code_lines(lines: DataFrame) -> DataFrame:
    """Split each line losslessly on its first space into ``code`` and ``description``."""
    parts = F.split("line", " ", 2)
    return lines.select(
        "line_no", F.get(parts, 0).alias("code"), F.get(parts, 1).alias("description")
    )


def read_codes(spark: SparkSession, location: str) -> DataFrame:
    """Read the staged ``mo_codes`` table if it exists, otherwise parse the raw code list."""
    if has_table(spark, location, "mo_codes"):
        return read_table(spark, location, "mo_codes")
    return split_code_lines(read_code_lines(spark, location))
