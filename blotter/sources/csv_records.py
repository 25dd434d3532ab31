"""Parse CSV lines into typed records using each file's own header.

Spark's CSV reader maps columns by position across all files in a scan and tolerates malformed
quoting. Column order varies between source files, and a corrupt line must not be parsed as a
valid record, so lines are split with column expressions and joined to their file's header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from blotter.functions.numbers import parse_decimal, parse_integer
from blotter.operators.frames import with_column_evaluated_once
from blotter.operators.joins import broadcast_if_small
from blotter.runtime.workspace import checkpoint

# Inner quotes are escaped by doubling, so a quoted field is a series of quoted segments bounded by
# commas or line boundaries. Possessive quantifiers match a line of any length in one pass.
_QUOTED_FIELD = '(?<![^,])(?:"[^"]*+")++(?![^,])'
_LINE = rf'\A[^"]*+(?:{_QUOTED_FIELD}[^"]*+)*+\z'

# Matches a comma and the following field, capturing the field without its outer quotes.
_NEXT_FIELD = ',"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?'

_PARSERS = {LongType(): parse_integer, DoubleType(): parse_decimal}


def is_header() -> Column:
    """Return whether a line is the first in its file."""
    return F.col("line_no").eqNullSafe(1)


def is_blank() -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim("line") == ""


def is_well_quoted() -> Column:
    """Return whether every field in a line is either fully quoted or contains no quotes."""
    return F.col("line").rlike(_LINE)


def split_fields() -> Column:
    """Split a well-quoted line into fields, stripping outer quotes but not unescaping inner ones."""
    extracted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), "line"), F.lit(_NEXT_FIELD), 1
    )
    return F.when(F.col("line").contains('"'), extracted_fields).otherwise(
        F.split("line", ",")
    )


def column_name(heading: Column) -> Column:
    """Normalize a header field such as ``Date Rptd`` or ``AREA `` to a snake_case column name."""
    return F.replace(F.lower(F.trim(heading)), F.lit(" "), F.lit("_"))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers, blank lines and lines with malformed quoting."""
    return lines.filter(~is_header() & ~is_blank() & is_well_quoted())


def parse_file_headers(first_lines: DataFrame) -> DataFrame:
    """Parse each file's first line into ``headings``, or null if it is blank or malformed."""
    headings = F.transform(
        split_fields(), lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    valid_headings = F.when(~is_blank() & is_well_quoted(), headings)
    return first_lines.select("file_id", valid_headings.alias("headings"))


def build_file_layouts(
    first_lines: DataFrame, columns: Sequence[str], spaced_only: bool = False
) -> DataFrame:
    """Build a lookup of column positions, keyed by ``file_id``, for files with a valid header.

    The result has ``header_width`` and, for each column, ``<column>_at``: the index of the first
    matching header field, or -1. With ``spaced_only``, header fields must separate words with
    spaces, as the source exports do, so ``zip_code`` is not accepted for ``Zip Code``.
    """
    if spaced_only:
        names = F.transform("headings", lambda heading: F.lower(F.trim(heading)))
        expected_names = {column: column.replace("_", " ") for column in columns}
    else:
        names = F.transform("headings", column_name)
        expected_names = {column: column for column in columns}
    headers = (
        parse_file_headers(first_lines)
        .dropna(subset="headings")
        .withColumn("names", names)
    )
    layouts = headers.selectExpr(
        "file_id",
        "size(names) AS header_width",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {column}_at"
            for column, name in expected_names.items()
        ),
    )
    return broadcast_if_small(checkpoint(layouts))


def with_parsed_columns(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``fields`` and the schema's columns to lines already joined to their file layouts.

    Fields that are missing, empty or cannot be parsed as the column's type become null.
    """
    string_exprs = (
        f"""nullif(replace(get(fields, {name}_at), '""', '"'), '') AS {name}"""
        for name in schema.names
    )
    numeric_columns = {
        field.name: _PARSERS[field.dataType](F.col(field.name))
        for field in schema
        if field.dataType in _PARSERS
    }
    return (
        with_column_evaluated_once(lines, "fields", split_fields())
        .selectExpr("*", *string_exprs)
        .withColumns(numeric_columns)
    )


def parse_records(
    lines: DataFrame, layouts: DataFrame, schema: StructType
) -> DataFrame:
    """Parse data lines into typed records with ``line_id``, skipping files without a layout."""
    parsed_lines = with_parsed_columns(
        filter_data_lines(lines).join(layouts, "file_id"), schema
    )
    return parsed_lines.select("line_id", *schema.names)


def read_uniform_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files sharing one header with Spark's CSV reader and normalize the column names.

    Schema inference requires an extra pass. A file with a different header fails the job.
    Duplicate column names are suffixed with the column's position.
    """
    df = spark.read.csv(
        path, header=True, inferSchema=True, escape='"', enforceSchema=False
    )
    names: list[str] = []
    for position, heading in enumerate(df.columns, start=1):
        name = heading.strip(" ").lower().replace(" ", "_")
        while name in names:
            name += f"_{position}"
        names.append(name)
    return df.toDF(*names)
