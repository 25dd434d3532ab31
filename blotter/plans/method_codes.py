"""Reports on method (MO) codes: frequency, co-occurrence, case similarity and closure rates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.functions.text import contains_any_keyword, tokens
from blotter.operators.dictionary import with_dictionary_matches
from blotter.operators.frames import aggregate_per_label
from blotter.operators.itemsets import find_frequent_itemsets, token_pairs
from blotter.operators.set_matching import find_best_matches
from blotter.sources.code_list import read_codes
from blotter.sources.tables import read_incidents

KeywordClasses = Mapping[str, Sequence[str]]

KEYWORD_CLASSES: KeywordClasses = {
    "weapon": rules.WEAPON_KEYWORDS,
    "blade": ("knife", "blade"),
    "entry": ("door", "window"),
    "vehicle": ("vehicle",),
}


def classify_codes(codes: DataFrame, classes: KeywordClasses) -> DataFrame:
    """Map each code (``token``) to every keyword class (``label``) that its description matches."""
    matched_labels = (
        F.when(contains_any_keyword(F.col("description"), keywords), label)
        for label, keywords in classes.items()
    )
    labels = F.explode(F.array_compact(F.array(*matched_labels))).alias("label")
    return codes.filter(F.col("code") != "").select(
        F.col("code").alias("token"), labels
    )


def mo_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per method code, including unused codes and codes not in the code list."""
    code_counts = (
        read_incidents(spark, data_dir)
        .select(F.explode(F.array_distinct(tokens(F.col("mocodes")))).alias("code"))
        .groupBy("code")
        .agg(F.count("*").alias("incidents"))
    )
    code_lookup = (
        read_codes(spark, data_dir)
        .filter(F.col("code") != "")
        .groupBy("code")
        .agg(
            F.min_by("description", "line_no").alias("description"),
            F.lit(True).alias("listed"),
        )
    )
    return code_lookup.join(code_counts, "code", "full").fillna(
        {"listed": False, "incidents": 0}
    )


def mo_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incident count and lift for each pair of co-occurring method codes.

    A ``lift`` of 2 means that a pair occurs twice as often as independent codes would.
    """
    pairs = token_pairs(read_incidents(spark, data_dir), "mocodes")
    return pairs.toDF("code_a", "code_b", "incidents", "lift")


def mo_code_frequent_sets(
    spark: SparkSession, data_dir: str, min_rows: int = 10, one_in: int = 200
) -> DataFrame:
    """Find all frequent itemsets of method codes, of any size.

    An itemset needs at least ``min_rows`` incidents and ``1 / one_in`` support among coded ones.
    """
    itemsets = find_frequent_itemsets(
        read_incidents(spark, data_dir), "mocodes", min_rows, one_in
    )
    return itemsets.toDF("codes", "set_size", "incidents")


def open_case_leads(
    spark: SparkSession, data_dir: str, min_shared: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Match each open case to the closed case, of any area or year, with the most similar codes.

    A case groups the rows of one report number: it has the union of their codes and is closed if
    any row is. A match needs at least ``min_shared`` common codes and a Jaccard similarity of at
    least ``min_similarity``. Ties are broken by report number, and unmatched cases are omitted.
    """
    incidents = read_incidents(spark, data_dir).dropna(subset="report_no")
    incident_codes = incidents.withColumn(
        "code", F.explode_outer(tokens(F.col("mocodes")))
    )
    cases = incident_codes.groupBy(F.col("report_no").alias("id")).agg(
        F.sort_array(F.collect_set("code")).alias("tokens"),
        (~F.bool_or(rules.is_closed())).alias("is_probe"),
    )
    leads = find_best_matches(cases, min_shared, min_similarity)
    return leads.toDF("report_no", "lead_report_no", "shared_codes", "similarity")


def keyword_class_closure(
    spark: SparkSession, data_dir: str, classes: KeywordClasses = KEYWORD_CLASSES
) -> DataFrame:
    """Compute the incident closure rate for each keyword class in a single scan.

    A code belongs to a class if its description contains any of the class's keywords. An incident
    counts once in each class that any of its codes belongs to.
    """
    if not classes:
        raise ValueError("name at least one keyword class")
    class_cols = {name: f"class_{index}" for index, name in enumerate(classes)}
    code_classes = classify_codes(read_codes(spark, data_dir), classes)
    incidents = with_dictionary_matches(
        read_incidents(spark, data_dir),
        "mocodes",
        code_classes.replace(class_cols, subset="label"),
        list(class_cols.values()),
    )
    flagged = incidents.withColumns(
        {column: F.size(column) > 0 for column in class_cols.values()}
    )
    count_exprs = {
        name: [F.count_if(column), F.count_if(F.col(column) & rules.is_closed())]
        for name, column in class_cols.items()
    }
    closure_counts = aggregate_per_label(
        flagged, count_exprs, ["label", "incidents", "closed_cases"]
    )
    codes_per_class = code_classes.groupBy("label").agg(
        F.count_distinct("token").alias("codes")
    )
    return closure_counts.join(codes_per_class, "label", "left").select(
        F.col("label").alias("keyword_class"),
        F.coalesce("codes", F.lit(0)).alias("codes"),
        "incidents",
        F.try_divide("closed_cases", "incidents").alias("closed_rate"),
    )
