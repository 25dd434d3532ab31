"""Token co-occurrence within a text: pairwise lift and frequent itemset mining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import tokens
from blotter.operators.dictionary import with_dictionary_matches
from blotter.operators.frames import (
    union_by_name,
    with_column_evaluated_once,
    deduplicate_with_weights,
)
from blotter.operators.joins import lookup_join
from blotter.runtime.workspace import checkpoint


def _deduplicate_texts(df: DataFrame, text_column: str) -> tuple[DataFrame, int]:
    """Return the distinct non-blank texts, weighted by row count, and their total weight.

    Deduplicating first means that each text is expanded only once.
    """
    non_blank = df.filter(F.col(text_column).rlike(r"\S")).select(
        F.col(text_column).alias("text")
    )
    texts = checkpoint(deduplicate_with_weights(non_blank, "text"))
    [(total,)] = texts.agg(F.sum("weight")).collect()
    return texts, total or 0


def _build_singleton_itemsets(texts: DataFrame, token_array: Column) -> DataFrame:
    """Build a 1-itemset per distinct token of a text, with the later-sorting tokens in ``ahead``."""
    empty_itemsets = texts.withColumn("items", F.lit(None).cast("string"))
    return _extend_itemsets(
        with_column_evaluated_once(
            empty_itemsets, "ahead", F.sort_array(F.array_distinct(token_array))
        )
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend every itemset by each token in ``ahead``, generating each larger itemset once."""
    exploded = itemsets.select("*", F.posexplode("ahead").alias("at", "token"))
    return exploded.select(
        F.concat_ws(" ", "items", "token").alias("items"),
        F.slice("ahead", F.col("at") + 2, F.size("ahead")).alias("ahead"),
        "weight",
    )


def _count_support(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("items").agg(F.sum("weight").alias("support"))


def _prune_extensions(itemsets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Prune ``ahead`` to frequent extensions, dropping itemsets left with fewer than two.

    By the Apriori property, a pruned token cannot appear in any frequent superset of the itemset.
    """
    items = F.col("items")
    last_token = F.substring_index("items", " ", -1)
    prefix = F.left(items, F.length(items) - F.length(last_token) - 1)
    extensions = frequent.groupBy(prefix).agg(F.sort_array(F.collect_list(last_token)))
    joined = lookup_join(
        itemsets.filter("size(ahead) > 1"), extensions.toDF("items", "next"), "items"
    )
    pruned = with_column_evaluated_once(
        joined, "ahead", F.array_intersect("next", "ahead")
    )
    return pruned.filter("size(ahead) > 1").drop("next")


def token_pairs(df: DataFrame, text_column: str) -> DataFrame:
    """Return each co-occurring pair ``first`` < ``second`` with its ``support`` and ``lift``.

    Lift is the ratio of observed co-occurrence to that expected of independent tokens. Pairs are
    generated within each row and partially aggregated in the same task, avoiding a self-join.
    """
    texts, total = _deduplicate_texts(df, text_column)
    singletons = _build_singleton_itemsets(texts, tokens(F.col("text")))
    second_token = F.explode("ahead").alias("second")
    pairs = (
        singletons.select(F.col("items").alias("first"), second_token, "weight")
        .groupBy("first", "second")
        .agg(F.sum("weight").alias("support"))
    )
    token_support = _count_support(singletons)
    for side in ("first", "second"):
        pairs = pairs.join(token_support.toDF(side, f"{side}_support"), side)
    support_product = F.col("first_support").cast("double") * F.col("second_support")
    lift = F.col("support").cast("double") * total / support_product
    return pairs.select("first", "second", "support", lift.alias("lift"))


def find_frequent_itemsets(
    df: DataFrame, text_column: str, min_rows: int, one_in: int
) -> DataFrame:
    """Find all token sets present in at least ``min_rows`` rows and ``1 / one_in`` of non-blank rows.

    Returns ``items`` (sorted, space-separated), ``size`` and the exact ``support``. Each pass
    extends only the frequent itemsets, by one token. Every pass uses partial aggregation, so no
    task has to hold all the texts containing a common token, as it would in FP-growth.
    """
    texts, total = _deduplicate_texts(df, text_column)
    is_frequent = F.col("support") >= max(min_rows, -(-total // one_in))

    singletons = _build_singleton_itemsets(texts, tokens(F.col("text")))
    levels = [checkpoint(_count_support(singletons).filter(is_frequent))]
    frequent_tokens = levels[0].select(
        F.col("items").alias("token"), F.lit("common").alias("label")
    )
    itemsets = _build_singleton_itemsets(
        with_dictionary_matches(texts, "text", frequent_tokens, ["common"]),
        F.col("common"),
    )
    while True:
        frequent = checkpoint(
            _count_support(_extend_itemsets(itemsets)).filter(is_frequent)
        )
        levels.append(frequent)
        # An itemset of size n + 1 can be frequent only if all n + 1 of its size-n subsets are.
        if frequent.count() <= len(levels):
            break
        extended = _extend_itemsets(_prune_extensions(itemsets, frequent))
        grouped = extended.filter(F.size("ahead") > 0).groupBy("items", "ahead")
        itemsets = checkpoint(grouped.agg(F.sum("weight").alias("weight")))
    return union_by_name(
        level.select("items", F.lit(size).alias("size"), "support")
        for size, level in enumerate(levels, start=1)
    )
