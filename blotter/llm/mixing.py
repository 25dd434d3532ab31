"""Sample a corpus to target mixture weights by allocating a token budget hierarchically.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to
its siblings, also by weight, and goes to other branches only if the siblings cannot cover it. Each
leaf then samples its documents in a seeded order per epoch until its budget is exhausted.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.documents import apply_document_results, document_key
from blotter.llm.running_totals import with_running_total
from blotter.operators.joins import lookup_join
from blotter.runtime.workspace import checkpoint, scratch_tables


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: a grouping column and the relative weights of sibling nodes.

    ``weights`` is keyed by a node's value or by its full path as a tuple; paths take precedence.
    Unlisted nodes, including those with a null value, use ``default``.
    """

    column: str | Column
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def value(self) -> Column:
        """Return this level's grouping column cast to string."""
        return (
            F.col(self.column) if isinstance(self.column, str) else self.column
        ).cast("string")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        sorted_weights = sorted(
            self.weights.items(), key=lambda entry: not isinstance(entry[0], tuple)
        )
        matches = (
            (
                F.when(path == F.lit(list(key)), float(weight))
                if isinstance(key, tuple)
                else F.when(F.element_at(path, -1) == key, float(weight))
            )
            for key, weight in sorted_weights
        )
        return F.coalesce(*matches, F.lit(float(self.default)))


def _allocate_child_budgets(children_df: DataFrame) -> DataFrame:
    """Split each parent's budget in proportion to weight, capping each child at its ``supply``.

    Children are sorted by supply per unit weight. Each one yields a candidate rate, assuming that
    earlier children are exhausted and the rest share the remainder. No candidate exceeds the true
    rate and one equals it, so the maximum is exact.
    """
    sibling_window = Window.partitionBy("parent")
    supply_per_weight = F.col("supply") / F.col("weight")
    preceding_supply = F.sum("supply").over(
        sibling_window.orderBy(supply_per_weight, "path")
    ) - F.col("supply")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(supply_per_weight.desc(), F.desc("path"))
    )
    rates_df = children_df.withColumn(
        "rate", (F.col("parent_budget") - preceding_supply) / remaining_weight
    )
    budget = F.least("supply", F.col("weight") * F.max("rate").over(sibling_window))
    return rates_df.select("path", budget.alias("budget"))


def allocate_leaf_budgets(
    leaves_df: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: float,
    max_epochs: float,
) -> DataFrame:
    """Add an integer ``budget`` to each leaf, given its ``path`` and ``tokens`` columns.

    Each leaf is capped at ``max_epochs`` times its tokens, so the budgets fall short of the total
    only if the whole tree does. Leaves with no tokens or a zero weight on their path are dropped.
    """
    path = F.col("path")
    parent = F.slice(path, 1, F.size(path) - 1)
    for depth, level in enumerate(levels, 1):
        leaves_df = leaves_df.filter(level.weight(F.slice(path, 1, depth)) > 0)
    leaves_df = leaves_df.filter("tokens > 0")
    budgets_df = None
    for depth, level in enumerate(levels, 1):
        nodes_df = (
            leaves_df.groupBy(F.slice(path, 1, depth).alias("path"))
            .agg((F.sum("tokens") * float(max_epochs)).alias("supply"))
            .withColumns({"parent": parent, "weight": level.weight(path)})
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn("parent_budget", F.lit(float(total_tokens)))
        else:
            nodes_df = nodes_df.join(
                budgets_df.toDF("parent", "parent_budget"), "parent"
            )
        budgets_df = _allocate_child_budgets(nodes_df)
    return leaves_df.join(budgets_df, "path").withColumn(
        "budget", F.round("budget").cast("long")
    )


def sample_mixture(
    docs_df: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    tokens_column: str | None = None,
    epoch_column: str = "epoch",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per sampled document and epoch, with epochs numbered from 0.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the corpus's tokens. Token
    counts come from ``tokens_column`` if set, otherwise from whitespace-separated words. A leaf's
    last epoch ends at the document boundary closest to its budget. Sampling is deterministic given
    the seed, ids and texts, and a larger budget yields a superset.

    Documents without tokens, such as null or blank texts, are never sampled. Null is a regular
    grouping value at every level. Rows with the same id and text are sampled together, and each
    counts towards the budget. Input columns are unchanged, except that an existing
    ``epoch_column`` is overwritten.
    """
    if not levels or max_epochs <= 0 or corpus_share < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "mixing needs a level, a budget that is not negative and some epochs"
        )
    key = document_key(id_column, text_column)
    path = F.array(*(level.value() for level in levels))
    if tokens_column is None:
        token_count = F.regexp_count(text_column, F.lit(r"\S+"))
        has_tokens = F.col(text_column).rlike(r"\S")
    else:
        token_count = F.col(tokens_column).cast("long")
        has_tokens = token_count > 0

    def compute_sample_hash(doc_key: Column, epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, doc_key)

    with scratch_tables(docs_df.sparkSession) as store:
        doc_tokens_df = store(
            docs_df.select(key, path, token_count).toDF("key", "path", "own")
        ).filter("own > 0")
        leaves_df = store(
            doc_tokens_df.groupBy("path").agg(F.sum("own").alias("tokens"))
        )
        if total_tokens is None:
            total_tokens = corpus_share * (
                leaves_df.agg(F.sum("tokens")).first()[0] or 0
            )
        plans_df = store(
            allocate_leaf_budgets(
                leaves_df, levels, total_tokens, max_epochs
            ).selectExpr(
                "path",
                "int(budget div tokens) AS full_epochs",
                "budget % tokens AS rest",
            )
        )
        sample_hashes_df = store(
            lookup_join(doc_tokens_df, plans_df.filter("rest > 0"), "path")
            .groupBy(
                "path",
                "rest",
                compute_sample_hash(F.col("key"), F.col("full_epochs")).alias("draw"),
            )
            .agg(F.sum("own").alias("own"))
        )
        cutoffs_df = (
            with_running_total(sample_hashes_df, "path", ["draw"], "own")
            .filter("2 * running_total - own <= 2 * rest")
            .groupBy("path")
            .agg(F.max("draw").alias("last_draw"))
        )
        plans_df = checkpoint(
            plans_df.join(cutoffs_df, "path", "left").withColumnRenamed("path", "key")
        )

    def explode_epochs(df: DataFrame, plan: Column) -> DataFrame:
        in_partial_epoch = (
            compute_sample_hash(key, plan["full_epochs"]) <= plan["last_draw"]
        )
        n_epochs = plan["full_epochs"] + F.when(in_partial_epoch, 1).otherwise(0)
        epochs = F.when(has_tokens & (n_epochs > 0), F.sequence(F.lit(0), n_epochs - 1))
        return df.withColumn(epoch_column, F.explode(epochs))

    return apply_document_results(docs_df, path, plans_df, explode_epochs)
