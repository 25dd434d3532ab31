"""Column expressions that map values to labels."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

LabelRule = Callable[[Column], Column]


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for label, condition in conditions.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def bucketize(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Assign a number to a labelled bucket. Each bound is the next bucket's inclusive start."""
    if not bounds or list(bounds) != sorted(set(bounds)):
        raise ValueError("bounds must be given in increasing order")
    if not len(labels) == len(set(labels)) == len(bounds) + 1:
        raise ValueError(
            "give one different label for each range, one more than there are bounds"
        )
    conditions = [*(value < bound for bound in bounds), value.isNotNull()]
    return first_matching_label(dict(zip(labels, conditions)))


def make_udf_label_rule(label_fn: Callable[[Any], str | None]) -> LabelRule:
    """Wrap a Python labelling function in an Arrow UDF. Null inputs produce null labels.

    Values are sent to Python in Arrow batches, and the function is called once per distinct
    value in each batch. The UDF is marked non-deterministic only because Spark would otherwise
    evaluate it a second time when filtering on its result.
    """

    def label_batch(values: pa.Array) -> pa.Array:
        distinct_values = pc.unique(values).drop_null()
        labels = pa.array(
            [label_fn(value) for value in distinct_values.to_pylist()], pa.string()
        )
        return labels.take(pc.index_in(values, distinct_values))

    return F.arrow_udf(label_batch, "string").asNondeterministic()
