"""Predict case closure with logistic regression on features known when a report is filed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.functions.numbers import clamp
from blotter.functions.text import tokens
from blotter.operators.frames import deduplicate_with_weights
from blotter.runtime.workspace import checkpoint
from blotter.schemas import INCIDENT_TABLES
from blotter.sources.tables import read_table

# Size of the hashed feature space. Every term is hashed, with no minimum frequency.
NUM_FEATURES = 2**16

# Precision of the normal prior on each coefficient (L2 regularization). It shrinks rare terms and
# weakens as the number of distinct cases grows: duplicates add sample weight but no evidence.
PRIOR_PRECISION = 8.0

# Training converges when the loss or its gradient changes by less than the tolerance. Reaching the
# iteration limit raises an error.
TOLERANCE, MAX_ITERATIONS = 1e-4, 1_000

MIN_PROBABILITY = 1e-6

_CATEGORICAL_COLUMNS = ("crm_cd_desc", "area", "premis_desc", "delay")


def _with_delay(incidents: DataFrame) -> DataFrame:
    """Add ``delay``, the log2 bucket of the days between an incident and its report."""
    return incidents.withColumn("delay", F.floor(F.log2(rules.days_to_report() + 1)))


def _with_terms(cases: DataFrame) -> DataFrame:
    """Add the categorical features and MO codes as ``terms``.

    Categorical terms contain a space, which distinguishes them from codes.
    """
    category_terms = (
        F.concat_ws("", F.lit(f"{name} "), F.col(name).cast("string"))
        for name in _CATEGORICAL_COLUMNS
    )
    return cases.withColumn(
        "terms", F.array_union(F.array(*category_terms), tokens(F.col("mocodes")))
    )


def score_cases(training: DataFrame, cases: DataFrame) -> DataFrame:
    """Fit a model on ``training`` and add the predicted closure ``probability`` to ``cases``.

    The features are offence, area, premises, reporting delay and MO codes. Training cases with
    identical features and label are deduplicated into one weighted example.
    """
    labelled = _with_delay(training).withColumn("label", rules.is_closed().cast("int"))
    examples = _with_terms(
        checkpoint(
            deduplicate_with_weights(
                labelled, *_CATEGORICAL_COLUMNS, "mocodes", "label"
            )
        )
    )
    count_exprs = F.count("*"), F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    [(distinct_count, total_count, closed_count)] = (
        examples.agg(*count_exprs).fillna(0).collect()
    )
    if closed_count in (0, total_count):
        return cases.withColumn(
            "probability", F.lit((closed_count + 1) / (total_count + 2))
        )
    encoder = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / distinct_count,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(encoder.transform(examples))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the fit has not converged after {MAX_ITERATIONS} passes")
    scored = model.transform(encoder.transform(_with_terms(_with_delay(cases))))
    probability = F.get(vector_to_array("probability"), 1)
    clamped = clamp(probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return scored.select(*cases.columns, clamped.alias("probability"))


def case_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the closure model on the older period and score every case in the newer one."""
    training, holdout = (read_table(spark, data_dir, name) for name in INCIDENT_TABLES)
    scored = score_cases(training, holdout)
    return scored.select(
        "report_no", rules.is_closed().alias("is_closed"), "probability"
    )
