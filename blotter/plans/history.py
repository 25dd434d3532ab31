"""Jobs that persist and incrementally update the incident history and its closure totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import stamp_time
from blotter.incremental.history import IncidentHistory
from blotter.incremental.totals import IncrementalTotals
from blotter.plans.closure import CLOSURE_AGGREGATION, with_closed_rate
from blotter.runtime import filesystem
from blotter.runtime.workspace import resolve_output_folder
from blotter.schemas import INCIDENT_COLUMNS
from blotter.sources.tables import read_incidents, read_table, write_table


def incident_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Store both periods as one ``incident_history.parquet`` with a parsed report time."""
    incidents = read_incidents(spark, data_dir)
    history = incidents.withColumn(
        "reported_at", stamp_time(F.col("date_rptd"))
    ).select(
        "period",
        "reported_at",
        F.year("reported_at").alias("report_year"),
        *INCIDENT_COLUMNS
    )
    return write_table(
        history,
        resolve_output_folder(spark, output_dir),
        "incident_history",
        partition_by,
    )


def incident_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert a batch of new and revised reports into the stored history.

    The first run loads the staged incidents. Each run merges the ``incident_feed`` table from
    ``delivery_dir`` (default: ``data_dir``); batches may overlap and arrive out of order. Only
    changes are written unless ``compact`` is set, which rewrites the history for faster reads.
    """
    history_dir = filesystem.join(
        resolve_output_folder(spark, output_dir), "current_incidents"
    )
    history = IncidentHistory(spark, history_dir)
    history.create_if_absent(read_incidents(spark, data_dir))
    history.merge(read_table(spark, delivery_dir or data_dir, "incident_feed"))
    if compact:
        history.compact()
    return history.read().select(*INCIDENT_COLUMNS, "message_id", "origin")


def closure_rate_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored closure totals and return them with the initial totals.

    The first run aggregates the staged incidents. Each run applies the ``incident_feed`` table from
    ``delivery_dir`` (default: ``data_dir``); batches may overlap and arrive out of order. If the
    incidents are restaged, use a new ``output_dir``.
    """
    totals_dir = filesystem.join(
        resolve_output_folder(spark, output_dir), "closure_totals"
    )
    totals = IncrementalTotals(
        spark, totals_dir, CLOSURE_AGGREGATION, stored=read_incidents(spark, data_dir)
    )
    totals.apply(read_table(spark, delivery_dir or data_dir, "incident_feed"))

    renames = {"incidents": "incidents_before", "closed_cases": "closed_before"}
    initial_totals = totals.opening().withColumnsRenamed(renames)
    combined_totals = initial_totals.unionByName(
        totals.current(), allowMissingColumns=True
    )
    sum_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*renames.values(), *renames)
    )
    return with_closed_rate(
        combined_totals.groupBy(*CLOSURE_AGGREGATION.keys).agg(*sum_exprs)
    )
