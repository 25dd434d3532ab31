"""The incident history, stored as a merge-on-read table with upserts from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.incremental.ledger import Ledger
from blotter.incremental.revisions import (
    REVISION_ORDER,
    newest_per_report,
    get_superseding_revisions,
)
from blotter.operators.membership import rows_without_keys
from blotter.schemas import FEED, INCIDENT_COLUMNS


class IncidentHistory:
    """Incident records with ``revised_at``, ``message_id`` and ``origin`` revision metadata.

    ``origin`` is ``kept`` for a row from the initial load, ``updated`` for a message that replaced
    such rows and ``inserted`` for a report that appears only in the feed.

    A merge looks up only the incoming reports and writes only superseding revisions. Reads apply
    these to the base table, and slow down as they accumulate, until ``compact`` rewrites the base.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def create_if_absent(self, incidents_df: DataFrame) -> None:
        """Run the initial load, unless the folder already contains a history table."""
        store = Ledger(self._spark, self._folder)
        if not store.parts("base"):
            null_revision_cols = {
                name: F.lit(None).cast(FEED[name].dataType) for name in REVISION_ORDER
            }
            base_df = incidents_df.select(*INCIDENT_COLUMNS).withColumns(
                null_revision_cols
            )
            store.replace(
                "base", base_df.withColumn("origin", F.lit("kept")), key="report_no"
            )
            store.commit()

    def merge(self, delivery_df: DataFrame) -> None:
        """Upsert each report's latest message, replacing all older rows for that report."""
        store = Ledger(self._spark, self._folder)
        messages_df = delivery_df.select(*INCIDENT_COLUMNS, *REVISION_ORDER)
        base_df = store.look_up("base", messages_df)
        existing_df = base_df.unionByName(
            store.look_up("revisions", messages_df, like=base_df)
        )
        upserts_df = get_superseding_revisions(
            messages_df, existing_df.select("report_no", *REVISION_ORDER, "origin")
        )
        in_initial_load = F.col("previous.origin").isin("kept", "updated")
        origin = F.when(in_initial_load, "updated").otherwise("inserted")
        revisions_df = upserts_df.withColumn("origin", origin).select(base_df.columns)
        store.append("revisions", revisions_df, key="report_no")
        store.tidy("revisions", newest_per_report)
        store.commit()

    def compact(self) -> None:
        """Rewrite the base table with all revisions applied. Query results do not change."""
        store = Ledger(self._spark, self._folder)
        if store.parts("revisions"):
            store.replace("base", _apply_revisions(store), key="report_no")
            store.forget("revisions")
            store.commit()

    def read(self) -> DataFrame:
        """Read the history as of the last committed merge."""
        return _apply_revisions(Ledger(self._spark, self._folder))


def _apply_revisions(store: Ledger) -> DataFrame:
    base_df = store.read("base")
    if not store.parts("revisions"):
        return base_df
    revisions_df = store.read("revisions")
    unchanged_df = rows_without_keys(base_df, revisions_df, "report_no")
    if len(store.parts("revisions")) > 1:
        revisions_df = newest_per_report(revisions_df)
    return unchanged_df.unionByName(revisions_df)
