"""Incrementally maintained aggregates that stay correct when reports are revised."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.incremental.ledger import Ledger
from blotter.incremental.revisions import (
    REVISION_ORDER,
    newest_per_report,
    get_superseding_revisions,
)
from blotter.operators.frames import empty_dataframe, union_by_name
from blotter.schemas import FEED


@dataclass(frozen=True)
class AdditiveAggregate:
    """An aggregate built from sums, so an incident's contribution can be retracted.

    Attributes:
        columns: the required incident columns.
        facts: maps incidents to fact rows with ``keys`` and ``measures``, preserving other columns.
        keys: the columns to group by. Each group also gets a fact row count, ``incidents``.
        measures: the columns to sum. Retraction is exact for integers and decimals, not doubles.
        present: adds columns derived from the sums, such as rates and ranks.
    """

    columns: Sequence[str]
    facts: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    measures: Sequence[str] = ()
    present: Callable[[DataFrame], DataFrame] = lambda totals: totals


class IncrementalTotals:
    """An aggregate over the latest revision of each report, persisted in a folder.

    Alongside the totals, the folder tracks which revision of each revised report is counted.
    Each batch retracts the superseded revisions and adds the new ones, so I/O scales with the
    batch rather than the full history.

    ``stored`` holds baseline incident rows, which count until a message supersedes them. The
    first batch snapshots the columns the aggregate needs; later batches look up reports there.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aggregate: AdditiveAggregate,
        stored: DataFrame | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._tally = aggregate
        self._stored = stored

    def apply(self, batch_df: DataFrame) -> None:
        """Update the totals from a batch of feed messages, which may be unordered or duplicated."""
        store = Ledger(self._spark, self._folder)
        if self._stored is not None and not store.parts("opening"):
            baseline = self._stored.select("report_no", *self._tally.columns)
            snapshot = store.replace("stored", baseline, key="report_no")
            store.replace("opening", self._totals_of(snapshot))
            store.commit()

        messages = batch_df.select("report_no", *REVISION_ORDER, *self._tally.columns)
        counted = store.look_up("counted", messages, like=messages).select(
            messages.columns
        )
        changes = store.append(
            "counted", get_superseding_revisions(messages, counted), key="report_no"
        )
        deltas = self._corrections(changes, store)

        prev_totals = store.read(
            "totals" if store.parts("totals") else "opening", like=deltas
        )
        combined = deltas.unionByName(prev_totals.select(deltas.columns))
        store.replace("totals", self._summed(combined))
        store.tidy("counted", newest_per_report)
        store.commit()

    def current(self) -> DataFrame:
        """Return the totals as of the latest batch, omitting groups with no incidents left."""
        store = Ledger(self._spark, self._folder)
        if store.parts("totals"):
            return store.read("totals")
        return self._totals_of(
            empty_dataframe(self._spark, FEED) if self._stored is None else self._stored
        )

    def opening(self) -> DataFrame:
        """Return the baseline totals, before any batch was applied."""
        return Ledger(self._spark, self._folder).read("opening")

    def _totals_of(self, df: DataFrame) -> DataFrame:
        return self._summed(self._signed(self._cases(df, 1)))

    def _corrections(self, changes: DataFrame, store: Ledger) -> DataFrame:
        """Return fact rows for the new revisions and negated fact rows for those they supersede."""
        is_first = F.col("previous").isNull()
        superseded = [changes.filter(~is_first).select("previous.*")]
        if store.parts("stored"):
            superseded.append(store.look_up("stored", changes.filter(is_first)))
        retractions = (self._cases(df, -1) for df in superseded)
        return self._signed(union_by_name([self._cases(changes, 1), *retractions]))

    def _cases(self, df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *self._tally.columns, F.lit(sign).cast("bigint").alias("incidents")
        )

    def _signed(self, incidents: DataFrame) -> DataFrame:
        """Convert incidents to fact rows, negating the measures of retractions."""
        is_addition = F.col("incidents") > 0
        signed_measures = (
            F.when(is_addition, F.col(name)).otherwise(-F.col(name)).alias(name)
            for name in self._tally.measures
        )
        return self._tally.facts(incidents).select(
            *self._tally.keys, "incidents", *signed_measures
        )

    def _summed(self, facts: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("incidents", *self._tally.measures)
        )
        totals = facts.groupBy(*self._tally.keys).agg(*sums)
        return self._tally.present(totals.filter(F.col("incidents") != 0))
