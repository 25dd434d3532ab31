"""Select the latest revision of each report, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.ranking import last_per_key

REVISION_ORDER = ("revised_at", "message_id")


def newest_per_report(messages: DataFrame) -> DataFrame:
    """Return the latest row for each report. Rows without revision metadata rank as oldest."""
    return last_per_key(messages, "report_no", REVISION_ORDER)


def get_superseding_revisions(
    delivery_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return each report's latest incoming message, unless an existing row is at least as new.

    The ``previous`` struct holds the latest existing row that the message supersedes, or null for
    a new report. Duplicate and stale messages are filtered out, which makes applying a delivery
    idempotent.
    """
    current_df = newest_per_report(existing_df).select(
        "report_no", F.struct(existing_df.columns).alias("previous")
    )
    candidates_df = newest_per_report(delivery_df).join(current_df, "report_no", "left")
    previous_revision = F.struct(
        *(F.col("previous")[name].alias(name) for name in REVISION_ORDER)
    )
    never_revised = F.col("previous.message_id").isNull()
    return candidates_df.filter(
        never_revised | (F.struct(*REVISION_ORDER) > previous_revision)
    )
