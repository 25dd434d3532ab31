"""Deduplicated feed storage: messages land in daily deliveries and are compacted by month."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from blotter.functions.dates import stamp_time
from blotter.incremental.key_ranges import sorted_writer
from blotter.incremental.ledger import Ledger
from blotter.operators.frames import empty_dataframe
from blotter.runtime import filesystem
from blotter.schemas import FEED

LANDED_SCHEMA = StructType([*FEED, StructField("reported_at", TimestampNTZType())])

TARGET_FILE_BYTES = 32 * 2**20

_MAX_CONCURRENT_MONTHS = 8


def _checksum(messages_df: DataFrame) -> tuple:
    row_hash = F.xxhash64(F.to_json(F.struct(*LANDED_SCHEMA.names))).cast(
        "decimal(20, 0)"
    )
    return tuple(messages_df.agg(F.count("*"), F.sum(row_hash)).first())


class LandedFeed:
    """Plain Parquet store with deliveries under ``messages`` and compacted parts under ``months``.

    Until the first compaction, ``messages`` contains exactly the landed rows. After that, use
    ``read``: the manifest lists the active folders and atomically swaps deliveries for their
    compacted part.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._catch_up()

    def land(self, batch_df: DataFrame) -> None:
        """Deduplicate a batch and write its new messages as one delivery per received date.

        All message IDs are kept sorted in the ``seen`` table, so duplicates are detected however
        late they arrive, even if the streaming checkpoint is lost. Deliveries are staged and
        committed before being moved into place; the next reader or writer completes any
        interrupted move.
        """
        self._catch_up()
        seen_df = self._ledger.look_up(
            "seen", batch_df, like=batch_df.select("message_id")
        )
        write_id = uuid4().hex
        day = F.coalesce(
            F.col("received_at").cast("date").cast("string"), F.lit("0000-00-00")
        )
        new_messages_df = batch_df.distinct().join(seen_df, "message_id", "anti")
        output_df = new_messages_df.select(
            *FEED.names,
            stamp_time(F.col("date_rptd")).alias("reported_at"),
            F.concat(day, F.lit(f"_{write_id}")).alias("delivery"),
        )
        staging_dir = self._commits.new_path(f"drafts/{write_id}")
        sorted_writer(output_df, "delivery", "message_id").partitionBy(
            "delivery"
        ).parquet(staging_dir)
        staged_df = self._spark.read.schema(output_df.schema).parquet(staging_dir)
        new_parts = []
        self._ledger.append("seen", staged_df.select("message_id"), key="message_id")
        self._ledger.tidy("seen")
        for delivery in self._deliveries_in(staging_dir):
            self._commits.new_path(folder := f"messages/{delivery}")
            month = delivery.removeprefix("delivery=").rsplit("-", 1)[0]
            new_parts.append({"folder": folder, "month": month, "deliveries": 1})
        filesystem.make_folder(self._spark, self._commits.path("messages"))
        self._commit([*self._parts(), *new_parts], drafts=[f"drafts/{write_id}"])
        self._catch_up()

    def loose_deliveries(self) -> int:
        """Return the number of deliveries pending compaction."""
        return sum(map(self._is_delivery, self._parts()))

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each month that has new deliveries into a single part.

        Output files are about ``file_bytes`` or larger. A part is committed only after it has been
        read back and its checksum matches its sources. Sources written by this run are then
        deleted; the rest are listed by ``leftovers``.
        """
        if file_bytes < 1:
            raise ValueError("file_bytes must be positive")
        self._catch_up()
        months = sorted(
            {part["month"] for part in filter(self._is_delivery, self._parts())}
        )

        @inheritable_thread_target(self._spark)
        def compact_month(month: str) -> dict:
            return self._merged(month, file_bytes)

        with ThreadPoolExecutor(_MAX_CONCURRENT_MONTHS) as pool:
            new_parts = list(pool.map(compact_month, months))
        if new_parts:
            self._commit(
                [part for part in self._parts() if part["month"] not in months]
                + new_parts
            )
        self._commits.clear(self._folders())

    def read(self) -> DataFrame:
        """Read all landed messages, without duplicates."""
        return self._scan(self._parts())

    def monthly_figures(self) -> DataFrame:
        """Scan the compacted parts and return monthly statistics and source delivery counts."""
        parts = [part for part in self._parts() if not self._is_delivery(part)]
        delivery_counts = F.create_map(
            *(F.lit(part[k]) for part in parts for k in ("month", "deliveries"))
        )
        month = F.trunc("received_at", "month").alias("received_month")
        files = F.collect_set(F.struct("file.file_path", "file.file_size"))
        metadata = (
            F.col("_metadata")
            if parts
            else F.expr("struct('' file_path, 0L file_size)")
        )
        messages_df = self._scan(parts).select(
            month, "report_no", "revised_at", metadata.alias("file")
        )
        month_key = F.substring_index(F.col("received_month").cast("string"), "-", 2)
        return messages_df.groupBy("received_month").agg(
            delivery_counts.cast("map<string, bigint>")[month_key].alias("deliveries"),
            F.count("*").alias("messages"),
            F.count_distinct("report_no").alias("reports"),
            F.min("revised_at").alias("first_revised_at"),
            F.max("revised_at").alias("last_revised_at"),
            F.size(files).cast("bigint").alias("data_files"),
            F.aggregate(files["file_size"], F.expr("0L"), F.try_add).alias(
                "stored_bytes"
            ),
        )

    def leftovers(self) -> list[str]:
        """List unreferenced paths, which can be deleted once no job is reading them."""
        return self._commits.leftovers(
            ["drafts", "messages", "months", "seen"], self._folders()
        )

    @staticmethod
    def _is_delivery(part: dict) -> bool:
        return part["folder"].startswith("messages/")

    def _parts(self) -> list[dict]:
        return self._commits.content.get("parts", [])

    def _folders(self) -> list[str]:
        part_folders = [part["folder"] for part in self._parts()]
        return [
            *self._ledger.folders(),
            *part_folders,
            *self._commits.content.get("drafts", []),
        ]

    def _commit(self, parts: list[dict], drafts: Sequence[str] = ()) -> None:
        folders = [*(part["folder"] for part in parts), *drafts]
        self._ledger.commit({"parts": parts, "drafts": drafts}, folders)

    def _deliveries_in(self, staging_dir: str) -> list[str]:
        names = filesystem.names_in(self._spark, staging_dir)
        return sorted(name for name in names if name.startswith("delivery="))

    def _catch_up(self) -> None:
        """Load the latest commit and move its remaining staged deliveries into place."""
        self._ledger = Ledger(self._spark, self._folder)
        self._commits = self._ledger.commits
        for staging_dir in map(
            self._commits.path, self._commits.content.get("drafts", [])
        ):
            for name in self._deliveries_in(staging_dir):
                self._move_in(
                    filesystem.join(staging_dir, name),
                    self._commits.path("messages", name),
                )

    def _move_in(self, staged_path: str, target_path: str) -> None:
        try:
            filesystem.publish(self._spark, staged_path, target_path)
        except OSError:
            # A concurrent reader may have already completed the same move.
            if not filesystem.exists(self._spark, target_path):
                raise

    def _scan(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return empty_dataframe(self._spark, LANDED_SCHEMA)
        folders = (self._commits.path(part["folder"]) for part in parts)
        return self._spark.read.schema(LANDED_SCHEMA).parquet(*folders)

    def _merged(self, month: str, file_bytes: int) -> dict:
        """Compact a month into one verified part, repeating if the output shrinks significantly."""
        original_parts = [part for part in self._parts() if part["month"] == month]
        sources, num_files = original_parts, None
        while num_files is None or num_files > 1 + self._bytes(sources) / file_bytes:
            num_files = max(self._bytes(sources) // file_bytes, 1)
            partitioned_df = self._scan(sources).repartitionByRange(
                num_files, "message_id"
            )
            sources = [
                part := {"folder": f"months/{month}-{uuid4().hex}", "month": month}
            ]
            path = self._commits.new_path(part["folder"])
            partitioned_df.sortWithinPartitions("message_id").write.parquet(path)
        if _checksum(self._scan([part])) != _checksum(self._scan(original_parts)):
            raise OSError(f"{path} does not hold the messages that it was to replace")
        return part | {
            "deliveries": sum(source["deliveries"] for source in original_parts)
        }

    def _bytes(self, parts: list[dict]) -> int:
        folders = (self._commits.path(part["folder"]) for part in parts)
        return sum(filesystem.total_bytes(self._spark, folder) for folder in folders)
