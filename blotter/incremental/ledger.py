"""Versioned Parquet tables with atomic multi-table commits."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.incremental.commits import CommitLog
from blotter.incremental.key_ranges import (
    KeyRange,
    collect_key_ranges,
    look_up,
    sorted_writer,
)
from blotter.operators.frames import empty_dataframe

# Number of same-generation parts that are compacted into one part of the next generation.
PARTS_PER_MERGE = 8


class Ledger:
    """A folder's tables as of its latest commit, plus this instance's uncommitted changes.

    Rows are always written to new folders, which become visible to other readers on ``commit``.
    A table written with a ``key`` is sorted by it and supports lookups without a full scan.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.commits = CommitLog(spark, folder)
        self._tables: dict[str, dict] = self.commits.content.get("tables", {})

    @property
    def version(self) -> int:
        """The zero-based version of the latest commit, or -1 if there are no commits."""
        return self.commits.version

    def parts(self, table: str) -> list[dict]:
        """Return each part's ``folder``, ``generation`` and key ``ranges``, oldest first."""
        return self._tables.get(table, {}).get("parts", [])

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If ``like`` is given, a missing table reads as empty with that schema."""
        if not self.parts(table):
            if like is None:
                raise FileNotFoundError(
                    f"{self.commits.path()} holds no table of {table} yet"
                )
            return empty_dataframe(self._spark, like.schema)
        return self._scan(table, self.parts(table))

    def look_up(
        self, table: str, lookup_df: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of a keyed table matching ``lookup_df``. See ``read`` for ``like``."""
        if not self.parts(table):
            return self.read(table, like)
        ranges = [
            KeyRange(self.commits.path(part["folder"], file), min_key, max_key)
            for part in self.parts(table)
            for file, min_key, max_key in part["ranges"]
        ]
        return look_up(
            ranges, self._schema(table), lookup_df, self._tables[table]["key"]
        )

    def append(self, table: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Append rows to a table and return a scan of only the new rows."""
        return self._write(table, df, key, keep=self.parts(table))

    def replace(self, table: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from the table's current contents."""
        return self._write(table, df, key, keep=[])

    def forget(self, table: str) -> None:
        """Truncate a table by omitting its parts from the next commit."""
        self._tables[table] = {"parts": []}

    def tidy(
        self, table: str, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact appended parts, applying ``transform`` to their rows if it is given.

        Compaction is tiered: only parts of the same generation are merged. The part count and
        write amplification therefore grow logarithmically with the number of appends.
        """
        while len(parts := self.parts(table)) >= PARTS_PER_MERGE:
            older_parts = parts[:-PARTS_PER_MERGE]
            latest_parts = parts[-PARTS_PER_MERGE:]
            generation = latest_parts[0]["generation"]
            key = self._tables[table]["key"]
            if generation != latest_parts[-1]["generation"]:
                break
            df = self._scan(table, latest_parts)
            self._write(
                table,
                transform(df) if transform else df,
                key,
                older_parts,
                generation + 1,
            )

    def commit(
        self, notes: dict | None = None, extra_folders: Sequence[str] = ()
    ) -> None:
        """Commit all changes atomically, along with any caller-supplied metadata and folders."""
        content = {"tables": self._tables, **(notes or {})}
        self.commits.commit(content, [*self.folders(), *extra_folders])

    def leftovers(self) -> list[str]:
        """List paths unused by the latest commit, which can be deleted once no job reads them."""
        return self.commits.leftovers(self._tables, self.folders())

    def folders(self) -> list[str]:
        """Return the part folders of all tables."""
        return [part["folder"] for table in self._tables for part in self.parts(table)]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _scan(self, table: str, parts: list[dict]) -> DataFrame:
        folders = (self.commits.path(part["folder"]) for part in parts)
        return self._spark.read.schema(self._schema(table)).parquet(*folders)

    def _write(
        self,
        table: str,
        df: DataFrame,
        key: str | None,
        keep: list[dict],
        generation: int = 0,
    ) -> DataFrame:
        part = {
            "folder": f"{table}/{self.version + 1:012}-{uuid4().hex}",
            "generation": generation,
        }
        writer = sorted_writer(df, key) if key else df.write
        writer.parquet(self.commits.new_path(part["folder"]))
        schema = df.schema.jsonValue()
        self._tables[table] = {"schema": schema, "key": key, "parts": [*keep, part]}
        written_df = self._scan(table, [part])
        part["ranges"] = collect_key_ranges(written_df, key) if key else []
        return written_df
