"""Parquet tables with atomic incremental loads, whose write cost scales with the load rather than the table.

Each load is written to a new folder. A small commit file then lists the folders that make up the table and the
loads that have been applied. Rows with the same key are merged on read::

    <path>/data/part=<unique name>/*.parquet
    <path>/commits/0000000003.json

With ``by_quarter``, a table is partitioned by quarter and sorted by ticker within each partition. Spark can then
prune earlier quarters when rows are filtered with :func:`min_date_filter`.

Compaction is tiered: every few loads are compacted into one folder, every few of those again, and so on. Both the
folder count and the write amplification therefore grow only logarithmically with the number of loads.

A *load* is identified by a 32-bit integer, such as a streaming batch ID. A table applies each load once and supports
one writer at a time. Files are never deleted; see :meth:`StoredTable.obsolete_folders`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, quarter, row_number, struct, year
from pyspark.sql.types import BooleanType, StructType

from marketmood.schemas import TICKER_DATE_KEY, INT, LONG, STRING, build_schema
from marketmood.sources.files import Journal, list_names
from marketmood.workspace import small_table

FOLDERS_PER_COMPACTION = 8

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _quarter_key(date_col: Column) -> Column:
    return year(date_col) * 10 + quarter(date_col)


def min_date_filter(rows: DataFrame, min_date: date) -> Column:
    """Return a ``date >= min_date`` predicate that also prunes partitions if the table is partitioned by quarter."""
    lower_bound = lit(min_date.isoformat()).cast("date")
    predicate = col("date") >= lower_bound
    return (
        predicate & (col("quarter") >= _quarter_key(lower_bound))
        if "quarter" in rows.columns
        else predicate
    )


class _Snapshot(NamedTuple):
    """Table state at one commit. ``loads`` holds ``[first, last]`` ID ranges to stay small for long-running streams."""

    version: int
    folders: list[str]
    loads: list[list[int]]

    def has(self, load: int | None) -> bool:
        return load is not None and any(
            first <= load <= last for first, last in self.loads
        )

    def loads_with(self, load: int | None) -> list[list[int]]:
        if load is None:
            return self.loads
        if self.loads and self.loads[-1][1] == load - 1:
            return [*self.loads[:-1], [self.loads[-1][0], load]]
        return [*self.loads, [load, load]]

    def folders_to_keep(self) -> int:
        """Return how many of the oldest folders the next commit excludes from compaction.

        One tier is compacted for each factor of ``FOLDERS_PER_COMPACTION`` in the next version number.
        """
        num_retained = len(self.folders)
        num_commits = self.version + 1
        while num_commits % FOLDERS_PER_COMPACTION == 0:
            num_retained = num_retained - (FOLDERS_PER_COMPACTION - 1)
            num_commits = num_commits // FOLDERS_PER_COMPACTION
        return num_retained


class StoredTable:
    """A merge-on-read Parquet table stored under ``path``.

    ``reconcile`` merges the rows of several loads into one row per key. It must give the same result whether it is
    applied to all loads at once or to its own earlier output. Without it, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        reconcile: Transform = _identity,
        by_quarter: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._reconcile = reconcile
        self._by_quarter = by_quarter
        self._commits = Journal(spark, f"{path}/commits")

    def read(self, key_filter: Transform = _identity) -> DataFrame:
        """Read the latest snapshot. ``key_filter`` may filter rows by key, so that only matching rows are merged."""
        folders = self._snapshot().folders
        rows = self._read(folders, key_filter)
        return self._reconcile(rows).to(self._schema) if len(folders) > 1 else rows

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return not self._snapshot().folders

    def has_applied(self, load: int) -> bool:
        """Return whether the load has been committed."""
        return self._snapshot().has(load)

    def append(self, rows: DataFrame, load: int | None) -> None:
        """Append the rows of one load, which must already have one row per key."""
        snapshot = self._snapshot()
        if snapshot.has(load):
            return
        rows = rows.to(self._schema)
        num_retained = snapshot.folders_to_keep()
        if snapshot.folders[num_retained:]:
            rows = self._reconcile(
                self._read(snapshot.folders[num_retained:]).unionByName(rows)
            ).to(self._schema)
        folder = f"part={uuid.uuid4().hex}"
        writer = rows.write
        if self._by_quarter:
            rebalanced = rows.withColumn("quarter", _quarter_key(col("date"))).hint(
                "rebalance", "quarter"
            )
            writer = rebalanced.sortWithinPartitions(
                "quarter", *TICKER_DATE_KEY
            ).write.partitionBy("quarter")
        writer.parquet(f"{self.path}/data/{folder}")
        self._commit(snapshot, [*snapshot.folders[:num_retained], folder], load)

    def obsolete_folders(self) -> list[str]:
        """List the data folders not referenced by the latest commit, for a retention job to remove between loads."""
        active_folders = self._snapshot().folders
        names = list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in names if name not in active_folders
        ]

    def _read(
        self, folders: Sequence[str], key_filter: Transform = _identity
    ) -> DataFrame:
        if not folders:
            return small_table(self.spark, [], self._schema)
        reader = self.spark.read.schema(self._schema)
        if self._by_quarter:
            reader.schema(build_schema(self._schema, part=STRING, quarter=INT)).option(
                "basePath", f"{self.path}/data"
            )
        return key_filter(
            reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))
        ).select(self._schema.names)

    def _snapshot(self) -> _Snapshot:
        version, metadata = self._commits.latest()
        return _Snapshot(
            version, metadata.get("folders", []), metadata.get("loads", [])
        )

    def _commit(
        self, snapshot: _Snapshot, folders: list[str], load: int | None
    ) -> None:
        self._commits.publish(
            snapshot.version + 1,
            {"folders": folders, "loads": snapshot.loads_with(load)},
        )


class UpsertTable(StoredTable):
    """A keyed table with last-write-wins upserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        by_quarter: bool = False,
    ) -> None:
        versioned_schema = build_schema(schema, _version=LONG, _present=BooleanType())
        super().__init__(spark, path, versioned_schema, self._keep_latest, by_quarter)
        self._keys = list(keys)
        self._columns = schema.names

    def read(self, key_filter: Transform = _identity) -> DataFrame:
        """Read the latest row for each key, excluding deleted keys."""
        return super().read(key_filter).filter("_present").select(self._columns)

    def upsert(
        self,
        rows: DataFrame,
        load: int | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Insert or replace rows by key. Keys in ``withdrawn`` are deleted unless they also appear in ``rows``."""
        changes = rows.select(*self._columns, lit(True).alias("_present"))
        if withdrawn is not None:
            changes = changes.join(
                withdrawn.select(self._keys).distinct(), self._keys, "full"
            )
        self._append_changes(changes, load)

    def revise(self, existing: DataFrame, recomputed: DataFrame, load: int) -> None:
        """Replace a subset of the stored rows with their recomputed versions, writing only the differences."""
        old = existing.select(*self._keys, struct(*self._columns).alias("_old"))
        new = recomputed.select(*self._columns, lit(True).alias("_present"))
        is_changed = col("_present").isNull() | ~struct(*self._columns).eqNullSafe(
            col("_old")
        )
        self._append_changes(new.join(old, self._keys, "full").filter(is_changed), load)

    def _append_changes(self, changes: DataFrame, load: int | None) -> None:
        self.append(
            changes.withColumn("_version", lit(self._snapshot().version + 1)), load
        )

    def _keep_latest(self, rows: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self._keys).orderBy(desc("_version"))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1")
