"""A Parquet table with one row per key that supports upserts and deletes."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct, when
from pyspark.sql.types import StructType

from wordtide.operators.lookup import build_key_prefilter
from wordtide.operators.words import union_all
from wordtide.sinks.base import Sink
from wordtide.storage import Location, ManagedFolder, write_once
from wordtide.streaming.runtime import cached

DELETED_COL = "deleted"
STORED = "stored"


class Commit(NamedTuple):
    """A committed write: either a full snapshot or a delta of the changed keys."""

    version: int
    is_snapshot: bool

    @property
    def name(self) -> str:
        return f"{self.version:012d}-{'snapshot' if self.is_snapshot else 'changes'}"


# Commit directories that this process has written and not yet deleted, keyed by table path.
_managed_folders: defaultdict[str, dict[Commit, ManagedFolder]] = defaultdict(dict)


@dataclass(frozen=True)
class KeyedTable(Sink):
    """A merge-on-read table stored as versioned Parquet directories: a snapshot followed by deltas.

    Write cost is proportional to the changes, and deltas are compacted into a new snapshot every
    ``snapshot_every`` writes. Commits are immutable, so readers always see complete versions and
    writes are idempotent per version. ``columns`` is the schema as a DDL string.

    The latest version and the previous ``history`` versions stay readable; retries need at least one.
    A writer deletes the expired directories it created, which bounds storage for long-running jobs.
    """

    path: str
    columns: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    snapshot_every: int = 16
    history: int = 1

    def __post_init__(self) -> None:
        if self.history < 1:
            raise ValueError(
                "history must be at least 1, or a failed write could not be repeated"
            )

    def write(self, df: DataFrame, batch_id: int = 0) -> None:
        """Upsert one row per key. Rows where ``deleted`` is true delete the key instead."""
        spark = df.sparkSession
        live_commits = self._live_commits(spark, before=batch_id)
        if DELETED_COL not in df.columns:
            df = df.withColumn(DELETED_COL, lit(False))
        changes_df = df.to(self._stored_schema())
        if not live_commits:
            self.replace(self._without_deleted(changes_df), batch_id)
        elif len(live_commits) >= self.snapshot_every:
            self.replace(
                self._apply(changes_df, self.read(spark, before=batch_id)), batch_id
            )
        else:
            self._commit(changes_df, Commit(batch_id, is_snapshot=False))

    def merge(
        self, df: DataFrame, version: int, when_matched: Mapping[str, Column]
    ) -> None:
        """Insert rows with new keys unchanged and update existing keys using ``when_matched``.

        The expressions can reference the source row's columns and ``stored.<column>``.
        """
        is_new = col(STORED).isNull()
        updates = {
            name: when(is_new, col(name)).otherwise(expr)
            for name, expr in when_matched.items()
        }
        with cached(df):
            target_df = self.read(df.sparkSession, before=version, for_keys_of=df)
            joined_df = df.join(
                target_df.select(struct("*").alias(STORED)),
                self._same_key(STORED),
                "left",
            )
            self.write(joined_df.withColumns(updates).drop(STORED), version)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, by default as the next version."""
        version = self.next_version(df.sparkSession) if version is None else version
        self._commit(
            df.to(StructType.fromDDL(self.columns)), Commit(version, is_snapshot=True)
        )

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        for_keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current table, or its state just before the given version.

        ``for_keys_of`` applies a best-effort prefilter on its keys to avoid shuffling unrelated rows.
        """
        schema = self._stored_schema()
        dfs = [
            spark.read.schema(schema)
            .parquet(f"{self.path}/{commit.name}")
            .select(*schema.names)
            for commit in self._live_commits(spark, before)
        ]
        if not dfs:
            return spark.createDataFrame([], self.columns).limit(0)
        snapshot_df, *change_dfs = (
            dfs
            if for_keys_of is None
            else map(build_key_prefilter(for_keys_of, self.keys), dfs)
        )
        snapshot_df = snapshot_df.drop(DELETED_COL)
        return (
            self._apply(self._latest(change_dfs), snapshot_df)
            if change_dfs
            else snapshot_df
        )

    def versions(self, spark: SparkSession) -> list[int]:
        """Return the stored versions in ascending order."""
        return [commit.version for commit in self._commits(spark)]

    def next_version(self, spark: SparkSession) -> int:
        return max(self.versions(spark), default=-1) + 1

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List obsolete directories left by earlier processes, which a retention job can delete."""
        return [
            f"{self.path}/{commit.name}"
            for commit in self._superseded(self._commits(spark))
        ]

    def _superseded(self, commits: Sequence[Commit]) -> Sequence[Commit]:
        """Return the commits that precede the base snapshot of the oldest readable version."""
        snapshot_indices = (
            i for i, commit in enumerate(commits[: -self.history]) if commit.is_snapshot
        )
        return commits[: max(snapshot_indices, default=0)]

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.columns}, {DELETED_COL} boolean")

    def _commit(self, df: DataFrame, commit: Commit) -> None:
        commits = {
            existing.version: existing for existing in self._commits(df.sparkSession)
        }
        commit = commits.setdefault(commit.version, commit)
        managed_folders = _managed_folders[self.path]
        if new_folder := write_once(
            df, self.path, commit.name, partition_by=self.partition_by
        ):
            managed_folders[commit] = new_folder
        for superseded in self._superseded(sorted(commits.values())):
            if superseded in managed_folders:
                managed_folders.pop(superseded).discard()

    def _commits(self, spark: SparkSession) -> list[Commit]:
        names = Location(spark, self.path).names()
        matches = (re.fullmatch(r"(\d+)-(snapshot|changes)", name) for name in names)
        return sorted(
            Commit(int(match[1]), match[2] == "snapshot") for match in matches if match
        )

    def _live_commits(self, spark: SparkSession, before: int | None) -> list[Commit]:
        """Return the latest snapshot and the deltas that follow it."""
        live_commits = []
        for commit in self._commits(spark):
            if before is None or commit.version < before:
                live_commits = (
                    [commit] if commit.is_snapshot else [*live_commits, commit]
                )
        return live_commits

    def _latest(self, change_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(change_dfs) == 1:
            return change_dfs[0]
        combined_df = union_all(
            [df.withColumn("_age", lit(-i)) for i, df in enumerate(change_dfs)]
        )
        latest_row = min_by(struct(*change_dfs[0].columns), "_age").alias("_row")
        return combined_df.groupBy(*self.keys).agg(latest_row).select("_row.*")

    def _apply(self, changes_df: DataFrame, target_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(struct(*self.keys).alias("_changed"))
        unchanged_df = target_df.join(
            changed_keys_df, self._same_key("_changed"), "left_anti"
        )
        return unchanged_df.unionByName(self._without_deleted(changes_df))

    def _same_key(self, struct_col: str) -> list[Column]:
        return [col(key).eqNullSafe(col(struct_col)[key]) for key in self.keys]

    @staticmethod
    def _without_deleted(changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~col(DELETED_COL).eqNullSafe(True)).drop(DELETED_COL)
