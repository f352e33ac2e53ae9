"""Versioned Parquet tables with merge-on-read upserts and crash-safe commits."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank, regexp_extract

from tallymill.operators.joins import join_nullable_keys
from tallymill.storage.folders import (
    ManagedFolders,
    list_completed_folders,
    list_existing_folders,
    get_folder_size_bytes,
)


class _Commit(NamedTuple):
    """A Parquet folder holding the net changes of versions ``first`` through ``last``."""

    first: int
    last: int

    @property
    def folder(self) -> str:
        return f"versions-{self.first:012d}-{self.last:012d}"

    @classmethod
    def from_folder(cls, folder_name: str) -> "_Commit":
        return cls(*map(int, folder_name.split("-")[1:]))


class VersionedTable:
    """A table stored as numbered Parquet folders, each holding the changes of one or more versions.

    A version is committed once Spark writes the ``_SUCCESS`` marker to its folder. Readers never
    see partial writes, and rewriting a version is idempotent, so a stream can safely replay a
    batch. Write cost is proportional to the size of the changes. Above ``max_folders``, the newest
    folders are compacted; a large older folder is skipped until later changes add up to its size.

    With ``keys``, writes are upserts: the rows written for a key replace all its existing rows.
    Otherwise, writes are appends. The table assumes a single writer, which deletes only the
    superseded folders it wrote itself. Use :meth:`superseded_folders` to find those from earlier runs.

    ``period`` is an optional partition column, such as a month. It must be a non-null integer
    column that is part of the keys. Lookups read only the partitions they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        max_folders: int = 16,
        period: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._max_folders = max_folders
        self._period = period
        self._written = ManagedFolders(spark)

    def has_versions(self, before: int | None = None) -> bool:
        return bool(self._live_commits(before))

    def next_version(self) -> int:
        commits = self._live_commits()
        return commits[-1].last + 1 if commits else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot just prior to version ``before``."""
        return self._rows_of(self._live_commits(before))

    def read_matching(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Return rows whose keys are in ``lookup_df``, matching on all its columns if the table has no keys.

        If ``lookup_df`` is materialized and small, Spark broadcasts it and scans this table
        without a shuffle.
        """
        commits = self._live_commits(before)
        partitions = self._period and {
            f"period={row[0]}"
            for row in lookup_df.select(self._period).distinct().collect()
        }
        df = self._scan(commits, partitions)
        if len(commits) <= 1 or not self._keys:
            return join_nullable_keys(df, lookup_df, lookup_df.columns, "left_semi")
        return self._newest(
            join_nullable_keys(
                _with_version_folder(df), lookup_df, self._keys, "left_semi"
            )
        )

    def superseded_folders(self) -> list[str]:
        """List folders not needed to read the current snapshot or replay the latest version."""
        required_commits = {
            *self._live_commits(),
            *self._live_commits(before=self.next_version() - 1),
        }
        return [
            self._path_of(commit)
            for commit in self._commits()
            if commit not in required_commits
        ]

    def write(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Commit ``changes_df`` as ``version`` and return the written rows."""
        base_commits = self._base_of(version)
        if len(base_commits) > self._max_folders:
            commits_to_compact = self._worth_merging(base_commits)
            compacted_commit = _Commit(
                commits_to_compact[0].first, commits_to_compact[-1].last
            )
            self._commit(
                self._rows_of(commits_to_compact), compacted_commit, keep=base_commits
            )
            base_commits.append(compacted_commit)
        return self._commit(changes_df, _Commit(version, version), keep=base_commits)

    def replace(self, df: DataFrame, version: int) -> DataFrame:
        """Overwrite the table with ``df`` as ``version`` and return the written rows."""
        return self._commit(df, _Commit(0, version), keep=self._base_of(version))

    def _base_of(self, version: int) -> list[_Commit]:
        """Return the base commits for ``version``. Only the latest version may be rewritten."""
        if self.next_version() > version + 1:
            raise ValueError(
                f"{self._path} has versions after {version}. Has a stream lost its checkpoint?"
            )
        return self._live_commits(before=version)

    def _worth_merging(self, commits: list[_Commit]) -> list[_Commit]:
        """Select the commits to compact, always including the last two.

        Selection starts at the oldest commit that is no larger than all later commits combined.
        """
        sizes = [
            get_folder_size_bytes(self._spark, self._path_of(commit))
            for commit in commits
        ]
        start_indices = (
            index
            for index, size in enumerate(sizes[:-2])
            if size <= sum(sizes[index + 1 :])
        )
        return commits[next(start_indices, -2) :]

    def _commit(self, df: DataFrame, commit: _Commit, keep: list[_Commit]) -> DataFrame:
        # Retain this version's base commits for in-flight readers and batch replay.
        self._written.remove_all_but(set(map(self._path_of, keep)))
        if self._period:
            df = df.withColumn("period", col(self._period)).hint("rebalance", "period")
        self._written.write(df, self._path_of(commit), self._period and "period")
        return self._scan([commit])

    def _commits(self) -> list[_Commit]:
        return list(
            map(
                _Commit.from_folder,
                list_completed_folders(self._spark, f"{self._path}/versions-*"),
            )
        )

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """Return commits not superseded by one with a wider version range, oldest first."""
        live_commits: list[_Commit] = []
        upper_bound = math.inf if before is None else before
        for commit in sorted(
            self._commits(), key=lambda commit: (-commit.last, commit.first)
        ):
            if commit.last < upper_bound:
                live_commits.insert(0, commit)
                upper_bound = commit.first
        return live_commits

    def _rows_of(self, commits: list[_Commit]) -> DataFrame:
        if len(commits) <= 1 or not self._keys:
            return self._scan(commits)
        base_df = self._scan(commits[:1])
        changes_df = self._scan(commits[1:])
        unchanged_df = join_nullable_keys(
            base_df, changes_df.select(self._keys), self._keys, "left_anti"
        )
        if len(commits) > 2:
            changes_df = self._newest(_with_version_folder(changes_df))
        return unchanged_df.unionByName(changes_df)

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return each key's rows from the latest ``_folder`` containing that key."""
        version_rank = rank().over(
            Window.partitionBy(self._keys).orderBy(desc("_folder"))
        )
        return (
            df.withColumn("_recency", version_rank)
            .filter("_recency = 1")
            .drop("_folder", "_recency")
        )

    def _scan(
        self, commits: list[_Commit], partitions: set[str] | None = None
    ) -> DataFrame:
        paths = list(map(self._path_of, commits))
        if partitions is not None:
            paths = [
                subdir
                for path in paths
                for subdir in list_existing_folders(self._spark, path, partitions)
            ]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _path_of(self, commit: _Commit) -> str:
        return f"{self._path}/{commit.folder}"


def _with_version_folder(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_folder", regexp_extract("_metadata.file_path", r".*/versions-(\d+-\d+)/", 1)
    )
