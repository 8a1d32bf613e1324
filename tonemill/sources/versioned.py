"""Versioned Parquet tables that a stream overwrites or upserts into after each micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from tonemill.plans.joins import lookup_join
from tonemill.plans.sizing import estimate_bytes
from tonemill.sources.folders import Folder


class _Commit(NamedTuple):
    """A data folder covering versions ``since`` through ``version``, at compaction level ``tier``."""

    version: int
    edition: int
    since: int
    tier: int
    token: str

    @classmethod
    def parse(cls, name: str) -> _Commit:
        *numeric_fields, token = name.split("-")
        return cls(*map(int, numeric_fields), token)

    @property
    def name(self) -> str:
        return "-".join(map(str, self))


def _resolve_active_commits(
    commits: Sequence[_Commit], before: int | None
) -> list[_Commit]:
    """Return the commits in the snapshot preceding version ``before``, newest first. ``commits`` must be sorted."""
    active_commits = []
    for commit in reversed(commits):
        if before is None or commit.version < before:
            active_commits.append(commit)
            before = commit.since
    return active_commits


class VersionedTable:
    """A versioned merge-on-read table that resolves each key to its latest row.

    Each write goes to a new folder under ``data`` and becomes visible through a marker under
    ``commits``, so readers never see a partial write. Rewriting the latest version replaces it,
    which makes batch replays idempotent.

    An upsert writes only the changed rows. Once a tier has ``fan_in`` folders, they are compacted into
    one folder in the next tier, which limits both read and write amplification. The last ``fan_in``
    versions stay readable; data needed only by older versions is deleted if this application wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        fan_in: int = 16,
    ):
        self._root = Folder(spark, path)
        self._schema = f"{schema}, version bigint"
        self._keys = list(keys)
        self._fan_in = fan_in

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted({commit.version for commit in self._commits()})

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding ``before``, with the ``version`` that last updated each row."""
        commits = _resolve_active_commits(self._commits(), before)
        df = self._scan(commits)
        return self._combined(df) if len(commits) > 1 else df

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Look up the current rows for distinct ``keys``.

        The smaller side is used as the lookup table in the join, and the larger side is scanned once.
        """
        df = self._scan(_resolve_active_commits(self._commits(), None))
        if estimate_bytes(df) < estimate_bytes(keys):
            return lookup_join(keys.select(*self._keys), self.read(), self._keys)
        return self._combined(lookup_join(df, keys, self._keys, "semi"))

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``. An empty ``df`` does not create a new version."""
        self._commit(self._stamped(df, version), version, since=0, tier=0)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` on top of the earlier versions. It must have at most one row per key."""
        prior_commits = _resolve_active_commits(self._commits(), before=version)
        to_compact, tier = [], 0
        while len(
            tier_commits := [commit for commit in prior_commits if commit.tier == tier]
        ) >= max(1, self._fan_in - 1):
            to_compact, tier = to_compact + tier_commits, tier + 1
        output_df = self._stamped(df, version)
        if to_compact:
            output_df = self._combined(output_df.unionByName(self._scan(to_compact)))
        self._commit(
            output_df,
            version,
            min((commit.since for commit in to_compact), default=version),
            tier,
        )

    def _combine(self, column: str) -> Column:
        return max_by(column, "version")

    def _combined(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            self._combine(name).alias(name)
            for name in df.columns
            if name not in (*self._keys, "version")
        ]
        return (
            df.groupBy(*self._keys)
            .agg(*agg_exprs, F.max("version").alias("version"))
            .select(*df.columns)
        )

    @staticmethod
    def _stamped(df: DataFrame, version: int) -> DataFrame:
        return df.withColumn("version", expr(f"{version}L"))

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        paths = [(self._root / "data" / commit.name).path for commit in commits]
        return self._root.spark.read.schema(self._schema).parquet(*paths)

    def _commits(self) -> list[_Commit]:
        return sorted(map(_Commit.parse, (self._root / "commits").names()))

    def _commit(self, df: DataFrame, version: int, since: int, tier: int) -> None:
        commits = self._commits()
        attempt = sum(commit.version == version for commit in commits)
        commit = _Commit(version, attempt, since, tier, uuid.uuid4().hex)
        marker = self._root / "commits" / commit.name
        data_dir = self._root / "data" / commit.name
        data_dir.make()
        df.write.parquet(data_dir.path, mode="append")
        if attempt == 0 and self._scan([commit]).isEmpty():
            data_dir.discard()
            return
        marker.make()
        self._prune(commits, oldest_kept=version - self._fan_in)

    def _prune(self, commits: Sequence[_Commit], oldest_kept: int) -> None:
        retained_commits = _resolve_active_commits(commits, before=oldest_kept + 1)
        for commit in commits:
            marker = self._root / "commits" / commit.name
            data_dir = self._root / "data" / commit.name
            if (
                commit.version < oldest_kept
                and commit not in retained_commits
                and marker.is_own
            ):
                marker.discard()
                data_dir.discard()


class CountTable(VersionedTable):
    """A versioned table of counts in which upserts add to the stored counts for each key."""

    def _combine(self, column: str) -> Column:
        return F.sum(column)


class MinimumTable(VersionedTable):
    """A versioned table that keeps the minimum value written for each key."""

    def _combine(self, column: str) -> Column:
        return F.min(column)
