"""Result tables with atomic, idempotent writes.

Plain Parquet has no transactions, so every write goes to a new directory and becomes visible only
once an empty commit marker is created:

    <path>/version=7/write=<token>/part-...     data files
    <path>/_commits/7-7-<token>                 commit marker, named for the versions it covers

A partial write has no marker and is ignored. Files are never overwritten or deleted, so concurrent
readers are unaffected. Only one writer per table is supported at a time.
"""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecast.sources.files import create_marker, list_file_names

# Tiered compaction fan-in: a keyed table merges this many commits into one at each tier.
FOLD_WRITES = 16


class Commit(NamedTuple):
    """A completed write covering table versions `first` through `last`."""

    first: int
    last: int
    token: str


class Table:
    """A versioned table that supports appends and full overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.fieldNames()
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.options = dict(options or {})

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot prior to version `before`."""
        return self._scan(self._live(before)).select(*self.columns)

    def read_matching(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but pruned to the partitions in `rows`. Requires a single partition column."""
        (partition_column,) = self.partition_by
        partition_values = [
            row[0] for row in rows.select(partition_column).distinct().collect()
        ]
        return self.read(before).filter(F.col(partition_column).isin(partition_values))

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows. Streams pass their batch id as `version`, which makes a replay a no-op."""
        next_version = self.next_version()
        if version is None:
            self._write(rows, next_version, next_version)
        elif version >= next_version:
            self._write(rows, version, version)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's contents with `rows`."""
        self._write(rows, 0, self.next_version())

    def has_version(self, version: int) -> bool:
        """Return whether `version` or a later version has been committed."""
        return version < self.next_version()

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return max((commit.last for commit in self._commits()), default=-1) + 1

    def folders(self) -> list[str]:
        """Return the current snapshot's directories, for external readers and retention jobs."""
        return [self._folder(commit) for commit in self._live()]

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/version={commit.last}/write={commit.token}"

    def _commits(self) -> list[Commit]:
        markers = (
            name.split("-")
            for name in list_file_names(self.spark, f"{self.path}/_commits")
        )
        return [Commit(int(first), int(last), token) for first, last, token in markers]

    def _live(self, before: int | None = None) -> list[Commit]:
        """Return the commits not superseded by a compaction or overwrite, newest first."""
        active_commits = []
        for commit in sorted(
            self._commits(), key=lambda commit: (-commit.last, commit.first)
        ):
            if before is None or commit.last < before:
                active_commits.append(commit)
                before = commit.first
        return active_commits

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add("version", "long")
        if not commits:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.format(self.file_format).options(**self.options)
        reader = reader.schema(schema.add("write", "string")).option(
            "basePath", self.path
        )
        return reader.load([self._folder(commit) for commit in commits]).drop("write")

    def _write(self, rows: DataFrame, first_version: int, last_version: int) -> None:
        commit = Commit(first_version, last_version, uuid.uuid4().hex)
        writer = (
            rows.select(*self.columns)
            .write.format(self.file_format)
            .options(**self.options)
        )
        writer.partitionBy(*self.partition_by).save(self._folder(commit))
        create_marker(
            self.spark,
            f"{self.path}/_commits/{first_version}-{last_version}-{commit.token}",
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, so its cost scales with the change, not the table size.
    Rows with the same key are merged at read time, and commits are compacted as they accumulate.

    The default is last-write-wins, which requires unique keys within each write. Alternatively,
    `merge` specifies one aggregate per non-key column, such as a sum of counts. Each aggregate must
    produce the same result regardless of how rows are split across writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        merge: Sequence[Column] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.merge = merge

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current row for each key, or its state prior to version `before`."""
        return self._merged(self._live(before))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys`, which has some or all of the key columns."""
        return self._merged(self._live(), keys)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert new keys and update existing ones. `version` works as in `append`."""
        if self.merge is not None:
            rows = rows.groupBy(*self.keys).agg(*self.merge)
        self.append(rows, version)
        self._fold()

    def _merged(
        self, commits: Sequence[Commit], keys: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(commits)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        if len(commits) > 1:
            value_columns = [name for name in self.columns if name not in self.keys]
            latest_aggs = [
                F.max_by(name, "version").alias(name) for name in value_columns
            ]
            df = df.groupBy(*self.keys).agg(*(self.merge or latest_aggs))
        return df.select(*self.columns)

    def _fold(self) -> None:
        active_commits = self._live()
        num_versions = active_commits[0].last + 1
        tier_size = 1
        while num_versions % (tier_size * FOLD_WRITES) == 0:
            tier_size *= FOLD_WRITES
        to_compact = [
            commit
            for commit in active_commits
            if commit.first >= num_versions - tier_size
        ]
        if len(to_compact) > 1:
            self._write(
                self._merged(to_compact), to_compact[-1].first, to_compact[0].last
            )
