"""Parquet tables with atomic commits.

Each write goes to a new folder, called a part. A small commit file, written last, lists the parts
in the current snapshot. An interrupted job therefore leaves the last committed snapshot readable,
and a commit can also record the job's progress. Concurrent writers are not supported. This module
never deletes data: `unused_parts` lists the parts that a retention job can remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playshelf.functions.key_filter import split_by_key_filter
from playshelf.storage.folders import Folder
from playshelf.storage.scratch import scratch_scope, stage

_FAN_IN = 16


@dataclass(frozen=True)
class Commit:
    """A committed snapshot: its version, its parts from oldest to newest, and writer metadata (`notes`)."""

    version: int
    parts: list[str]
    notes: dict


class CommittedFolder:
    """A folder of parts in which only those listed in the latest commit are visible to readers."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._commits = folder / "_commits"
        self._version_seen = 0

    def latest(self) -> Commit | None:
        """Return the latest commit, if any. Versions are contiguous, so exponential search avoids listing files."""
        version, step = self._version_seen, 1
        while step:
            if (self._commits / _commit_file_name(version + step)).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._version_seen = version
        return (
            Commit(**self._commits.read_json(_commit_file_name(version)))
            if version
            else None
        )

    def current(self) -> Commit:
        """Return the latest commit, or raise FileNotFoundError if there is none."""
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(f"nothing has been committed to {self.folder.path}")
        return commit

    def exists(self) -> bool:
        return self.latest() is not None

    def note(self, name: str, default=None):
        """Return a metadata value from the latest commit, or `default` if it is not set."""
        commit = self.latest()
        return commit.notes.get(name, default) if commit else default

    def unused_parts(self) -> list[str]:
        """Return the paths of superseded or uncommitted parts. Call only when no writer is running."""
        commit = self.latest()
        active = commit.parts if commit else []
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name[0] != "_" and name not in active
        ]

    def _new_part(self) -> str:
        return f"part-{uuid.uuid4().hex[:16]}"

    def _commit(self, parts: list[str], metadata: dict) -> Commit:
        previous = self.latest()
        commit = Commit(previous.version + 1 if previous else 1, parts, metadata)
        self._commits.write_json(_commit_file_name(commit.version), asdict(commit))
        return commit


class _ParquetFolder(CommittedFolder):
    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()):
        super().__init__(folder)
        self._partition_by = list(partition_by)

    def _add(
        self, rows: DataFrame, retained_parts: list[str], metadata: dict
    ) -> Commit:
        """Commit `rows` as a new part after `retained_parts`, storing the schema so that readers need not infer it."""
        part = self._new_part()
        output_df = (
            rows.hint("rebalance", *self._partition_by) if self._partition_by else rows
        )
        output_df.write.parquet(
            (self.folder / part).path, partitionBy=self._partition_by or None
        )
        return self._commit(
            [*retained_parts, part], {**metadata, "schema": rows.schema.jsonValue()}
        )

    def _parts(self, commit: Commit) -> list[DataFrame]:
        schema = StructType.fromJson(commit.notes["schema"])
        reader = self.folder.spark.read.schema(schema)
        return [
            reader.parquet((self.folder / part).path).select(*schema.names)
            for part in commit.parts
        ]


class Table(_ParquetFolder):
    """A Parquet table that supports overwrite and append. Keyword arguments are stored as commit metadata."""

    def replace(self, rows: DataFrame, **metadata) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot."""
        return self._read(self._add(rows, [], metadata))

    def append(self, rows: DataFrame, **metadata) -> None:
        """Append rows, compacting every `_FAN_IN` parts of the same level into one to limit the part count."""
        previous = self.latest()
        n_writes = previous.notes.get("n_writes", 1) + 1 if previous else 1
        commit = self._add(
            rows, previous.parts if previous else [], {**metadata, "n_writes": n_writes}
        )
        while n_writes % _FAN_IN == 0:
            to_compact = Commit(commit.version, commit.parts[-_FAN_IN:], commit.notes)
            commit = self._add(
                self._read(to_compact), commit.parts[:-_FAN_IN], commit.notes
            )
            n_writes //= _FAN_IN

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        return self._read(self.current())

    def _read(self, commit: Commit) -> DataFrame:
        if self._partition_by:
            return reduce(DataFrame.union, self._parts(commit))
        reader = self.folder.spark.read.schema(
            StructType.fromJson(commit.notes["schema"])
        )
        return reader.parquet(*((self.folder / part).path for part in commit.parts))


class KeyedTable(_ParquetFolder):
    """A merge-on-read Parquet table that supports upserts and deletes by key.

    A merge writes only the changed keys, as an overlay on the base part. Once `max_overlays` overlays
    accumulate, they are compacted into one, or into the base if their total size has reached its size.
    Write cost therefore scales with the size of the change rather than the size of the table.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_overlays: int = 8,
    ):
        super().__init__(folder, partition_by)
        self.keys = list(keys)
        self._max_overlays = max_overlays

    def replace(self, rows: DataFrame, **metadata) -> None:
        self._add(rows.withColumn("_deleted", F.lit(False)), [], metadata)

    def merge(
        self, rows: DataFrame, clear: DataFrame | None = None, **metadata
    ) -> None:
        """Upsert `rows`, replacing all existing rows for their keys, and delete existing rows for keys in `clear`."""
        previous = self.latest()
        if previous is None:
            self.replace(rows, **metadata)
            return
        changes_df = rows.withColumn("_deleted", F.lit(False))
        if clear is not None:
            tombstones_df = clear.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        commit = self._add(changes_df, previous.parts, metadata)
        if len(commit.parts) > self._max_overlays:
            self._fold(commit)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        return self._live_rows(self.current()).drop("_deleted")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys`."""
        return self._live_rows(self.current(), keys.select(*self.keys)).drop("_deleted")

    def _fold(self, commit: Commit) -> None:
        base_size, *overlay_sizes = (
            (self.folder / part).size() for part in commit.parts
        )
        if sum(overlay_sizes) < base_size:
            self._add(
                self._newest(self._parts(commit)[1:]), commit.parts[:1], commit.notes
            )
        else:
            self._add(self._live_rows(commit), [], commit.notes)

    def _live_rows(self, commit: Commit, keys_df: DataFrame | None = None) -> DataFrame:
        parts = self._parts(commit)
        base, *overlays = (
            part if keys_df is None else part.join(keys_df, self.keys, "left_semi")
            for part in parts
        )
        if overlays:
            changed = reduce(
                DataFrame.union, (part.select(*self.keys) for part in parts[1:])
            )
            base = base.join(changed, self.keys, "left_anti").unionByName(
                self._newest(overlays).where("NOT _deleted")
            )
        return base.select(*parts[0].columns)

    def _newest(self, overlays: list[DataFrame]) -> DataFrame:
        """Return each key's rows or tombstone from the latest overlay that contains the key."""
        if len(overlays) == 1:
            return overlays[0]
        union_df = reduce(
            DataFrame.union,
            (part.withColumn("_part_no", F.lit(i)) for i, part in enumerate(overlays)),
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_part_no"))
        )
        return (
            union_df.withColumn("_age", recency_rank)
            .where("_age = 1")
            .drop("_age", "_part_no")
        )


class RankedTable(KeyedTable):
    """A table that keeps the row with the highest `precedence` for each key, regardless of merge order.

    Rows are deduplicated on read or compaction, so a merge is idempotent and needs no table scan. With
    `n_buckets`, files are hash-partitioned by the first key column, and lookups prune unneeded buckets.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        precedence: Sequence[str],
        n_buckets: int | None = None,
    ):
        super().__init__(folder, keys, partition_by=["_bucket"] if n_buckets else [])
        self._precedence = list(precedence)
        self._n_buckets = n_buckets and self.note("n_buckets", n_buckets)

    def replace(self, rows: DataFrame, **metadata) -> None:
        """Overwrite the table with `rows`, deduplicated by key. The input is scanned several times.

        Counting keys is much cheaper than sorting full rows, so only rows with duplicate keys are ranked.
        """
        with scratch_scope(self.folder.spark):
            counts_df = rows.groupBy(*self.keys).agg(F.count("*").alias("_n_rows"))
            candidates_df, unique_df = split_by_key_filter(
                rows, stage(counts_df.where("_n_rows > 1")), *self.keys
            )
            deduplicated_df = unique_df.union(self._newest([candidates_df]))
            super().replace(
                self._with_bucket(deduplicated_df),
                **metadata,
                n_buckets=self._n_buckets,
            )

    def merge(self, rows: DataFrame, **metadata) -> None:
        if self.exists():
            super().merge(
                self._with_bucket(self._newest([rows])),
                **metadata,
                n_buckets=self._n_buckets,
            )
        else:
            self.replace(rows, **metadata)

    def read(self) -> DataFrame:
        return super().read().drop("_bucket")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys`, pre-filtering before any shuffle. `keys` should be staged."""
        keys = keys.select(*self.keys)
        parts = self._parts(self.current())
        stored_df = reduce(DataFrame.union, parts)
        if self._n_buckets:
            [buckets] = self._with_bucket(keys).agg(F.collect_set("_bucket")).first()
            stored_df = stored_df.where(F.col("_bucket").isin(buckets))
        candidates_df, _ = split_by_key_filter(stored_df, keys, *self.keys)
        matched_df = candidates_df.join(keys, self.keys, "left_semi").select(
            *stored_df.columns
        )
        return self._newest([matched_df]).drop("_bucket", "_deleted")

    def _live_rows(self, commit: Commit) -> DataFrame:
        base, *overlays = self._parts(commit)
        if not overlays:
            return base
        candidates_df, unchanged_df = split_by_key_filter(
            base, reduce(DataFrame.union, overlays), *self.keys
        )
        return unchanged_df.union(self._newest([candidates_df, *overlays]))

    def _newest(self, overlays: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.union, overlays)
        values = F.struct(*rows.drop(*self.keys).columns)
        deduplicated_df = rows.groupBy(*self.keys).agg(
            F.max_by(values, F.struct(*self._precedence)).alias("_winner")
        )
        return deduplicated_df.select(*self.keys, "_winner.*").select(*rows.columns)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_bucket", hash_bucket(self.keys[0], self._n_buckets))
            if self._n_buckets
            else rows
        )


def hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
