"""A keyed, merge-on-read Parquet table that is updated incrementally and stays readable if a writer fails.

Each commit (or step) is a folder with a sequence number and a label, holding either a full snapshot or only the changed
keys. A commit becomes visible once its marker file exists, and is immutable from then on. As a result, write cost is
proportional to the rows changed, readers see the last committed state, and writes are idempotent per label.

Reads and writes do not slow down as commits accumulate. The latest commit's manifest lists the few live commits that
make up the table, small commits are compacted, and no folder that keeps growing is ever listed.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    collect_set,
    expr,
    from_json,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardline.operators.changes import IS_DELETED, apply_changes, get_latest_per_key
from wardline.operators.joins import lookup_join, null_safe_join
from wardline.sources import files
from wardline.sources.inline import inline_table

# Compaction is triggered when a table has more live commits than this.
MAX_LIVE_STEPS = 8
# Clustered rows are sorted by a hash modulo this number. It bounds the list of hashes that a lookup collects.
NUM_CLUSTER_HASHES = 2**16
# Maximum number of hashes in an IN filter, which lets Parquet skip pages. Longer lists take seconds to plan.
MAX_LISTED_HASHES = 256

_STEP, _HASH = "step", "cluster_hash"


class Commit(NamedTuple):
    """A commit, as identified by its marker file. ``attempt`` distinguishes it from a failed writer's output."""

    number: int
    is_snapshot: bool
    attempt: str
    label: str

    @classmethod
    def parse(cls, number: int, marker: str) -> Commit:
        kind, attempt, label = marker.split("_", 2)
        return cls(number, kind == "snapshot", attempt, label)

    @property
    def marker(self) -> str:
        return f"{'snapshot' if self.is_snapshot else 'changes'}_{self.attempt}_{self.label}"


class StoredTable:
    """A single-writer table stored at ``path``. Without ``keys``, changes are append-only.

    ``cluster_by`` names the lookup columns, which must be a subset of the keys if there are any. Each file then holds
    one range of their hashes, and a heavily skewed value spans several files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.cluster_by = list(cluster_by)
        self.columns = schema.fieldNames()
        self._stored_schema = (
            StructType(list(schema.toNullable()))
            .add(IS_DELETED, "boolean")
            .add(_STEP, "integer")
        )
        if cluster_by:
            self._stored_schema.add(_HASH, "integer")
            cluster_columns = (
                col(name).cast(schema[name].dataType) for name in cluster_by
            )
            self._hash = pmod(xxhash64(*cluster_columns), lit(NUM_CLUSTER_HASHES)).cast(
                "int"
            )

    def steps(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self._step(number) for number in range(self._step_count())]

    def live_steps(self) -> list[Commit]:
        """Return the commits that make up the current table state, oldest first."""
        latest_commit = self._step(self._step_count() - 1)
        return (
            [Commit(*entry) for entry in self._note(latest_commit, "live")]
            if latest_commit
            else []
        )

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return bool(self._labelled(label))

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows. The returned DataFrame is unaffected by later commits.

        ``lookup_df`` holds the ``cluster_by`` values to read, without duplicates. Files without them are skipped.
        """
        if lookup_df is None:
            return self._current(self.live_steps(), self._rows)
        keys_df = lookup_df.select(*self.cluster_by)
        if self.cluster_by == self.keys:
            return self._look_up(
                lookup_df, lambda df: df.join(keys_df, self.keys, "left_semi")
            )
        return self._look_up(
            lookup_df, lambda df: lookup_join(df, keys_df, self.cluster_by, "left_semi")
        )

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows whose full key appears in ``lookup_df``, using null-safe equality."""
        keys_df = lookup_df.select(*self.keys)
        return self._look_up(
            lookup_df, lambda df: null_safe_join(df, keys_df, self.keys, "left_semi")
        )

    def read_around(self, lookup_df: DataFrame) -> DataFrame:
        """Read a superset of the current rows whose ``cluster_by`` values appear in ``lookup_df``.

        This filters by hash only, skipping the semi join in ``read`` for callers that join on those columns anyway.
        """
        return self._look_up(lookup_df, lambda df: df)

    def history(self, label: str) -> DataFrame:
        """Read the rows committed under a label, including superseded ones."""
        return self._rows(self._labelled(label)).select(*self.columns)

    def write_snapshot(self, df: DataFrame, label: str) -> None:
        """Replace the contents of the table with ``df``."""
        self._commit(df, label, below=[], is_snapshot=True)

    def write_changes(self, df: DataFrame, label: str) -> None:
        """Upsert by key: each row replaces all rows with its key, or deletes them if ``is_deleted`` is true."""
        self._commit(df, label, below=self.live_steps())
        if len(live_commits := self.live_steps()) > MAX_LIVE_STEPS:
            self._compact(live_commits)

    def _compact(self, commits: list[Commit]) -> None:
        """Merge the newest commits, adding older ones while each is at most twice the size merged so far.

        Large commits are therefore rarely rewritten.
        """
        sizes = [
            files.get_size_bytes(self.spark, self._folder(commit)) for commit in commits
        ]
        start = MAX_LIVE_STEPS - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged_df = (
            self._latest(self._rows(commits[start:]))
            if start
            else self._current(commits, self._rows)
        )
        output_df = merged_df if self.cluster_by else merged_df.hint("rebalance")
        self._commit(
            output_df,
            f"compacted-{commits[-1].number}",
            below=commits[:start],
            is_snapshot=start == 0,
        )

    def _commit(
        self, df: DataFrame, label: str, below: list[Commit], is_snapshot: bool = False
    ) -> None:
        if not re.fullmatch(r"\w[\w.-]*", label):
            raise ValueError(f"A label becomes a file name and cannot be {label!r}.")
        if self.has(label):
            return
        commit = Commit(self._step_count(), is_snapshot, uuid.uuid4().hex, label)
        is_deleted = col(IS_DELETED) if IS_DELETED in df.columns else lit(False)
        self._write(
            df.select(
                *self.columns,
                is_deleted.alias(IS_DELETED),
                lit(commit.number).alias(_STEP),
            ),
            commit,
        )
        files.write_text(
            self.spark,
            f"{self._folder(commit)}/_live.json",
            json.dumps([*below, commit]),
        )
        files.touch(self.spark, f"{self.path}/_labels/{label}/{commit.number}")
        files.touch(
            self.spark, f"{self.path}/_committed/{commit.number}/{commit.marker}"
        )

    def _write(self, df: DataFrame, commit: Commit) -> None:
        folder = self._folder(commit)
        if not self.cluster_by:
            df.write.parquet(folder)
            return
        partitioned_df = df.withColumn(_HASH, self._hash).repartitionByRange(
            _HASH, xxhash64(*self.columns)
        )
        partitioned_df.sortWithinPartitions(_HASH).write.parquet(folder)
        by_file = (
            self.spark.read.schema(self._stored_schema)
            .parquet(folder)
            .groupBy("_metadata.file_name")
        )
        hash_ranges = by_file.agg(F.min(_HASH), F.max(_HASH)).collect()
        files.write_text(self.spark, f"{folder}/_ranges.json", json.dumps(hash_ranges))

    def _look_up(
        self, lookup_df: DataFrame, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Filter each commit's rows before applying changes, to avoid merging the rest of the table."""
        hashes = sorted(lookup_df.agg(collect_set(self._hash)).first()[0])
        return self._current(
            self.live_steps(), lambda commits: filter_rows(self._rows(commits, hashes))
        )

    def _current(
        self, commits: list[Commit], read_rows: Callable[[list[Commit]], DataFrame]
    ) -> DataFrame:
        snapshots, changes = (
            [commit for commit in commits if commit.is_snapshot == flag]
            for flag in (True, False)
        )
        if not (self.keys and changes):
            return read_rows(commits).select(*self.columns)
        return apply_changes(
            read_rows(snapshots).select(*self.columns),
            self._latest(read_rows(changes)),
            self.keys,
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, _STEP) if self.keys else df

    def _rows(
        self, commits: list[Commit], hashes: list[int] | None = None
    ) -> DataFrame:
        paths = [path for commit in commits for path in self._paths(commit, hashes)]
        if not paths:
            return inline_table(self.spark, [], self._stored_schema.toDDL())
        df = self.spark.read.schema(self._stored_schema).parquet(*paths)
        return df if hashes is None else df.where(_build_hash_filter(hashes))

    def _paths(self, commit: Commit, hashes: list[int] | None) -> list[str]:
        folder = self._folder(commit)
        if hashes is None:
            return [folder]
        ranges = self._note(commit, "ranges")
        return [
            f"{folder}/{name}"
            for name, lo, hi in ranges
            if bisect_left(hashes, lo) < bisect_right(hashes, hi)
        ]

    def _step_count(self) -> int:
        """Count commits by exponential search for the first unused number. Commit numbers have no gaps."""
        bound = 1
        while self._step(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound),
            True,
            lo=bound // 2,
            key=lambda number: self._step(number) is None,
        )

    def _step(self, number: int) -> Commit | None:
        markers = files.list_names(self.spark, f"{self.path}/_committed/{number}")
        return Commit.parse(number, markers[0]) if markers else None

    def _labelled(self, label: str) -> list[Commit]:
        """Return the commits with this label.

        A label is indexed before its commit completes, so another commit may have taken the indexed number.
        """
        commits = (
            self._step(int(number))
            for number in files.list_names(self.spark, f"{self.path}/_labels/{label}")
        )
        return [commit for commit in commits if commit and commit.label == label]

    def _note(self, commit: Commit, name: str) -> list:
        return json.loads(
            files.read_text(self.spark, f"{self._folder(commit)}/_{name}.json")
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/step-{commit.number:08d}-{commit.attempt}"


def _build_hash_filter(hashes: list[int]) -> Column:
    """Build a predicate of bounded size: an IN list for a few hashes, otherwise a bitmap of all possible hashes."""
    if len(hashes) <= MAX_LISTED_HASHES:
        return expr(f"{_HASH} IN ({', '.join(map(str, hashes))})")
    bitmap = np.packbits(
        np.isin(np.arange(NUM_CLUSTER_HASHES), hashes), bitorder="little"
    )
    words = from_json(lit(json.dumps(bitmap.view("<i8").tolist())), "array<bigint>")
    return bit_get(words[shiftright(_HASH, 6)], col(_HASH) % 64) == 1
