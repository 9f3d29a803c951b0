"""Find duplicate per-word fingerprints across a corpus, shuffling only a few bytes for each.

One Spark row per word would shuffle many times the size of the corpus. Instead, each batch of texts packs its
fingerprints into one binary packet per hash bucket. A single task flags the duplicates in each bucket, and the flags
are regrouped with the batch's directory, the metadata that maps them back to rows. Fingerprints are deduplicated within
each batch before the shuffle, so a hot key costs only one entry per batch.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardline.llm import ragged
from wardline.llm.words import Bytes
from wardline.llm.workers import map_batches

# Target size of the data one task holds in memory. Determines the number of buckets.
BUCKET_BYTES = 16 * 2**20

_PACKET_SCHEMA = "bucket int, batch bigint, is_directory boolean, payload binary"


@dataclass(frozen=True)
class FingerprintBatch:
    """The fingerprints of one batch of rows.

    ``entries`` is a record array with a ``place`` field (the position in the batch) and any fields the matcher compares.
    Row i covers positions ``offsets[i]`` to ``offsets[i + 1]``. Entries are bucketed by the upper 32 bits of ``hashes``,
    so equal hashes share a bucket. Among entries with the same hash in a batch, only the one with the lowest ``rank``
    is shuffled, and the others inherit its flag.
    """

    entries: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def make_record_array(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a record array from the given fields. Values too wide for their field are truncated to the low bits."""
    entries = np.empty(len(fields["place"]), dtype)
    for name in dtype.names:
        entries[name] = fields[name]
    return entries


class FingerprintMatcher(Protocol):
    """Defines how to compute fingerprints and which of them to flag."""

    entry: np.dtype

    def mark(self, batch: pa.RecordBatch) -> FingerprintBatch:
        """Compute the fingerprints of a batch, with entries of dtype ``entry``."""

    def judge(self, entries: np.ndarray) -> np.ndarray:
        """Compare entries and return a mask of flagged ones. Must be monotonic: adding entries never clears a flag."""


def find_duplicate_positions(
    df: DataFrame,
    key_cols: Sequence[str],
    comparison: FingerprintMatcher,
    estimated_fingerprints: int,
) -> DataFrame:
    """Return ``key_cols`` and the flagged row-relative ``positions`` for every row that has any.

    ``key_cols`` must be bigint columns that identify a row. ``estimated_fingerprints`` only affects the bucket count.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        num_partitions,
        estimated_fingerprints * comparison.entry.itemsize // BUCKET_BYTES + 1,
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            batches, TaskContext.get().partitionId() * (2**32 + 1)
        ):
            keys = np.array([batch[name].to_numpy() for name in key_cols])
            yield _pack_fingerprints(
                comparison.mark(batch), keys, comparison, batch_id, num_buckets
            )

    def resolve_positions(packets: pa.Table) -> pa.Table:
        keys, positions = _unpack_positions(packets)
        return pa.table([*keys, positions], [*key_cols, "positions"])

    # Sort so that a retried task produces the same batches as the attempt whose shuffle output was already fetched.
    packets_df = map_batches(
        df.sortWithinPartitions(*key_cols), pack_batches, _PACKET_SCHEMA
    )
    flagged_df = map_batches(
        packets_df.repartitionById(num_buckets, "bucket"),
        partial(_flag_duplicates, comparison),
        _PACKET_SCHEMA,
    )
    schema = "".join(f"{name} bigint, " for name in key_cols) + "positions array<int>"
    return (
        flagged_df.groupBy("batch")
        .applyInArrow(resolve_positions, schema)
        .dropDuplicates(list(key_cols))
    )


def _pack_fingerprints(
    fingerprints: FingerprintBatch,
    keys: np.ndarray,
    comparison: FingerprintMatcher,
    batch_id: int,
    num_buckets: int,
) -> pa.RecordBatch:
    order = np.argsort(fingerprints.hashes)
    hashes = fingerprints.hashes[order]
    entries = fingerprints.entries[order]
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    dup_indices = np.flatnonzero(~(is_first[:-1] & is_first[1:]))
    is_first = is_first[:-1]
    entries[dup_indices] = duplicates = entries[
        dup_indices[np.lexsort((entries["rank"][dup_indices], hashes[dup_indices]))]
    ]
    representative_positions = duplicates["place"][is_first[dup_indices]][
        np.cumsum(is_first[dup_indices]) - 1
    ]

    directory = io.BytesIO()
    flags = comparison.judge(duplicates)
    np.savez(
        directory,
        keys=keys,
        offsets=fingerprints.offsets,
        twins=duplicates["place"],
        sent_for=representative_positions,
        flags=flags,
    )

    bucket_ids = (
        (hashes[is_first] >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.int32)
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    data = entries[is_first].tobytes() + directory.getvalue()
    payloads = Bytes(
        data,
        np.append(
            np.append(bucket_starts, len(bucket_ids)) * entries.itemsize, len(data)
        ),
    )
    target_buckets = np.append(bucket_ids[bucket_starts], batch_id % num_buckets)
    return _build_packet_batch(
        target_buckets,
        batch_id,
        np.arange(len(target_buckets)) == len(bucket_starts),
        payloads,
    )


def _flag_duplicates(
    comparison: FingerprintMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entry_batches = []
    for packets in batches:
        is_directory = packets["is_directory"].to_numpy(zero_copy_only=False)
        yield packets.filter(is_directory)
        entry_batches.append(packets.filter(~is_directory))
    if not entry_batches:
        return
    packets = pa.Table.from_batches(entry_batches)
    payloads = Bytes.of(packets["payload"])
    entries = np.frombuffer(payloads.data, comparison.entry)
    flagged_indices = np.flatnonzero(comparison.judge(entries))
    positions = entries["place"][flagged_indices].astype(np.uint32)
    packet_offsets = np.searchsorted(
        flagged_indices, payloads.offsets // entries.itemsize
    )
    result_packets = _build_packet_batch(
        0,
        packets["batch"].to_numpy(),
        False,
        Bytes(positions.tobytes(), packet_offsets * positions.itemsize),
    )
    yield result_packets.filter(np.diff(packet_offsets) > 0)


def _unpack_positions(packets: pa.Table) -> tuple[np.ndarray, pa.ListArray]:
    is_directory = packets["is_directory"].to_numpy()
    directory = dict(
        np.load(io.BytesIO(packets["payload"].filter(is_directory)[0].as_py()))
    )
    offsets = directory["offsets"]
    flags = np.zeros(offsets[-1], bool)
    flags[
        np.frombuffer(
            Bytes.of(packets["payload"].filter(~is_directory)).data, np.uint32
        )
    ] = True
    flags[directory["twins"]] = flags[directory["sent_for"]] | directory["flags"]
    batch_positions = np.flatnonzero(flags)
    counts = np.diff(np.searchsorted(batch_positions, offsets))
    positions = (batch_positions - np.repeat(offsets[:-1], counts)).astype(np.int32)
    return directory["keys"][:, counts > 0], ragged.to_list_array(
        positions, ragged.sizes_to_offsets(counts[counts > 0])
    )


def _build_packet_batch(
    bucket_id: np.ndarray | int,
    batch_id: np.ndarray | int,
    is_directory: np.ndarray | bool,
    payloads: Bytes,
) -> pa.RecordBatch:
    num_packets = len(payloads.offsets) - 1
    return pa.record_batch(
        {
            "bucket": np.full(num_packets, bucket_id, np.int32),
            "batch": np.full(num_packets, batch_id, np.int64),
            "is_directory": np.full(num_packets, is_directory, bool),
            "payload": payloads.to_arrow().cast(pa.binary()),
        }
    )
