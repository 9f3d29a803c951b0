"""Remove long substrings that already occur in an earlier document, using fixed-size blocks as anchors.

Each text is split into blocks of half the minimum match length, so every duplicate contains a full block of its source.

1. Index the blocks and probe the index with a sliding window at every word of every text.
2. Extend both sides of each match to the minimum match length, in every alignment around the anchor. Extensions are
   matched by fingerprint rather than pairwise, so the cost is linear in the number of documents sharing a passage.
3. Merge overlapping matched extensions into maximal duplicate spans.

Step 2 only processes words near an anchor. Its fingerprints have 96 bits in addition to the bucket id.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, size

from wardline.llm import ragged
from wardline.llm.corpus import (
    ROW_KEY,
    attach,
    select_keyed_text,
    staged,
    text_or_empty,
)
from wardline.llm.recurrence import (
    FingerprintBatch,
    find_duplicate_positions,
    make_record_array,
)
from wardline.llm.words import VERBATIM, WordBatch
from wardline.llm.workers import make_arrow_udf

# Estimated size of a short word plus its separator. Only used to size the index buckets.
BYTES_PER_WORD = 5

_BLOCK = 0


def dedup_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Matching uses the original input, not the deduplicated
    text. Adds ``n_words``, ``n_removed``, the maximal ``removed_spans`` (0-based, end-exclusive word indices) and
    ``kept_text``, the remaining words joined by single spaces.

    Null or empty text has no words. Duplicates within a text, or between rows with the same id, are kept. Null ids sort
    last. Other columns are preserved. Empty input produces an empty result.
    """

    def remove_duplicate_spans(texts: pa.Array, starts: pa.ListArray) -> pa.StructArray:
        words = WordBatch(texts, VERBATIM)
        window_starts = _to_batch_indices(words, starts)
        is_removed = ragged.intervals_to_mask(
            window_starts, window_starts + min_words, len(words)
        )
        kept_indices = np.flatnonzero(~is_removed)
        kept_words = ragged.to_list_array(
            words.take(kept_indices).cast(pa.binary()),
            np.searchsorted(kept_indices, words.offsets),
        )
        return ragged.to_struct(
            n_words=words.counts,
            n_removed=ragged.segment_sums(is_removed, words.offsets),
            removed_spans=ragged.to_spans(is_removed, words.offsets),
            kept_text=pc.binary_join(kept_words, b" ").view(pa.string()),
        )

    fields = {
        "n_words": "bigint",
        "n_removed": "bigint",
        "removed_spans": ragged.SPANS_TYPE,
        "kept_text": "string",
    }
    dedup_udf = make_arrow_udf(
        docs.sparkSession,
        remove_duplicate_spans,
        ", ".join(map(" ".join, fields.items())),
    )
    return attach(
        docs,
        repeated_windows(docs, min_words),
        lambda duplicates: dedup_udf(text_or_empty(), duplicates["positions"]),
        lambda result: {name: result[name] for name in fields},
    )


@staged
def repeated_windows(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return, per ``ROW_KEY``, the start ``positions`` of ``min_words``-word windows found in a smaller ``doc_id``."""
    texts = select_keyed_text(docs).drop("doc_id")
    block = (min_words + 1) // 2
    anchors_df = _find_anchor_hits(texts, block)
    estimated_extensions = block * (
        anchors_df.agg(F.sum(size("positions"))).first()[0] or 0
    )
    return find_duplicate_positions(
        texts.join(anchors_df, ROW_KEY),
        ROW_KEY,
        _ExtensionMatcher(block, min_words),
        estimated_extensions,
    )


@staged
def _find_anchor_hits(texts: DataFrame, block: int) -> DataFrame:
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return find_duplicate_positions(
        texts, ROW_KEY, _AnchorMatcher(block), total_bytes // BYTES_PER_WORD
    )


@dataclass(frozen=True)
class _AnchorMatcher:
    """Flags windows that match a block elsewhere, and those blocks. A hash collision only costs an extra extension."""

    block: int
    entry = np.dtype([("tag", "<u4"), ("place", "<u4"), ("rank", "u1")])

    def mark(self, batch: pa.RecordBatch) -> FingerprintBatch:
        words = WordBatch(batch["text"], VERBATIM)
        window_starts = np.flatnonzero(words.room >= self.block)
        ranks = np.full(len(words), _BLOCK + 1, np.uint8)
        block_counts = words.counts // self.block
        ranks[
            np.repeat(words.offsets[:-1], block_counts)
            + self.block * ragged.concat_ranges(0, block_counts)
        ] = _BLOCK
        hashes = words.shingles(self.block)[window_starts]
        return FingerprintBatch(
            make_record_array(
                self.entry, tag=hashes, place=window_starts, rank=ranks[window_starts]
            ),
            hashes,
            words.offsets,
        )

    def judge(self, entries: np.ndarray) -> np.ndarray:
        tags = pa.array(entries["tag"])
        block_tags = tags.filter(entries["rank"] == _BLOCK).unique()
        slots = pc.index_in(tags, block_tags).fill_null(len(block_tags)).to_numpy()
        match_counts = np.bincount(slots, minlength=len(block_tags) + 1)
        match_counts[len(block_tags)] = 0
        # Every block matches itself, so require more than one match.
        return (match_counts > 1)[slots]


@dataclass(frozen=True)
class _ExtensionMatcher:
    """Flags anchor extensions that also occur in a document with a smaller id.

    The first full block in a source passage starts less than one block into it, so only those offsets are checked.
    """

    block: int
    length: int
    entry = np.dtype(
        [("check", "<u8"), ("tag", "<u4"), ("place", "<u4"), ("rank", "<i8")]
    )

    def mark(self, batch: pa.RecordBatch) -> FingerprintBatch:
        words = WordBatch(batch["text"], VERBATIM)
        anchors = _to_batch_indices(words, batch["positions"])
        is_near_anchor = ragged.intervals_to_mask(
            np.maximum(anchors - self.block + 1, 0), anchors + 1, len(words)
        )
        window_starts = np.flatnonzero(is_near_anchor & (words.room >= self.length))
        hashes, checksums = (
            words.shingles(self.length, seed)[window_starts] for seed in (0, 1)
        )
        doc_ids = batch["doc"].to_numpy()[words.owner[window_starts]]
        return FingerprintBatch(
            make_record_array(
                self.entry,
                check=checksums,
                tag=hashes,
                place=window_starts,
                rank=doc_ids,
            ),
            hashes,
            words.offsets,
        )

    def judge(self, entries: np.ndarray) -> np.ndarray:
        fingerprints = np.column_stack([entries["check"], entries["tag"]])
        group_ids = (
            pa.array(fingerprints.view("S16").ravel(), pa.binary(16))
            .dictionary_encode()
            .indices.to_numpy()
        )
        min_doc_ids = np.full(len(entries), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, entries["rank"].copy())
        return entries["rank"] > min_doc_ids[group_ids]


def _to_batch_indices(words: WordBatch, positions: pa.ListArray) -> np.ndarray:
    """Convert text-relative word positions to indices into the batch."""
    values, offsets = ragged.from_list_array(positions)
    return values.to_numpy() + np.repeat(words.offsets[:-1], np.diff(offsets))
