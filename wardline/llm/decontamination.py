"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is represented as a set of word shingles with their offsets. A text that meets the
containment threshold must contain at least one shingle from the set's prefix, which consists of its rarest shingles (a
single one for full containment). Only prefixes are joined with the corpus. Each match gives a candidate position for the
window in the text. Candidates are pruned by length and position filters, then verified against the actual words.

The benchmark is broadcast in shards of bounded size. With a single shard, the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wardline.errors import ConfigurationError
from wardline.llm import ragged
from wardline.llm.corpus import (
    ROW_KEY,
    attach,
    add_derived_columns,
    select_keyed_text,
    text_or_empty,
)
from wardline.llm.words import NORMALIZED, WordBatch, top_bits
from wardline.llm.workers import make_arrow_udf, count_slots
from wardline.operators.joins import union_by_name
from wardline.sources.scratch import stage

# Verify candidates in batches of this size to bound memory use per task.
VERIFY_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class OverlapRule:
    """A window matches if the fraction of its shingles found at their expected offsets is at least ``containment``."""

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ConfigurationError(
                "Shingles must fit into a window, and containment must lie in (0, 1]."
            )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Flag documents that contain word windows from ``benchmark`` (``item_id``, ``text``).

    Matching ignores ASCII case and ASCII punctuation. An item shorter than a window is treated as a single window. Adds
    ``n_words``, ``n_hit`` (words covered by a match), ``hit_spans`` (zero-based word indices, end exclusive),
    ``item_ids`` (distinct, as sorted strings) and ``contaminated``.

    Null and empty texts in either input have no words. An item with a null id still matches but is omitted from
    ``item_ids``, and duplicate items count once. Each row is evaluated independently, regardless of its id. An empty
    benchmark matches nothing. Other columns are preserved, and empty input produces empty output.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), "text"
    ).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )

    def broadcast_shard_index(shard: int) -> Broadcast:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).where("text != ''")
        return spark.sparkContext.broadcast(
            _build_prefix_index(shard_items.toArrow(), docs, rule)
        )

    def find_shard_hits(shard: int) -> DataFrame:
        index = broadcast_shard_index(shard)
        search_results = select_keyed_text(docs).select(
            *ROW_KEY, _search_shard(spark, index, lit(None)).alias("found")
        )
        hits = stage(
            search_results.where("found.n_hit > 0")
            .select(*ROW_KEY, "found.hit_spans", "found.item_ids")
            .distinct()
        )
        index.destroy()
        return hits

    def build_output_columns(search_result: Column) -> dict[str, Column]:
        base_columns = {
            name: search_result[name] for name in ("n_words", "n_hit", "hit_spans")
        }
        item_ids = array_sort(array_distinct(array_compact(search_result["item_ids"])))
        return base_columns | {
            "item_ids": item_ids,
            "contaminated": search_result["n_hit"] > 0,
        }

    def search_remaining_shard(hits: Column) -> Column:
        return struct(
            _search_shard(spark, broadcast_shard_index(0), hits["hit_spans"]).alias(
                "found"
            ),
            hits["item_ids"].alias("more"),
        )

    def merge_shard_results(shard_results: Column) -> dict[str, Column]:
        item_ids = concat(
            shard_results["found"]["item_ids"], coalesce(shard_results["more"], array())
        )
        return build_output_columns(
            shard_results["found"].withField("item_ids", item_ids)
        )

    if num_shards == 1:
        return add_derived_columns(
            docs,
            _search_shard(spark, broadcast_shard_index(0), lit(None)),
            build_output_columns,
        )
    aggregations = (
        flatten(collect_list(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    other_shard_hits = (
        union_by_name(map(find_shard_hits, range(1, num_shards)))
        .groupBy(*ROW_KEY)
        .agg(*aggregations)
    )
    return attach(docs, other_shard_hits, search_remaining_shard, merge_shard_results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by ``mark_contamination``, leaving the input columns unchanged."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        mark_contamination(packed, benchmark, rule)
        .where("NOT contaminated")
        .select("row.*")
    )


class _ShingleSet:
    """Distinct shingle hashes, with a single-hash Bloom filter that rejects most non-members in one memory access."""

    def __init__(self, hashes: np.ndarray, widths: list[int]) -> None:
        self.hashes, self.widths = hashes, widths
        self.bits = len(hashes).bit_length() + 4
        self.sieve = np.zeros(2**self.bits, bool)
        self.sieve[top_bits(hashes, self.bits)] = True

    def find(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions of matching shingles and their indices in ``hashes``."""
        matches = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            shingles = words.shingles(width)
            positions = np.flatnonzero(
                self.sieve[top_bits(shingles, self.bits)] & (words.room >= width)
            )
            shingle_ids = np.searchsorted(self.hashes, shingles[positions]) % len(
                self.hashes
            )
            matches.append(
                np.array([positions, shingle_ids])[
                    :, self.hashes[shingle_ids] == shingles[positions]
                ]
            )
        return tuple(np.hstack(matches))


@dataclass(frozen=True)
class _PrefixIndex:
    """Inverted index from each prefix shingle to the windows whose prefix contains it."""

    rule: OverlapRule
    item_ids: pa.Array
    item_words: pa.Array
    prefixes: _ShingleSet
    posting_offsets: np.ndarray
    postings: np.recarray

    def occurrences(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.recarray]]:
        """Yield the start positions and postings of the windows that match in ``words``, in batches."""
        positions, shingle_ids = self.prefixes.find(words)
        posting_counts = (
            self.posting_offsets[shingle_ids + 1] - self.posting_offsets[shingle_ids]
        )
        for chunk in ragged.chunk_slices(posting_counts, VERIFY_BATCH_SIZE):
            candidate_positions = np.repeat(positions[chunk], posting_counts[chunk])
            windows = self.postings[
                ragged.concat_ranges(
                    self.posting_offsets[shingle_ids[chunk]], posting_counts[chunk]
                )
            ]
            text_lengths = words.counts[words.owner[candidate_positions]]
            remaining_words = words.room[candidate_positions]
            length_mask = text_lengths >= windows.length
            position_mask = (text_lengths - remaining_words >= windows.offset) & (
                remaining_words >= windows.length - windows.offset
            )
            candidate_mask = length_mask & position_mask
            starts = (candidate_positions - windows.offset)[candidate_mask]
            windows = windows[candidate_mask]
            match_mask = self._shared_shingles(words, starts, windows) >= windows.needed
            yield starts[match_mask], windows[match_mask]

    def _shared_shingles(
        self, words: WordBatch, starts: np.ndarray, windows: np.recarray
    ) -> np.ndarray:
        # Pad short windows by repeating the last word, which does not affect their shingle matches.
        word_offsets = np.minimum(
            np.arange(self.rule.window_words), windows.length[:, None] - 1
        )
        text_words = words.take((starts[:, None] + word_offsets).ravel())
        item_words = self.item_words.take(
            (windows.start[:, None] + word_offsets).ravel()
        )
        word_matches = (
            pc.equal(text_words, item_words)
            .to_numpy(zero_copy_only=False)
            .reshape(word_offsets.shape)
        )
        shingle_matches = sliding_window_view(
            word_matches, self.rule.shingle_words, axis=1
        ).all(axis=2)
        valid_mask = (
            np.arange(shingle_matches.shape[1])
            <= np.maximum(windows.length - self.rule.shingle_words, 0)[:, None]
        )
        return (shingle_matches & valid_mask).sum(axis=1)


def _build_prefix_index(
    items: pa.Table, docs: DataFrame, rule: OverlapRule
) -> _PrefixIndex:
    """Index each window by its rarest shingles, ranked by corpus frequency with benchmark frequency as the tiebreaker."""
    words = WordBatch(items["text"], NORMALIZED)
    window_lengths = np.minimum(words.counts, rule.window_words)[words.owner]
    widths = np.minimum(window_lengths, rule.shingle_words)
    distinct_widths = np.unique(widths).tolist()
    shingles = np.zeros(len(words), np.uint64)
    for width in distinct_widths:
        np.copyto(shingles, words.shingles(width), where=widths == width)
    hashes, shingle_ids, benchmark_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )

    broadcast_shingles = docs.sparkSession.sparkContext.broadcast(
        _ShingleSet(hashes, distinct_widths)
    )
    corpus_counts = count_slots(
        docs,
        lambda texts: broadcast_shingles.value.find(WordBatch(texts, NORMALIZED))[1],
        len(hashes),
    )
    broadcast_shingles.destroy()
    rank_by_position = np.argsort(np.lexsort((benchmark_counts, corpus_counts)))[
        shingle_ids
    ]

    starts = np.flatnonzero(words.room >= window_lengths)
    set_sizes = (window_lengths - widths + 1)[starts]
    min_overlaps = np.ceil(rule.containment * set_sizes - 1e-9)
    offsets = np.arange(rule.window_words - rule.shingle_words + 1)
    ranks = np.where(
        offsets < set_sizes[:, None],
        rank_by_position.take(starts[:, None] + offsets, mode="clip"),
        len(hashes),
    )
    prefix_mask = offsets <= (set_sizes - min_overlaps)[:, None]
    window_ids = np.nonzero(prefix_mask)[0]
    offset = np.argsort(ranks, axis=1)[prefix_mask]

    start = starts[window_ids]
    fields = dict(
        owner=words.owner[start],
        start=start,
        length=window_lengths[start],
        offset=offset,
        needed=min_overlaps[window_ids],
    )
    postings = np.rec.fromarrays(
        [values.astype(np.int32) for values in fields.values()], names=list(fields)
    )
    prefixes, posting_counts = np.unique(shingles[start + offset], return_counts=True)
    return _PrefixIndex(
        rule,
        items["item_id"].combine_chunks(),
        words.take(np.arange(len(words))),
        _ShingleSet(prefixes, distinct_widths),
        ragged.sizes_to_offsets(posting_counts),
        postings[np.argsort(shingles[start + offset])],
    )


def _search_shard(
    spark: SparkSession, index: Broadcast, existing_spans: Column
) -> Column:
    """Return a struct column of one shard's matches in the text, merged with ``existing_spans`` from other shards."""

    def search(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
        words = WordBatch(texts, NORMALIZED)
        item_ids = index.value.item_ids
        hit_mask = ragged.from_spans(spans, words.offsets)
        text_item_pairs = np.empty(0, np.int64)
        for starts, windows in index.value.occurrences(words):
            hit_mask[ragged.concat_ranges(starts, windows.length)] = True
            text_item_pairs = np.union1d(
                text_item_pairs, words.owner[starts] << 32 | windows.owner
            )
        item_offsets = np.searchsorted(text_item_pairs >> 32, np.arange(len(texts) + 1))
        return ragged.to_struct(
            n_words=words.counts,
            n_hit=ragged.segment_sums(hit_mask, words.offsets),
            hit_spans=ragged.to_spans(hit_mask, words.offsets),
            item_ids=ragged.to_list_array(
                item_ids.take(text_item_pairs & 0xFFFFFFFF), item_offsets
            ),
        )

    result_schema = f"n_words bigint, n_hit bigint, hit_spans {ragged.SPANS_TYPE}, item_ids array<string>"
    return make_arrow_udf(spark, search, result_schema)(
        text_or_empty(), existing_spans.cast(ragged.SPANS_TYPE)
    )
