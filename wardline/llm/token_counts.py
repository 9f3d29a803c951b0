"""Compute exact token counts without a shuffle, using a two-tier cache of token counts per pre-token.

The first tier is a compact hash table of the corpus's frequent pre-tokens, broadcast once. Misses fall through to the
second tier, a per-worker cache. Only pre-tokens missing from both tiers are encoded.
"""

from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wardline.llm import ragged
from wardline.llm.piece_cache import NOT_FOUND, MAX_KEY_BYTES, EncodingCache, PieceTable
from wardline.llm.vocabularies import JsonVocabulary, tokenizer_input
from wardline.llm.words import Bytes
from wardline.llm.workers import make_arrow_udf, map_batches

# Sample one batch from each of up to this many partitions to find frequent pre-tokens.
SAMPLED_BATCHES = 16
# Minimum occurrences within a sampled batch for a pre-token to become a cache candidate.
MIN_PIECE_FREQUENCY = 3


def count_tokens(
    docs: DataFrame, vocabulary_path: str | Path, frequent_pieces: int = 90_000
) -> DataFrame:
    """Add ``n_tokens``, the tokenizers library's token count for the full text with the given ``.json`` vocabulary.

    No special tokens are added, but one that appears literally in the text counts as one token. ``frequent_pieces`` caps
    the number of pre-tokens in the first-tier cache and only affects performance.

    Null or empty text has no tokens. Rows are counted independently, regardless of id. Other columns are preserved.
    Empty input produces an empty result.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary_bc = sc.broadcast(JsonVocabulary(vocabulary_path))
    count_cache_bc = sc.broadcast(
        _build_token_count_cache(docs, vocabulary_bc, frequent_pieces)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pieces, offsets = vocabulary_bc.value.split(texts)
        token_counts = count_cache_bc.value.get(Bytes.of(pieces))
        misses = np.flatnonzero(token_counts == NOT_FOUND)
        token_counts[misses] = vocabulary_bc.value.cache.lengths(pieces.take(misses))
        return pa.array(ragged.segment_sums(token_counts, offsets))

    return docs.withColumn(
        "n_tokens",
        make_arrow_udf(docs.sparkSession, count_batch_tokens, "bigint")(
            tokenizer_input()
        ),
    )


def _build_token_count_cache(
    docs: DataFrame, vocabulary_bc: Broadcast, capacity: int
) -> PieceTable:
    """Build the first-tier cache.

    Each sampled batch contributes at most ``capacity`` short pieces, which bounds the data collected to the driver.
    """

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in islice(batches, 1):
            pieces, counts = (
                vocabulary_bc.value.split(batch[0])[0].value_counts().flatten()
            )
            piece_counts = pa.record_batch(
                {"piece": pieces.cast(pa.binary()), "n": counts}
            )
            is_candidate = (pc.binary_length(pieces).to_numpy() <= MAX_KEY_BYTES) & (
                counts.to_numpy() >= MIN_PIECE_FREQUENCY
            )
            yield piece_counts.filter(is_candidate).sort_by(
                [("n", "descending")]
            ).slice(0, capacity)

    texts_df = docs.select(tokenizer_input()).coalesce(SAMPLED_BATCHES)
    candidates = map_batches(
        texts_df, select_candidates, "piece binary, n bigint"
    ).toArrow()
    totals = (
        candidates.group_by("piece")
        .aggregate([("n", "sum")])
        .sort_by([("n_sum", "descending")])
    )
    pieces = Bytes.of(totals["piece"][:capacity])
    table = PieceTable(capacity)
    table.put(
        pieces,
        EncodingCache(vocabulary_bc.value.encode_pieces, capacity).lengths(
            pieces.to_arrow()
        ),
    )
    return table
