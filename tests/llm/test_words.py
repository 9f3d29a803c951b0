"""Tests that vectorized splitters match reference regexes and that caches match uncached results."""

import re
from itertools import pairwise
from threading import Event

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, rpad

from tests.llm.corpora import normalized_words, verbatim_words
from wardline.llm import workers
from wardline.llm.piece_cache import NOT_FOUND, MAX_KEY_BYTES, EncodingCache, PieceTable
from wardline.llm.pretokens import PreTokenizer
from wardline.llm.words import NORMALIZED, VERBATIM, Bytes, WordBatch
from wardline.llm.workers import make_arrow_udf

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

fragments = st.sampled_from(
    [*"''  \n\t\x00\x1cstrevmldZ7.é日🙂½ 　\u0085", "longerword", "<s>"]
)
collision_candidates = st.sampled_from(
    ["a", "a\x00", "b", "x" * 8, "x" * 16 + "y", "x" * 8 + "y" + "x" * 8]
)
batches = st.lists(
    st.none() | st.lists(fragments, max_size=25).map("".join), max_size=6
)
hypothesis_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def group_pieces_by_text(pieces, offsets):
    return [
        [piece.decode() for piece in pieces.to_pylist()[start:end]]
        for start, end in pairwise(offsets)
    ]


@hypothesis_settings
@given(batches)
def test_word_splitting_matches_reference_regexes(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    for rule, reference_split in (
        (VERBATIM, verbatim_words),
        (NORMALIZED, normalized_words),
    ):
        words = WordBatch(column, rule)
        assert group_pieces_by_text(
            words.take(np.arange(len(words))), words.offsets
        ) == list(map(reference_split, texts))


@hypothesis_settings
@given(st.lists(collision_candidates), st.integers(1, 7))
def test_shingle_hashes_match_only_for_equal_shingles(words, width):
    hashes = WordBatch(pa.array([" ".join(words)]), VERBATIM).shingles(width)
    pairs = {
        (tuple(words[i : i + width]), hashes[i]) for i in range(len(words) - width + 1)
    }
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@hypothesis_settings
@given(batches)
def test_pre_tokenizer_matches_split_pattern(texts):
    def reference_split(text):
        parts = re.split("(<s>)", text or "")
        return [
            piece
            for part in parts
            for piece in (
                [part] if part == "<s>" else regex.findall(SPLIT_PATTERN, part)
            )
        ]

    pieces, offsets = PreTokenizer(["<s>"]).split(pa.array(texts, pa.string()))
    assert group_pieces_by_text(pieces.to_arrow(), offsets) == list(
        map(reference_split, texts)
    )


@hypothesis_settings
@given(st.lists(st.binary(max_size=30), unique=True, max_size=40))
def test_piece_table_respects_max_key_length_and_capacity(pieces):
    table = PieceTable(20)
    keys = Bytes.of(pa.array(pieces, pa.binary()))
    table.put(keys, np.arange(len(pieces)))
    stored_indices = [
        i for i, piece in enumerate(pieces) if len(piece) <= MAX_KEY_BYTES
    ][:20]
    assert table.get(keys).tolist() == [
        i if i in stored_indices else NOT_FOUND for i in range(len(pieces))
    ]


def test_cache_encodes_each_piece_once_and_handles_overflow():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return list(map(list, pieces))

    cache = EncodingCache(encode, capacity=8)
    for pieces in (
        [b"ab", b"", b"ab"],
        [b"ab", b"c"],
        [b"%d" % n for n in range(50)],
        [b"ab", b"7" * 40, b"7"],
    ):
        ids, offsets = cache.encode(
            pa.array(pieces, pa.large_binary()), np.arange(len(pieces) + 1)
        )
        assert [
            bytes(ids[start:end].tolist()) for start, end in pairwise(offsets)
        ] == pieces
    assert cache_misses[:4] == [b"ab", b"", b"c", b"0"]


def test_arrow_udf_batch_size_is_bounded(spark):
    batch_size_udf = make_arrow_udf(
        spark, lambda texts: pa.array([texts.nbytes] * len(texts)), "bigint"
    )
    sizes_df = spark.range(0, 500, 1, 1).select(
        batch_size_udf(rpad(col("id").cast("string"), 1000, "x"))
    )
    assert max(row[0] for row in sizes_df.collect()) < 40_000


def test_worker_prefetches_only_while_output_is_blocked(monkeypatch):
    def generate_batches():
        for i in range(4):
            if i == 3:
                exhausted.set()
            yield i

    exhausted = Event()
    results = workers.compute_with_prefetch(
        lambda values: (10 * value for value in values), generate_batches()
    )
    assert next(results) == 0 and not exhausted.is_set()
    monkeypatch.setattr(workers, "STALL_SECONDS", 0.01)
    assert next(results) == 10 and exhausted.wait(30)
    assert list(results) == [20, 30]
