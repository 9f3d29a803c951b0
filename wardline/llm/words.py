"""Vectorized word splitting, hashing and shingling for batches of texts, with no per-word Python loop."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from wardline.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordRule:
    """Defines words as maximal runs of non-separator bytes. Separators are ASCII, so multi-byte characters stay intact."""

    separators: bytes
    fold_case: bool


# Split on ASCII whitespace and preserve case.
VERBATIM = WordRule(string.whitespace.encode(), fold_case=False)
# Split on non-alphanumeric ASCII and lowercase A-Z. Non-ASCII characters are preserved.
NORMALIZED = WordRule(
    bytes(code for code in range(128) if not chr(code).isalnum()), fold_case=True
)


@dataclass(frozen=True)
class Bytes:
    """Byte strings stored in one contiguous buffer and delimited by offsets."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Bytes":
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if len(values) == 0:
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(
            data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the strings as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        return (
            self._eights[np.minimum(starts, len(self.data))]
            & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]
        )

    @cached_property
    def _eights(self) -> np.ndarray:
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))


class WordBatch:
    """The words in a batch of texts. A word's position is its index in the batch; ``offsets`` marks text boundaries."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, rule: WordRule) -> None:
        raw = Bytes.of(texts)
        self.content = Bytes(raw.data.lower(), raw.offsets) if rule.fold_case else raw
        word_mask = raw.data.translate(
            bytes(code not in rule.separators for code in range(256))
        )
        self.starts, self.ends = ragged.find_runs(
            np.frombuffer(word_mask, bool), raw.offsets
        )
        self.offsets = np.searchsorted(self.starts, raw.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return ragged.parent_indices(self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words remaining in the text at each position, including the current word."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self.content.load(self.starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * ragged.concat_ranges(1, n_extra_chunks)
        chunks = self.content.load(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(chunks) + chunk_offsets.astype(np.uint64))
        )
        return mix64(hashes)

    def shingles(self, width: int, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word shingle starting at each position. Valid only where ``room >= width``."""
        hashes, span = self.hashes ^ np.uint64(seed), 1
        while span < width:
            step = min(span, width - span)
            hashes = mix64(hashes * GOLDEN_RATIO_64 + np.roll(hashes, -step))
            span += step
        return hashes

    def take(self, positions: np.ndarray) -> pa.LargeBinaryArray:
        """Return the words at the given positions."""
        return self._words_and_gaps.take(2 * positions)

    @cached_property
    def _words_and_gaps(self) -> pa.LargeBinaryArray:
        bounds = np.append(
            np.column_stack([self.starts, self.ends]), len(self.content.data)
        )
        return Bytes(self.content.data, bounds).to_arrow()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to slots in ``[0, 2 ** bits)`` using their most significant bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
