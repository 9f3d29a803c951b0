"""Cache the encodings of pieces (pre-tokens) so that each distinct piece is tokenized roughly once per worker."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from wardline.llm import ragged
from wardline.llm.words import GOLDEN_RATIO_64, Bytes, mix64, top_bits

NOT_FOUND = -1
# A key packs the piece itself into three integers, with its length in the last byte, so keys never collide.
MAX_KEY_BYTES = 23
# Tokenizers return a large object per piece, so encode in batches of this size to limit memory use.
ENCODE_BATCH_SIZE = 4096

PieceEncoder = Callable[[list[bytes]], Sequence[Sequence[int]]]


class PieceTable:
    """A linear-probing hash table from short byte strings to non-negative integers, backed by two flat arrays."""

    def __init__(self, capacity: int) -> None:
        self._bits = (capacity * 4 // 3 + 1).bit_length()
        self._keys = np.zeros((2**self._bits, 3), np.uint64)
        self._values = np.full(2**self._bits, NOT_FOUND, np.int32)
        self.free = capacity

    def get(self, pieces: Bytes) -> np.ndarray:
        """Return the value for each piece, or ``NOT_FOUND`` if it is missing."""
        results = np.full(len(pieces.offsets) - 1, NOT_FOUND, np.int32)
        pending, keys, slots = self._locate(pieces)
        while len(pending):
            values = self._values[slots]
            key_diffs = self._keys.take(slots, axis=0) ^ keys
            is_match = (key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2]) == 0
            results[pending[is_match]] = values[is_match]
            pending, keys, slots = self._probe_on(
                pending, keys, slots, ~is_match & (values != NOT_FOUND)
            )
        return results

    def put(self, pieces: Bytes, values: np.ndarray) -> None:
        """Insert pieces, which must be distinct and not already in the table.

        Pieces longer than ``MAX_KEY_BYTES`` or beyond the remaining capacity are skipped.
        """
        pending, keys, slots = (array[: self.free] for array in self._locate(pieces))
        self.free -= len(pending)
        while len(pending):
            insertable = np.flatnonzero(self._values[slots] == NOT_FOUND)
            target_slots, first_indices = np.unique(
                slots[insertable], return_index=True
            )
            self._keys[target_slots], self._values[target_slots] = (
                keys[insertable[first_indices]],
                values[pending[insertable[first_indices]]],
            )
            needs_probe = np.ones(len(pending), bool)
            needs_probe[insertable[first_indices]] = False
            pending, keys, slots = self._probe_on(pending, keys, slots, needs_probe)

    def _locate(self, pieces: Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, packed keys and initial slots of the pieces that fit in a key."""
        lengths = np.diff(pieces.offsets)
        cacheable_indices = np.flatnonzero(lengths <= MAX_KEY_BYTES)
        starts, lengths = pieces.offsets[cacheable_indices], lengths[cacheable_indices]
        head, middle, tail = (
            pieces.load(starts + offset, lengths - offset) for offset in (0, 8, 16)
        )
        tail |= lengths.astype(np.uint64) << np.uint64(56)
        slots = top_bits(
            mix64(mix64(head) + middle * GOLDEN_RATIO_64 + tail), self._bits
        )
        return cacheable_indices, np.column_stack([head, middle, tail]), slots

    def _probe_on(
        self,
        pending: np.ndarray,
        keys: np.ndarray,
        slots: np.ndarray,
        needs_probe: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        remaining = np.flatnonzero(needs_probe)
        return (
            pending[remaining],
            keys[remaining],
            (slots[remaining] + 1) % len(self._values),
        )


class EncodingCache:
    """A per-worker cache of token ids by piece. It is cleared when full to bound memory use."""

    def __init__(self, encoder: PieceEncoder, capacity: int = 1_500_000) -> None:
        self._encode, self._capacity = encoder, capacity
        self._clear()

    def lengths(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Return the token count of each piece."""
        record_offsets = self._records(pieces)
        return self._store[record_offsets]

    def encode(
        self, pieces: pa.LargeBinaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode lists of pieces and return the flattened token ids with the offsets of each list."""
        record_offsets = self._records(pieces)
        lengths = self._store[record_offsets]
        return (
            self._store[ragged.concat_ranges(record_offsets + 1, lengths)],
            ragged.sizes_to_offsets(lengths)[offsets],
        )

    def _records(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Return the offset of each piece's record in the store, encoding any cache misses.

        A record is a token count followed by that many token ids.
        """
        if self._table.free == 0 or len(self._store) > 8 * self._capacity:
            self._clear()
        dict_array = pieces.dictionary_encode()
        record_offsets = self._table.get(Bytes.of(dict_array.dictionary))
        misses = np.flatnonzero(record_offsets == NOT_FOUND)
        chunks = [self._store]
        store_size = len(self._store)
        for batch_start in range(0, len(misses), ENCODE_BATCH_SIZE):
            batch_indices = misses[batch_start : batch_start + ENCODE_BATCH_SIZE]
            token_ids = self._encode(
                dict_array.dictionary.take(batch_indices).to_pylist()
            )
            counts = np.fromiter(map(len, token_ids), np.int32)
            starts = ragged.sizes_to_offsets(counts)[:-1]
            chunks.append(
                np.insert(
                    np.fromiter(chain.from_iterable(token_ids), np.int32),
                    starts,
                    counts,
                )
            )
            record_offsets[batch_indices] = (
                store_size + starts + np.arange(len(batch_indices))
            )
            store_size += len(chunks[-1])
        self._store = np.concatenate(chunks)
        self._table.put(
            Bytes.of(dict_array.dictionary.take(misses)), record_offsets[misses]
        )
        return record_offsets[dict_array.indices.to_numpy()]

    def _clear(self) -> None:
        self._table, self._store = PieceTable(self._capacity), np.empty(0, np.int32)
