r"""Vectorized pre-tokenization for byte-level BPE, using array operations instead of a regex.

The boundaries match the split pattern that byte-level vocabularies are trained with:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from wardline.llm.words import Bytes

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class PreTokenizer:
    """Splits valid UTF-8 into pre-tokens. Special tokens stay intact, and the text on each side is split separately."""

    def __init__(self, special_tokens: Sequence[str] = ()) -> None:
        self._kinds = _build_char_class_table()
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def split(self, column: pa.Array) -> tuple[Bytes, np.ndarray]:
        """Return the flattened pre-tokens and the offsets that group them by text."""
        texts = Bytes.of(column)
        byte_values = np.frombuffer(texts.data + bytes(2), np.uint8)
        char_classes = self._kinds_of(texts.data)
        special_spans = self._special_spans(texts)
        is_hard_boundary = np.zeros(len(byte_values), bool)
        is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans] = True
        is_boundary = is_hard_boundary.copy()
        is_boundary[1 : len(char_classes)] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run followed by text. If it is a space, attach it to that text.
        whitespace_ends = (
            np.flatnonzero(
                (char_classes[:-1] == _SPACE)
                & (char_classes[1:] != _SPACE)
                & ~is_hard_boundary[1 : len(char_classes)]
            )
            + 1
        )
        last_char_starts = whitespace_ends - 1
        is_boundary[whitespace_ends[byte_values[last_char_starts] == ord(" ")]] = False
        while (
            is_continuation_byte := byte_values[last_char_starts] & 0xC0 == 0x80
        ).any():
            last_char_starts -= is_continuation_byte
        is_boundary[last_char_starts] = True

        apostrophes = np.flatnonzero((byte_values == ord("'")) & is_boundary)
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (byte_values[matches + offset] == byte)
                    & ~is_hard_boundary[matches + offset]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return Bytes(texts.data, boundaries), np.searchsorted(boundaries, texts.offsets)

    def _kinds_of(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = np.frombuffer(
            bytearray(data.translate(self._kinds[:256].tobytes())), np.uint8
        )
        non_ascii = np.flatnonzero(byte_values >= 0x80)
        code_points = _to_code_points(byte_values[non_ascii].tobytes().decode())
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(byte_values[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _special_spans(self, texts: Bytes) -> np.ndarray:
        spans = []
        if self._special and self._special.search(texts.data):
            for start, end in zip(texts.offsets, texts.offsets[1:]):
                spans += [
                    match.span()
                    for match in self._special.finditer(texts.data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


@cache
def _build_char_class_table() -> np.ndarray:
    """Classify every code point with the tokenizers library, since Python may use a different Unicode version."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32le", errors="ignore")
    )
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for start in range(0, len(all_chars), 2**16):
            char_classes[
                _to_code_points(
                    class_filter.normalize_str(all_chars[start : start + 2**16])
                )
            ] = char_class
    return char_classes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32le"), "<u4")
