"""Tokenizer vocabularies. Files are read on the driver and broadcast, so executors need no local copy."""

import json
import os
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import Model

from wardline.errors import ConfigurationError
from wardline.llm.corpus import text_or_empty
from wardline.llm.piece_cache import EncodingCache
from wardline.llm.pretokens import PreTokenizer
from wardline.llm.words import VERBATIM, Bytes, WordBatch

_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPLIT_LETTER_RUNS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that transform each word independently, and pre-tokenizers that split on whitespace and discard it.
_WORD_LEVEL_NORMALIZERS = [
    _COLLAPSE_SPACE,
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
]
_WORD_SPLITTERS = [
    _SPLIT_LETTER_RUNS,
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
]

# Byte-level vocabularies map visible bytes to themselves and all others to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if code == ord(" ") or not chr(code).isprintable()
]
_BYTE_TO_UNICODE = {code: code for code in range(256)} | {
    code: n for n, code in enumerate(_NON_PRINTABLE_BYTES, 0x100)
}


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)


def tokenizer_input() -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


class JsonVocabulary:
    """A ``tokenizers`` JSON vocabulary that encodes text piece by piece through a per-worker cache.

    Texts are split only where the tokenizer config guarantees that pieces encode independently: into byte-level
    pre-tokens, or on whitespace. Otherwise each text is a single piece. No special tokens, truncation or padding
    are applied.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        self._pretokenizer = (
            PreTokenizer(special_tokens) if _is_byte_level(config) else None
        )
        self._by_words = _is_word_level(config)
        self._lowers_letter_runs = self._by_words and _lowers_letter_runs(config)

    def split(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split the texts and return the pieces with their per-text offsets."""
        if self._pretokenizer:
            pieces, offsets = self._pretokenizer.split(texts)
            return pieces.to_arrow(), offsets
        if self._by_words:
            words = WordBatch(texts, VERBATIM)
            return words.take(np.arange(len(words))), words.offsets
        return Bytes.of(texts).to_arrow(), np.arange(len(texts) + 1)

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Encode each piece to token IDs with the ``tokenizers`` library."""
        texts = [piece.decode() for piece in pieces]
        model = self._tokenizer.model
        fast_path_ids = [
            _encode_simple_word(model, text) if self._lowers_letter_runs else None
            for text in texts
        ]
        fallback_texts = [
            text for text, ids in zip(texts, fast_path_ids) if ids is None
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        return [next(encodings).ids if ids is None else ids for ids in fast_path_ids]

    @cached_property
    def cache(self) -> EncodingCache:
        """The per-process encoding cache. Workers reuse it across tasks, along with the broadcast variable."""
        return EncodingCache(self.encode_pieces)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("cache", "_tokenizer")
        }


def _encode_simple_word(model: Model, word: str) -> list[int] | None:
    """Encode a word made of letters and optional trailing punctuation. Return ``None`` for any other word.

    Such words are trivial to pre-tokenize, so this fast path skips the library's most expensive steps. Words with a
    capital sigma are excluded because Python lowercases it based on its position in the word and the library does not.
    """
    letters = word.rstrip(".,;:!?")
    lowered = letters.lower()
    if (
        not lowered.isalpha()
        or "Σ" in letters
        or not unicodedata.is_normalized("NFC", letters)
    ):
        return None
    pretokens = filter(
        None,
        (
            lowered.encode().decode("latin-1").translate(_BYTE_TO_UNICODE),
            word[len(letters) :],
        ),
    )
    return [token.id for pretoken in pretokens for token in model.tokenize(pretoken)]


def _lowers_letter_runs(config: dict) -> bool:
    """Return whether the config exactly matches the pipeline that ``_encode_simple_word`` reproduces."""
    first, *rest = _get_steps(config["pre_tokenizer"], "pretokenizers")
    step_settings = [
        (step["type"], step.get("add_prefix_space"), step.get("use_regex"))
        for step in rest
    ]
    return (
        _get_steps(config["normalizer"], "normalizers")
        == [{"type": "NFC"}, _COLLAPSE_SPACE, {"type": "Lowercase"}]
        and first == _SPLIT_LETTER_RUNS
        and step_settings == [("ByteLevel", False, False)]
    )


def _is_byte_level(config: dict) -> bool:
    steps = _get_steps(config["pre_tokenizer"], "pretokenizers")
    step_settings = [
        (step["type"], step.get("add_prefix_space"), step.get("use_regex", True))
        for step in steps
    ]
    return (
        step_settings == [("ByteLevel", False, True)]
        and not config["normalizer"]
        and _has_plain_added_tokens(config)
    )


def _is_word_level(config: dict) -> bool:
    first, *rest = _get_steps(config["pre_tokenizer"], "pretokenizers") or [None]
    return (
        first in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in _get_steps(config["normalizer"], "normalizers")
        )
        and _has_plain_added_tokens(config)
    )


def _has_plain_added_tokens(config: dict) -> bool:
    """Return whether all added tokens match literally and neither contain nor strip whitespace."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return all(
        token["content"].split() == [token["content"]]
        and not any(token[option] for option in options)
        for token in config["added_tokens"]
    )


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])
