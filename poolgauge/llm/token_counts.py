"""Count tokens without materializing them, by compiling a tokenizer to a finite-state transducer.

The tokenizer must be a `tokenizers` file for byte-level BPE with an end-of-word suffix. Its
normalizer and split pattern compile to code point lookup tables, and its merges to a
`CountingTransducer`. Batches are counted within their partition, so there is no shuffle.
"""

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Regex, normalizers, pre_tokenizers

from poolgauge.functions import ColumnOrName
from poolgauge.llm.arrays import Ragged, lengths_to_offsets, iter_slices
from poolgauge.llm.chunk_scan import (
    CHUNK_SYMBOLS,
    CHUNKS_PER_SCAN,
    count_emitted_tokens,
)
from poolgauge.llm.transducer import WORD_END, CountingTransducer
from poolgauge.llm.workers import map_column, broadcast_vocabulary

# The normalizers and pre-tokenizers that a tokenizer file must declare to be compilable.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_UNSEEN, _SPACE, _LETTER, _DIGIT, _OTHER = range(5)
_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _DIGIT: r"\p{N}"}

# The only character whose lowercase form is two code points long.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


class TokenCounter:
    """Counts tokens with the tokenizer at `path`. Raises `ValueError` if it cannot be compiled."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = broadcast_vocabulary(spark, path)
        _require_compilable(json.loads(self._definition.value))

    def count(self, text: ColumnOrName) -> Column:
        """Return the token count for a text of any length, matching `tokenizers` exactly.

        Null and empty texts have zero tokens. No special tokens are added, and there is no
        truncation or padding. A special token that appears in the text counts as one token. The
        result is independent of other rows and columns.
        """
        definition = self._definition

        def count_tokens(texts: pa.Array) -> Iterator[pa.Array]:
            tokenizer = _get_compiled_tokenizer(definition.value)
            for batch in iter_slices(texts, CHUNK_SYMBOLS * CHUNKS_PER_SCAN):
                yield pa.array(tokenizer.count(batch.fill_null("").to_pylist()))

        return map_column(text, count_tokens, "long")


class CompiledTokenizer:
    """Finite-state form of a tokenizer, compiled from its JSON `definition`."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._transducer = CountingTransducer(_parse_merges(config["model"]))
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._lower_case = np.zeros(sys.maxunicode + 1, np.uint32)
        self._class_tests = {
            class_id: pre_tokenizers.Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str
            for class_id, pattern in _CLASS_PATTERNS.items()
        }

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text. `texts` must not be empty."""
        stripped_texts, special_counts = zip(
            *(self._special.subn(" ", text) for text in texts)
        )
        symbols = self._symbols(list(map(_replace_dotted_i, stripped_texts)))
        return count_emitted_tokens(self._transducer, symbols) + special_counts

    def _symbols(self, texts: list[str]) -> Ragged:
        """Encode each text's words as lowercased bytes, adding `WORD_END` to each word's last byte."""
        # Spaces separate the texts and pad the buffer so lookbehind and lookahead stay in bounds.
        code_points = np.frombuffer(
            f" {' '.join(texts)}   ".encode("utf-32-le"), np.uint32
        )
        classes = self._classify(code_points)
        code_points = self._lower_case.take(code_points)
        in_word = classes != _SPACE
        is_word_end = _find_word_ends(code_points, classes)[in_word]

        utf8 = np.frombuffer(
            code_points[in_word].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        char_offsets = np.flatnonzero(np.append(utf8 & 0xC0 != 0x80, True))
        symbols = utf8.astype(np.uint16)
        symbols[char_offsets[1:][is_word_end] - 1] += WORD_END
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])[:-1]
        char_counts = np.add.reduceat(in_word, text_starts, dtype=np.int64)
        return Ragged(symbols, char_offsets[lengths_to_offsets(char_counts)])

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point. Cache misses are classified by
        `tokenizers`, because its Unicode version may differ from Python's."""
        classes = self._classes.take(code_points)
        unseen = np.unique(code_points[classes == _UNSEEN]).tolist()
        for code in unseen:
            lower = normalizers.Lowercase().normalize_str(chr(code))
            matching = (
                class_id for class_id, test in self._class_tests.items() if test(lower)
            )
            self._lower_case[code], self._classes[code] = ord(lower), next(
                matching, _OTHER
            )
        return self._classes.take(code_points) if unseen else classes


@lru_cache(maxsize=1)
def _get_compiled_tokenizer(definition: str) -> CompiledTokenizer:
    """Compile the tokenizer, caching it so that a Python worker can reuse it across tasks."""
    return CompiledTokenizer(definition)


def _replace_dotted_i(text: str) -> str:
    if not unicodedata.is_normalized("NFC", text):
        text = normalizers.NFC().normalize_str(text)
    return text.replace(_DOTTED_I, _DOTTED_I.lower())


def _find_word_ends(code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return a mask of the characters at which a match of the word pattern can end."""
    is_word_end = np.append(classes[:-1] != classes[1:], True) | (classes == _DIGIT)
    # An apostrophe after other punctuation belongs to that run and does not start a contraction.
    apostrophes = np.flatnonzero(code_points == ord("'"))
    apostrophes = apostrophes[classes[apostrophes - 1] != _OTHER]
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, char in enumerate(contraction):
            starts = starts[code_points[starts + offset] == ord(char)]
        is_word_end[starts], is_word_end[starts + len(contraction) - 1] = False, True
    return is_word_end


def _parse_merges(model: dict[str, Any]) -> Iterator[tuple[list[int], list[int]]]:
    # Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(non_printable)}

    def to_symbols(token: str) -> list[int]:
        stem = token.removesuffix(model["end_of_word_suffix"])
        *head, last = (char_to_byte[char] for char in stem)
        return [*head, last + WORD_END * (stem != token)]

    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        yield to_symbols(left), to_symbols(right)


def _require_compilable(config: dict[str, Any]) -> None:
    model = config["model"]
    suffix = model.get("end_of_word_suffix")
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and suffix
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and all(
            byte in model["vocab"] and byte + suffix in model["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE with word ends can be compiled"
        )
