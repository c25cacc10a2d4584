"""Batch text encoding with the Hugging Face `tokenizers` library."""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from poolgauge.llm.arrays import Ragged, get_lengths, lengths_to_offsets
from poolgauge.llm.pieces import encode_by_pieces, encode_whole

_BATCH_BYTES = 48 << 20
_PIECES_PER_SEQUENCE = 256


class LibraryEncoder:
    """An encoder built from a tokenizer's JSON definition.

    For plain byte-level tokenizers, pieces are deduplicated so that each is encoded only once.
    """

    def __init__(self, definition: str):
        # Spark allocates one core to this worker, so the library must not start a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        self._by_pieces = _is_plain_byte_level(json.loads(definition))
        vocabulary = tokenizer.get_vocab()
        self.greatest_id = max(vocabulary.values())
        self._token_lengths = np.zeros(self.greatest_id + 1, np.int64)
        self._token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield token ids for consecutive slices of `texts`, without adding special tokens."""
        if self._by_pieces:
            return encode_by_pieces(texts, self._encode_pieces, _BATCH_BYTES)
        return encode_whole(
            texts, lambda batch: _extract_token_ids(self._encode(batch.to_pylist()))
        )

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Encode many pieces in one call, recovering their boundaries from token byte lengths."""
        piece_list = pieces.to_pylist()
        sequence_length = _PIECES_PER_SEQUENCE
        sequences = [
            piece_list[start : start + sequence_length]
            for start in range(0, len(piece_list), sequence_length)
        ]
        ids = _extract_token_ids(self._encode(sequences, is_pretokenized=True)).values
        token_offsets = lengths_to_offsets(self._token_lengths[ids])
        return Ragged(
            ids, token_offsets.searchsorted(lengths_to_offsets(get_lengths(pieces)))
        )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> LibraryEncoder:
    """Return the encoder, cached per worker so that tasks reuse the parsed tokenizer."""
    return LibraryEncoder(definition)


def _extract_token_ids(encodings: list) -> Ragged:
    ids = [encoding.ids for encoding in encodings]
    return Ragged(
        np.fromiter(chain.from_iterable(ids), np.int32),
        lengths_to_offsets(list(map(len, ids))),
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer splits only on the default regex and uses one character per byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, ("continuing_subword_prefix", "end_of_word_suffix")))
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", added_token["content"])
            and not any(map(added_token.get, ("single_word", "lstrip", "rstrip")))
            for added_token in config["added_tokens"]
        )
    )
