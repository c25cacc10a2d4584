"""Byte-level BPE encoding and decoding of text columns using a ranked token vocabulary.

Both operations process each batch within its partition, so neither requires a shuffle.
"""

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from poolgauge.functions import ColumnOrName
from poolgauge.llm.arrays import Ragged, lengths_to_offsets, iter_slices
from poolgauge.llm.merge_tree import PairMerger
from poolgauge.llm.pieces import SPLIT_PATTERN, encode_by_pieces, encode_whole
from poolgauge.llm.workers import map_column, broadcast_vocabulary

_BATCH_BYTES = 12 << 20
_TOKENS_PER_SLICE = 1 << 18


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a rank file with one base64 token and rank per line."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        self._rank_file = broadcast_vocabulary(spark, path)
        self._pattern = pattern

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text to token ids without truncation. Merges never cross pattern matches.

        Null and empty texts yield an empty array. There are no special tokens, so their strings are
        encoded as ordinary text. The result does not depend on any other row or column.
        """
        rank_file = self._rank_file
        pattern = self._pattern

        def bpe_encode(texts: pa.Array) -> Iterator[pa.Array]:
            return _get_codec(rank_file.value, pattern).encode(texts)

        return map_column(text, bpe_encode, "array<int>")

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. A slice of a text's ids may not decode to valid UTF-8.

        Null and empty arrays yield empty bytes. An out-of-vocabulary id fails the job.
        """
        rank_file = self._rank_file
        pattern = self._pattern

        def bpe_decode(ids: pa.Array) -> Iterator[pa.Array]:
            codec = _get_codec(rank_file.value, pattern)
            return map(codec.decode, iter_slices(ids, _TOKENS_PER_SLICE))

        return map_column(token_ids, bpe_decode, "binary")

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode text in one worker, returning a struct of `token_ids` and `decoded`."""
        rank_file = self._rank_file
        pattern = self._pattern

        def bpe_round_trip(texts: pa.Array) -> Iterator[pa.Array]:
            codec = _get_codec(rank_file.value, pattern)
            for ids in codec.encode(texts):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["token_ids", "decoded"]
                )

        return map_column(text, bpe_round_trip, "token_ids array<int>, decoded binary")


def parse_ranks(rank_file: str) -> dict[bytes, int]:
    """Parse the contents of a rank file into a token-to-rank mapping."""
    lines = filter(None, map(str.split, rank_file.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _Codec:
    def __init__(self, rank_file: str, pattern: str):
        ranks = parse_ranks(rank_file)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._merger = PairMerger(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        if self._pattern.pattern == SPLIT_PATTERN:
            return map(
                Ragged.to_lists,
                encode_by_pieces(texts, self._merge_matches, _BATCH_BYTES),
            )
        return map(Ragged.to_lists, encode_whole(texts, self._merge_matches))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = Ragged.of_lists(token_ids)
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        return Ragged.of_bytes(tokens).concatenate_rows(ids.offsets).to_binary()

    def _merge_matches(self, texts: pa.Array) -> Ragged:
        matches = list(map(self._pattern.findall, texts.to_pylist()))
        words = Ragged.of_bytes(
            pa.array(list(chain.from_iterable(matches)), pa.string())
        )
        return self._merger.merge(words).concatenate_rows(
            lengths_to_offsets(list(map(len, matches)))
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: str, pattern: str) -> _Codec:
    """Return the codec, cached per worker so that tasks reuse the parsed vocabulary."""
    return _Codec(rank_file, pattern)
