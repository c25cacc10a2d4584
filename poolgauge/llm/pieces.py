"""Tokenize a batch of texts by encoding each distinct piece only once.

The standard byte-level split pattern never matches across the start of a whitespace run and has no
lookbehind. Texts can therefore be split there, and a text's tokens are the concatenated tokens of
its pieces. In a batch of ordinary prose, about 90% of the pieces are duplicates.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from poolgauge.llm.arrays import Ragged, iter_row_ranges, iter_slices, translate

# The split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text passed to the encoder per call.
ENCODER_BYTES = 1 << 18

_PIECES_PER_RESULT = 1 << 18

_MAX_SPACE_CODE_POINT = 0x3000
_SPACE_FINAL_BYTES = {
    chr(code).encode()[-1]
    for code in range(_MAX_SPACE_CODE_POINT + 1)
    if chr(code).isspace()
}
_NON_SPACE_FINAL_MASK = bytes(byte not in _SPACE_FINAL_BYTES for byte in range(256))
_PIECE_START_MASK = bytes(byte in b" \n" for byte in range(256))

Encoder = Callable[[pa.Array], Ragged]


def encode_by_pieces(
    texts: pa.Array, encode: Encoder, batch_bytes: int
) -> Iterator[Ragged]:
    """Yield token ids for consecutive slices of `texts`. `encode` must split by `SPLIT_PATTERN`.

    Pieces are deduplicated within each `batch_bytes` of text; larger batches trade memory for speed.
    """
    for batch in iter_slices(texts, batch_bytes):
        pieces, piece_offsets = _split_into_pieces(Ragged.of_bytes(batch))
        distinct_chunks = iter_slices(
            pieces.dictionary.cast(pa.string()), ENCODER_BYTES
        )
        encoded_chunks = [encode(chunk).to_lists() for chunk in distinct_chunks]
        tokens = pa.chunked_array(encoded_chunks, pa.list_(pa.int32())).combine_chunks()
        for start, stop in iter_row_ranges(piece_offsets, _PIECES_PER_RESULT):
            bounds = piece_offsets[start : stop + 1]
            piece_tokens = Ragged.of_lists(
                tokens.take(pieces.indices[bounds[0] : bounds[-1]])
            )
            yield piece_tokens.concatenate_rows(bounds - bounds[0])


def encode_whole(texts: pa.Array, encode: Encoder) -> Iterator[Ragged]:
    """Yield token ids for consecutive slices of `texts`. `encode` may use any split pattern."""
    return map(encode, iter_slices(texts.fill_null(""), ENCODER_BYTES))


def _split_into_pieces(texts: Ragged) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all pieces in order, dictionary-encoded, and the index of each text's first piece."""
    piece_starts = []
    for start, stop in iter_row_ranges(texts.offsets, ENCODER_BYTES):
        offsets = texts.offsets[start : stop + 1]
        data = texts.values[offsets[0] : offsets[-1]]
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = translate(data[1:], _PIECE_START_MASK, bool)
        is_start[1:-1] &= translate(data[:-1], _NON_SPACE_FINAL_MASK, bool)
        is_start[offsets - offsets[0]] = True
        piece_starts.append(
            (offsets[0] + np.flatnonzero(is_start[:-1])).astype(np.int32)
        )
    boundaries = np.concatenate([*piece_starts, texts.offsets[-1:]], dtype=np.int32)
    pieces = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
    return pieces, np.searchsorted(boundaries, texts.offsets.astype(np.int32))
