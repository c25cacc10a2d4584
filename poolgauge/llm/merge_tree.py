"""Byte-pair merging with a segment tree over the byte positions of a word.

Leaf `i` represents the token pair that starts at byte `i`. Its key is the pair's rank followed by
`i`, and an inner node holds the minimum key of its children, so the root is the leftmost pair with
the lowest rank. A merge updates three leaves: those of the left token, the absorbed right token and
the preceding unabsorbed token. A word of n bytes therefore takes O(n log n) steps.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from poolgauge.llm.arrays import Ragged, ragged_arange

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = 1 << 30
_NO_PAIR = _NO_RANK << _POSITION_BITS
_NO_TOKEN = -1

# Below this many words of the same tree width, vectorization costs more than it saves.
_MIN_VECTORIZED_WORDS = 16


class PairMerger:
    """Encodes words as BPE tokens. A token's rank is its id, and every byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pair_index = pd.Index(list(self._pair_ranks), dtype=np.int64)
        self._indexed_ranks = np.array([*self._pair_ranks.values(), _NO_RANK], np.int64)

    def merge(self, words: Ragged) -> Ragged:
        """Return the token ids for each row of bytes."""
        tokens = self._byte_tokens[words.values]
        lengths = words.lengths
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for depth in np.unique(depths[depths > 0]).tolist():
            word_indices = np.flatnonzero(depths == depth)
            positions = ragged_arange(
                words.offsets[word_indices], lengths[word_indices]
            )
            if len(word_indices) < _MIN_VECTORIZED_WORDS:
                for word_positions in positions:
                    tokens[word_positions] = self._merge_word(
                        tokens[word_positions].tolist(), depth
                    )
            else:
                leaves = ragged_arange(
                    np.arange(len(word_indices)) * (2 << depth), positions.lengths
                ).values
                padded = np.full(len(word_indices) * (2 << depth), _NO_TOKEN, np.int64)
                padded[leaves] = tokens[positions.values]
                self._merge_in_step(padded, depth)
                tokens[positions.values] = padded[leaves]
        return Ragged(tokens, words.offsets).keep(tokens != _NO_TOKEN)

    def _merge_word(self, tokens: list[int], depth: int) -> list[int]:
        """Merge one word. Each token is stored at its first byte; other bytes get `_NO_TOKEN`."""
        length, width = len(tokens), 1 << depth
        tokens = [*tokens, _NO_TOKEN]
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))

        def leaf_key(position: int) -> int:
            pair = tokens[position] << 32 | tokens[next_pos[position]]
            return self._pair_ranks.get(pair, _NO_RANK) << _POSITION_BITS | position

        tree = [_NO_PAIR] * (2 * width)
        tree[width : width + length] = map(leaf_key, range(length))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = tree[1] >> _POSITION_BITS, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                node = width + position
                min_key = leaf_key(position)
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    min_key = min(min_key, tree[node ^ 1])
                    node >>= 1
        return tokens[:length]

    def _merge_in_step(self, tokens: np.ndarray, depth: int) -> None:
        """Merge many words in place, applying one merge to every unfinished word per iteration.

        Each word occupies `2 * width` elements of `tokens`, and the same range of the tree and
        linked-list arrays.
        """
        width = 1 << depth
        indices = np.arange(len(tokens))
        next_pos, prev_pos = indices + 1, indices - 1

        def leaf_keys(positions: np.ndarray) -> np.ndarray:
            pairs = self._pair_index.get_indexer(
                tokens[positions] << 32 | tokens[next_pos[positions]]
            )
            return self._indexed_ranks[pairs] << _POSITION_BITS | positions

        trees = np.full((len(tokens) // (2 * width), 2 * width), _NO_PAIR)
        trees[:, width:] = leaf_keys(
            indices.reshape(trees.shape)[:, :width].ravel()
        ).reshape(-1, width)
        for level in reversed(range(depth)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        tree = trees.ravel()
        offsets = indices[:: 2 * width]
        while len(offsets := offsets[tree[offsets + 1] < _NO_PAIR]):
            roots = tree[offsets + 1]
            left = roots & _POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = roots >> _POSITION_BITS, _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for positions in (right, left, np.maximum(prev_pos[left], offsets)):
                nodes = positions - offsets + width
                min_keys = leaf_keys(positions)
                for _ in range(depth):
                    tree[offsets + nodes] = min_keys
                    min_keys = np.minimum(min_keys, tree[offsets + (nodes ^ 1)])
                    nodes >>= 1
                tree[offsets + 1] = min_keys
