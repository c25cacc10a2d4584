"""Compile BPE merges into a deterministic transducer that emits token counts.

The input is a stream of symbols: the bytes of words, with `WORD_END` added to a word's last byte.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024).
Future output therefore depends only on the candidate start positions of the token being read. A
state lists these candidates, each with its node in the token trie, the previous token, and the
number of pending (not yet emitted) tokens. A transition emits the count common to all candidates.

There are far more states than any corpus visits, so transitions are compiled lazily.
"""

from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd

WORD_END = 256

# This byte never occurs in UTF-8. As a symbol it is a no-op in every state.
PADDING = 0xFF

# The state at a word boundary.
START = 0

_SYMBOL_BITS = 9
_NODE_BITS = 24
_NODE_MASK = (1 << _NODE_BITS) - 1
_COUNT_BITS = 16
_ROOT = 0
_BEFORE_ALL_MERGES = -1


class CountingTransducer:
    """A token-counting transducer built from `merges`: pairs of symbol sequences, in rank order."""

    def __init__(self, merges: Iterable[tuple[Sequence[int], Sequence[int]]]):
        # A token is identified by its trie node. `_origins` maps it to (merge rank, left, right).
        self._children: dict[int, int] = {}
        self._origins = {
            self._node([symbol]): (_BEFORE_ALL_MERGES, _ROOT, _ROOT)
            for symbol in range(2 * WORD_END)
        }
        self._ranks: dict[tuple[int, int], int] = {}
        known_tokens = set(self._origins)
        for rank, (left, right) in enumerate(merges):
            pair, merged = (self._node(left), self._node(right)), self._node(
                [*left, *right]
            )
            if merged in known_tokens or not known_tokens.issuperset(pair):
                raise ValueError(
                    f"merge {rank} must make a new token from two earlier ones"
                )
            known_tokens.add(merged)
            if all(token in self._origins for token in pair) and self._stay_apart(
                *pair
            ):
                self._ranks[pair], self._origins[merged] = rank, (rank, *pair)
        self._inner_nodes = {edge >> _SYMBOL_BITS for edge in self._children}
        self._may_follow = lru_cache(maxsize=1 << 17)(self._stay_apart)
        self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the emitted token count for each (state, symbol) pair."""
        keys = states << _SYMBOL_BITS | symbols
        indices = self._keys.get_indexer(keys)
        transitions = self._outcomes[indices]
        if len(misses := np.flatnonzero(indices < 0)):
            transitions[misses] = self._compile_all(keys[misses].tolist())
        return transitions >> _COUNT_BITS, transitions & ((1 << _COUNT_BITS) - 1)

    def trim(self, state: int, max_transitions: int) -> int:
        """Clear the transition cache if it exceeds `max_transitions`. Returns `state`'s new id."""
        if len(self._keys) + len(self._recent) <= max_transitions:
            return state
        candidates = self._states[state]
        self._forget()
        return self._state_of(candidates)

    def _forget(self) -> None:
        self._states = [array("q", [_ROOT]).tobytes()]
        self._state_numbers = {self._states[START]: START}
        self._keys = pd.Index([START << _SYMBOL_BITS | PADDING])
        self._outcomes = np.array([START << _COUNT_BITS])
        self._recent: dict[int, int] = {}
        self._slow_lookups = 0

    def _compile_all(self, keys: list[int]) -> list[int]:
        """Resolve misses in the array table, rebuilding it once that costs less than the misses."""
        recent = self._recent
        recent.update(
            {key: self._compile(key) for key in set(keys) if key not in recent}
        )
        transitions = list(map(recent.get, keys))
        self._slow_lookups += len(keys)
        if self._slow_lookups > len(self._keys) // 8:
            self._keys = self._keys.append(pd.Index(np.fromiter(recent, np.int64)))
            self._outcomes = np.append(
                self._outcomes, np.fromiter(recent.values(), np.int64)
            )
            self._recent, self._slow_lookups = {}, 0
        return transitions

    def _compile(self, key: int) -> int:
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        if symbol == PADDING:
            return state << _COUNT_BITS
        # Each candidate packs three bit fields: pending token count, previous token, and trie node.
        candidates, completed = [], 0
        for candidate in array("q", self._states[state]):
            node = self._children.get((candidate & _NODE_MASK) << _SYMBOL_BITS | symbol)
            if node in self._inner_nodes:
                candidates.append(candidate & ~_NODE_MASK | node)
            if not completed and node in self._origins:
                pending, prev_token = divmod(candidate >> _NODE_BITS, 1 << _NODE_BITS)
                if prev_token == _ROOT or self._may_follow(prev_token, node):
                    completed = ((pending + 1) << _NODE_BITS | node) << _NODE_BITS
        if symbol >= WORD_END:
            return START << _COUNT_BITS | completed >> 2 * _NODE_BITS
        candidates.append(completed)
        emitted = min(candidates) >> 2 * _NODE_BITS
        normalized = array(
            "q", [candidate - (emitted << 2 * _NODE_BITS) for candidate in candidates]
        )
        return self._state_of(normalized.tobytes()) << _COUNT_BITS | emitted

    def _state_of(self, candidates: bytes) -> int:
        state = self._state_numbers.setdefault(candidates, len(self._states))
        if state == len(self._states):
            self._states.append(candidates)
        return state

    def _node(self, symbols: Iterable[int]) -> int:
        node = _ROOT
        for symbol in symbols:
            node = self._children.setdefault(
                node << _SYMBOL_BITS | symbol, len(self._children) + 1
            )
        return node

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes back to the same two tokens.

        Their merges are undone in reverse rank order. At each step, the two tokens at the boundary
        must not have a merge that ranks before the one that ended their adjacency.
        """
        rank_limit = float("inf")
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank == _BEFORE_ALL_MERGES:
                return True
            else:
                # Identical pairs merge left to right, so the boundary pair wins a tie.
                right, rank_limit = right_head, right_rank + 1
        return False
