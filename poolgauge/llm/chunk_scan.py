"""Run a finite-state transducer over all chunks of a stream in parallel.

A chunk's *state map* gives the exit state and emitted token count for each possible entry state.
Map composition is associative, so a prefix scan computes the token count preceding every chunk in
log n vectorized steps (Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines",
2014). One long text therefore parallelizes as well as many short ones.
"""

import numpy as np

from poolgauge.llm.arrays import Ragged, lengths_to_offsets
from poolgauge.llm.transducer import PADDING, START, CountingTransducer

CHUNK_SYMBOLS = 64

# Limits on the number of chunks per scan and of cached compiled transitions (about 150 MB).
CHUNKS_PER_SCAN = 1 << 14
MAX_TRANSITIONS = 2_000_000

_UNUSED = -1


def count_emitted_tokens(transducer: CountingTransducer, streams: Ragged) -> np.ndarray:
    """Count the tokens emitted for each row of symbols. Each row must end at a word boundary."""
    chunk_offsets = lengths_to_offsets(-(-streams.lengths // CHUNK_SYMBOLS))
    chunks = np.full((chunk_offsets[-1], CHUNK_SYMBOLS), PADDING, np.uint16)
    for start, symbols in zip(chunk_offsets.tolist(), streams):
        chunks[start:].ravel()[: len(symbols)] = symbols

    token_offsets = np.zeros(len(chunks) + 1, np.int64)
    state = START
    for start in range(0, len(chunks), CHUNKS_PER_SCAN):
        state = transducer.trim(state, MAX_TRANSITIONS)
        batch = chunks[start : start + CHUNKS_PER_SCAN]
        entry_states, exit_slots, counts = _build_state_maps(transducer, batch, state)
        exit_slots, counts = compose_prefixes(exit_slots, counts)
        token_offsets[start + 1 : start + 1 + len(batch)] = (
            token_offsets[start] + counts[:, 0]
        )
        state = int(entry_states[-1, exit_slots[-1, 0]])
    return np.diff(token_offsets[chunk_offsets])


def compose_prefixes(
    exit_slots: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the state maps with an inclusive prefix scan, doubling the stride at each step.

    Chunk `c`, entered in slot `s`, emits `counts[c, s]` tokens and exits in slot `exit_slots[c, s]`.
    """
    exit_slots = exit_slots.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(exit_slots):
        intermediate_slots = exit_slots[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate_slots, 1
        )
        exit_slots[stride:] = np.take_along_axis(
            exit_slots[stride:], intermediate_slots, 1
        )
        stride *= 2
    return exit_slots, counts


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the state in each slot of each chunk boundary, and the maps between those slots.

    Each chunk is first run speculatively, as if it started a word. Every exit state is then tried
    as an entry state of the next chunk, until no new states appear. All runs converge at a word
    boundary, so two iterations are usually enough.
    """
    entry_states = np.full((len(chunks) + 1, 1), START)
    entry_states[0] = initial_state
    exit_slots = np.zeros_like(entry_states)
    counts = np.zeros_like(entry_states)
    pending = np.arange(len(chunks))
    slots = np.zeros(len(chunks), np.int64)
    while len(pending):
        states, total = entry_states[pending, slots], 0
        for symbols in np.ascontiguousarray(chunks[pending].T):
            states, emitted = transducer.step(states, symbols)
            total = total + emitted

        boundaries = pending + 1
        matches = entry_states[boundaries] == states[:, None]
        is_new = ~matches.any(1)
        next_slots = np.where(
            is_new, (entry_states[boundaries] != _UNUSED).sum(1), matches.argmax(1)
        )
        if next_slots.max() == entry_states.shape[1]:
            entry_states = _double_width(entry_states, _UNUSED)
            exit_slots = _double_width(exit_slots, 0)
            counts = _double_width(counts, 0)
        entry_states[boundaries, next_slots] = states
        exit_slots[pending, slots], counts[pending, slots] = next_slots, total
        is_new &= boundaries < len(chunks)
        pending = boundaries[is_new]
        slots = next_slots[is_new]
    return entry_states, exit_slots[:-1], counts[:-1]


def _double_width(table: np.ndarray, fill_value: int) -> np.ndarray:
    return np.pad(table, ((0, 0), (0, table.shape[1])), constant_values=fill_value)
