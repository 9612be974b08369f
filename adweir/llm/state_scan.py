"""Run a deterministic transducer over all chunks of a text in parallel.

A chunk's *state map* maps each possible entry state to an exit state and the total emitted in that
chunk. Maps compose associatively, so a parallel prefix scan finds the actual state and running
total at every chunk in a logarithmic number of steps. See Mytkowicz, Musuvathi and Schulte,
"Data-parallel finite-state machines", 2014.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

START = 0

# Vectorized transition function: (states, symbols) -> (next states, emitted values).
StepFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_LOOK_BACK = 16
_REACH = 64


class ScanResult(NamedTuple):
    """The entry state of each chunk and the running total emitted through its end."""

    entries: np.ndarray
    totals: np.ndarray


class _StateMaps(NamedTuple):
    """Lookup tables indexed by (chunk, slot), with one slot per entry state of the chunk."""

    entries: np.ndarray
    next_slots: np.ndarray
    emitted: np.ndarray


def scan(
    step: StepFunction, chunks: np.ndarray, start_state: int = START
) -> ScanResult:
    """Run a prefix scan over ``chunks``, whose columns are consecutive chunks of one input."""
    maps = _build_state_maps(step, chunks, start_state)
    slots, totals = maps.next_slots, maps.emitted
    stride = 1
    while stride < len(slots):
        prefix_slots = slots[:-stride]
        totals[stride:] = totals[:-stride] + np.take_along_axis(
            totals[stride:], prefix_slots, 1
        )
        slots[stride:] = np.take_along_axis(slots[stride:], prefix_slots, 1)
        stride *= 2
    entry_slots = np.append(0, slots[:-1, 0])
    return ScanResult(maps.entries[np.arange(len(slots)), entry_slots], totals[:, 0])


def transduce(step: StepFunction, chunks: np.ndarray) -> np.ndarray:
    """Return the byte emitted for each symbol, in an array shaped like ``chunks``."""
    states = scan(step, chunks).entries
    output = np.empty(chunks.shape, np.uint8)
    for index, symbols in enumerate(chunks):
        states, output[index] = step(states, symbols)
    return output


def _run_chunks(
    step: StepFunction, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.zeros(len(states), np.int64)
    for symbols in chunks:
        states, emitted = step(states, symbols)
        totals += emitted
    return states, totals


def _build_state_maps(
    step: StepFunction, chunks: np.ndarray, start_state: int
) -> _StateMaps:
    """Build partial state maps, each covering all exit states of the previous map.

    Slot 0 holds the state predicted from the end of the previous chunk, which is nearly always
    correct.
    """
    num_chunks = chunks.shape[1]
    predicted_states, _ = _run_chunks(
        step, np.full(num_chunks - 1, START), chunks[-_LOOK_BACK:, :-1]
    )
    entry_states = np.append(start_state, predicted_states)
    exit_states, emitted = _run_chunks(step, entry_states, chunks)
    mismatches = np.flatnonzero(exit_states[:-1] != entry_states[1:])
    resolved = _resolve_missing_states(
        step, chunks, entry_states, set(zip(mismatches + 1, exit_states[mismatches]))
    )

    slot_lookup = {}
    slot_counts = np.ones(num_chunks, np.int64)
    for chunk, state in resolved:
        slot_lookup[chunk, state] = slot_counts[chunk]
        slot_counts[chunk] += 1
    maps = _StateMaps(*np.zeros((3, num_chunks, slot_counts.max()), np.int64))
    maps.entries[:, 0], maps.emitted[:, 0] = entry_states, emitted
    maps.next_slots[mismatches, 0] = [
        slot_lookup[chunk + 1, exit_states[chunk]] for chunk in mismatches
    ]
    for (chunk, state), (exit_state, total) in resolved.items():
        index = chunk, slot_lookup[chunk, state]
        maps.entries[index], maps.emitted[index] = state, total
        maps.next_slots[index] = slot_lookup.get((chunk + 1, exit_state), 0)
    return maps


def _resolve_missing_states(
    step: StepFunction,
    chunks: np.ndarray,
    predicted_states: np.ndarray,
    pending: set[tuple[int, int]],
) -> dict[tuple[int, int], tuple[int, int]]:
    """Compute the exit state and total for pending (chunk, entry state) pairs and their successors.

    A state that persists past a chunk, as in a long run of one letter, is evaluated speculatively
    for the next ``_REACH`` chunks.
    """
    resolved = {}

    def is_unresolved(chunk: int, state: int) -> bool:
        return (
            chunk < len(predicted_states)
            and predicted_states[chunk] != state
            and (chunk, state) not in resolved
        )

    while pending:
        keys = list(pending)
        chunk_indices, states = np.array(keys).T
        exit_states, totals = _run_chunks(step, states, chunks[:, chunk_indices])
        resolved.update(zip(keys, zip(exit_states, totals)))
        missing = [
            key for key in zip(chunk_indices + 1, exit_states) if is_unresolved(*key)
        ]
        candidates = {
            (chunk + offset, state)
            for chunk, state in missing
            for offset in range(_REACH)
        }
        pending = {key for key in candidates if is_unresolved(*key)}
    return resolved
