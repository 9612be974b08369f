"""Byte-pair merges as a deterministic transducer whose transitions emit token counts.

The encoding of a piece is the unique token sequence in which no merge applies across the boundary
of adjacent tokens, and dropping its last token gives the encoding of the remaining prefix. So a
state only needs to list the candidate partial tokens, each with its preceding token and the number
of tokens counted since. A transition emits the change in the count, which is negative if the new
byte lets earlier tokens merge. See Berglund and van der Merwe, "Formalizing BPE tokenization", 2023.

The state space is finite but too large to enumerate, so transitions are compiled lazily.
"""

from array import array
from collections.abc import Sequence

import numpy as np

from adweir.llm.arrays import GOLDEN_GAMMA
from adweir.llm.piece_transducer import PADDING, SPECIAL
from adweir.llm.state_scan import START

# An input symbol is a byte value, plus this flag if the byte continues a piece.
CONTINUATION_FLAG = 256

_NUM_BYTE_VALUES = 256
_NO_TOKEN, _ROOT = -1, 0
# A transition is packed into one integer: state and byte, next state, then count plus an offset.
_STATE_BITS, _COUNT_BITS = 23, 9
_COUNT_OFFSET = 1 << _COUNT_BITS - 1
_KEY_SHIFT = _STATE_BITS + _COUNT_BITS
_EMPTY_SLOT = -1


class MergeTransducer:
    """Counts byte-level BPE tokens, given the merges in rank order."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        vocab = {bytes([byte]): byte for byte in range(_NUM_BYTE_VALUES)}
        self._parts: list[tuple[int, int]] = [
            (byte, byte) for byte in range(_NUM_BYTE_VALUES)
        ]
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError("each merge must make a new token from earlier ones")
            pair = vocab[left], vocab[right]
            if not self._stay_apart(*pair):
                raise ValueError(f"the merge of {left!r} and {right!r} can never apply")
            vocab[left + right] = self._merged[pair] = len(self._parts)
            self._parts.append(pair)

        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token_bytes, token_id in vocab.items():
            node = _ROOT
            for byte in token_bytes:
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            self._token_at[node] = token_id
        self._can_grow = {edge >> 8 for edge in self._children}
        self._states = [array("i", (_ROOT, _NO_TOKEN, 0)).tobytes()]
        self.forget(START)

    def __len__(self) -> int:
        """Return the number of transitions compiled so far."""
        return self._compiled

    def forget(self, current_state: int) -> int:
        """Evict all transitions, and all states but start and current. Return the new current id."""
        self._states = [
            self._states[state_id] for state_id in sorted({START, current_state})
        ]
        self._numbers = {state: state_id for state_id, state in enumerate(self._states)}
        self._table = np.full(1 << 16, _EMPTY_SLOT)
        self._compiled = 0
        return len(self._states) - 1

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and the token count deltas."""
        keys = states * (symbols & CONTINUATION_FLAG) + (symbols & 255)
        transitions = self._look_up(keys)
        if (misses := np.flatnonzero(transitions == _EMPTY_SLOT)).size:
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            compiled = np.array([self._compile(key) for key in unique_keys.tolist()])
            transitions[misses] = compiled[inverse]
            self._remember(compiled)
        next_states = transitions >> _COUNT_BITS & (1 << _STATE_BITS) - 1
        return next_states, (transitions & (1 << _COUNT_BITS) - 1) - _COUNT_OFFSET

    def _compile(self, key: int) -> int:
        state, byte = divmod(key, 256)
        if byte in (SPECIAL, PADDING):
            next_state = START
            count_delta = int(byte == SPECIAL)
        else:
            partial_tokens, count_delta = self._advance(
                array("i", self._states[state]), byte
            )
            next_state = self._numbers.setdefault(partial_tokens, len(self._states))
            if next_state == len(self._states):
                self._states.append(partial_tokens)
            if next_state >> _STATE_BITS or abs(count_delta) >= _COUNT_OFFSET:
                raise OverflowError("the transducer has outgrown its table")
        return (
            key << _KEY_SHIFT | next_state << _COUNT_BITS | count_delta + _COUNT_OFFSET
        )

    def _advance(self, state: array, byte: int) -> tuple[bytes, int]:
        """Extend every partial token by one byte. Exactly one of them then ends the encoding."""
        partial_tokens = array("i")
        last_token = None
        count_delta = 0
        fields = iter(state)
        for node, prev_token, tokens_since in zip(fields, fields, fields):
            node = self._children.get(node << 8 | byte)
            if node in self._can_grow:
                partial_tokens.extend((node, prev_token, tokens_since))
            if last_token is None and node in self._token_at:
                if prev_token == _NO_TOKEN or self._stay_apart(
                    prev_token, self._token_at[node]
                ):
                    last_token = self._token_at[node]
                    count_delta = 1 - tokens_since
        for index in range(2, len(partial_tokens), 3):
            partial_tokens[index] += count_delta
        partial_tokens.extend((_ROOT, last_token, 0))
        return partial_tokens.tobytes(), count_delta

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the tokens' boundary by undoing their merges, latest first."""
        merged, parts = self._merged, self._parts
        rank_limit = len(parts)
        while merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_VALUES and right < _NUM_BYTE_VALUES:
                return True
            if left > right:
                rank_limit, left = left, parts[left][1]
            else:
                rank_limit, right = right + 1, parts[right][0]
        return False

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_GAMMA >> 65 - len(self._table).bit_length()
        ).view(np.int64)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        transitions = self._table[slots]
        pending = np.flatnonzero(transitions >> _KEY_SHIFT != keys)
        while (pending := pending[transitions[pending] != _EMPTY_SLOT]).size:
            slots[pending] += 1
            transitions[pending] = self._table.take(slots[pending], mode="wrap")
            pending = pending[transitions[pending] >> _KEY_SHIFT != keys[pending]]
        return transitions

    def _remember(self, transitions: np.ndarray) -> None:
        self._compiled += len(transitions)
        if 3 * self._compiled > len(self._table):
            transitions = np.append(
                self._table[self._table != _EMPTY_SLOT], transitions
            )
            self._table = np.full(1 << (3 * self._compiled).bit_length(), _EMPTY_SLOT)
        slots = self._slots(transitions >> _KEY_SHIFT)
        while transitions.size:
            is_free = self._table[slots] == _EMPTY_SLOT
            self._table[slots[is_free]] = transitions[is_free]
            collided = self._table[slots] != transitions
            transitions = transitions[collided]
            slots = (slots[collided] + 1) % len(self._table)
