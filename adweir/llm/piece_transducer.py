"""Pre-tokenization for byte-level BPE, implemented as a deterministic finite-state transducer.

A piece (pre-token) is an English contraction; a run of letters, digits or other symbols with its
leading space; or whitespace. Some boundaries need one character of lookahead, so a transition can
emit a split before the current character, before the previous one, or both.
"""

from enum import IntEnum
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from adweir.llm.words import translate

# Bytes that never occur in UTF-8 serve as sentinels for special tokens and trailing padding.
SPECIAL, PADDING = 0xFF, 0xFE
CUT_HERE, CUT_BEFORE = 1, 2

# Letters in the contractions 's 't 'm 'd, 're 've and 'll have their own character classes.
CharClass = IntEnum(
    "Kind", "END SPACE WHITE DIGIT SIGN QUOTE LETTER STMD RV E L", start=0
)
State = IntEnum(
    "State", "START SPACE WHITE DIGITS SIGNS QUOTE LETTERS QUOTE_RV QUOTE_L", start=0
)

_LITERAL_CHAR_CLASSES = {
    " ": CharClass.SPACE,
    "'": CharClass.QUOTE,
    "e": CharClass.E,
    "l": CharClass.L,
}
_LITERAL_CHAR_CLASSES |= dict.fromkeys("stmd", CharClass.STMD) | dict.fromkeys(
    "rv", CharClass.RV
)
_RUN_STATES = {
    CharClass.END: State.START,
    CharClass.SPACE: State.SPACE,
    CharClass.WHITE: State.WHITE,
    CharClass.DIGIT: State.DIGITS,
    CharClass.SIGN: State.SIGNS,
    CharClass.QUOTE: State.SIGNS,
}
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, CharClass.STMD): State.START,
    (State.QUOTE, CharClass.RV): State.QUOTE_RV,
    (State.QUOTE, CharClass.L): State.QUOTE_L,
    (State.QUOTE_RV, CharClass.E): State.START,
    (State.QUOTE_L, CharClass.L): State.START,
}


def step(states: np.ndarray, char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Advance each state by one character and return the next states and split flags."""
    transitions = translate(
        states.astype(np.uint8) * np.uint8(16) + char_classes, _build_transition_table()
    )
    return transitions & 15, transitions // 16


def classify_characters(data: np.ndarray, is_lead_byte: np.ndarray) -> np.ndarray:
    """Classify each character in padded UTF-8 data. ``is_lead_byte`` marks character starts."""
    ascii_classes = bytes(_classify_character(chr(byte)) for byte in range(128)).ljust(
        256, bytes([CharClass.END])
    )
    char_classes = translate(data, ascii_classes)
    non_ascii = np.flatnonzero((data > 127) & (data < PADDING))
    utf32_bytes = data[non_ascii].tobytes().decode().encode("utf-32-le")
    code_points, inverse = np.unique(
        np.frombuffer(utf32_bytes, "<u4"), return_inverse=True
    )
    class_lookup = np.array(
        [_classify_character(chr(code)) for code in code_points.tolist()], np.uint8
    )
    char_classes[non_ascii[is_lead_byte[non_ascii]]] = class_lookup[inverse]
    return char_classes[is_lead_byte]


@cache
def _classify_character(character: str) -> CharClass:
    """Classify via the tokenizer library, as Unicode versions disagree on what is a letter."""
    if character in _LITERAL_CHAR_CLASSES:
        return _LITERAL_CHAR_CLASSES[character]
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, char_class in (
        ("a", CharClass.LETTER),
        ("1", CharClass.DIGIT),
        ("!", CharClass.SIGN),
    ):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return CharClass.WHITE


@cache
def _build_transition_table() -> bytes:
    table = bytearray(256)
    for state in State:
        for char_class in CharClass:
            next_state, split_flags = _transition(state, char_class)
            table[16 * state + char_class] = 16 * split_flags + next_state
    return bytes(table)


def _transition(state: State, char_class: CharClass) -> tuple[State, int]:
    run_state = _RUN_STATES.get(char_class, State.LETTERS)
    new_piece_state = State.QUOTE if char_class == CharClass.QUOTE else run_state
    if (state, char_class) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, char_class], 0
    if state == State.QUOTE:
        return _transition(State.SIGNS, char_class)
    if state in (State.QUOTE_RV, State.QUOTE_L):
        next_state, split_flags = _transition(State.LETTERS, char_class)
        return next_state, split_flags | CUT_BEFORE
    if state in (State.SPACE, State.WHITE) and char_class != CharClass.END:
        if char_class in (CharClass.SPACE, CharClass.WHITE):
            return run_state, 0
        return (
            (run_state, CUT_BEFORE)
            if state == State.SPACE
            else (new_piece_state, CUT_BEFORE | CUT_HERE)
        )
    if state == run_state != State.START:
        return run_state, 0
    return new_piece_state, CUT_HERE
