"""Transducer-based token counts match those of the reference tokenizer library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adweir.llm import token_counts
from adweir.llm.merge_transducer import MergeTransducer
from adweir.llm.state_scan import scan
from adweir.llm.token_counts import (
    DEFAULT_TOKENIZER,
    count_batch_tokens,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    records,
    create_df,
    with_colliding_columns,
)

FRAGMENTS = [
    *"'stmdrvel aé1½!\n\t\xa0　\x85\x1c\0日😀",
    "  ",
    "ll",
    "<|endoftext|>",
    "<|",
    "-" * 30,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def encoded_lengths(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def counts(path):
    vocabulary = read_vocabulary(path)
    transducer = MergeTransducer(vocabulary.merges)
    return lambda texts: count_batch_tokens(
        transducer, vocabulary.specials, pa.array(texts)
    ).tolist()


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_counts_match_tokenizer_for_arbitrary_text(counts, encoded_lengths, texts):
    assert counts(texts) == encoded_lengths(texts)


def test_counts_match_tokenizer_across_chunk_boundaries(counts, encoded_lengths):
    texts = [
        "b" + "a" * 50_001,
        "x" + "-" * 20_001,
        "abc" * 9_001,
        " " * 9_000 + "x",
        "日本" * 4_000,
    ]
    texts += [
        generate_text(0, 3_000).replace(" ", ""),
        *("y" * size + "'re" for size in range(120, 132)),
    ]

    assert counts(texts) == encoded_lengths(texts)


def test_counts_match_tokenizer_when_transition_cache_resets_mid_word(
    counts, encoded_lengths, monkeypatch
):
    monkeypatch.setattr(token_counts, "_CHUNKS_AT_ONCE", 7)
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 100)
    texts = [generate_text(1, 2_000), "", generate_text(2, 500).replace(" ", "")]

    assert counts(texts) == encoded_lengths(texts)


def test_scan_propagates_state_across_all_chunks():
    def step(states, symbols):
        next_states = (states + symbols) % 5
        return next_states, next_states

    symbols = np.random.default_rng(0).integers(0, 5, (300, 20))
    states = symbols.cumsum().reshape(symbols.shape) % 5

    result = scan(step, symbols.T)

    assert result.entries.tolist() == [0, *states[:-1, -1]]
    assert result.totals.tolist() == states.sum(axis=1).cumsum().tolist()


def test_count_tokens_handles_edge_case_rows(spark, encoded_lengths):
    rows = [(1, None), (2, ""), (None, "It's one."), (3, "twice"), (3, "twice")]
    rows += [(4, "so long " * 400_000)]

    actual = records(
        count_tokens(with_colliding_columns(create_df(spark, rows), "N_TOKENS"))
    )

    assert [row["n_tokens"] for row in actual] == encoded_lengths(
        [text or "" for _, text in rows]
    )
    assert_colliding_columns_preserved(actual)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
