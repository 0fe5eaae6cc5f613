"""Tests that the word automaton finds the same matches as a brute-force search."""

import pickle
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricecast.llm.decontamination import WindowIndex
from pricecast.llm.word_automaton import UNKNOWN, WordAutomaton

PATTERNS = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=5), max_size=8)
TEXTS = st.lists(st.integers(UNKNOWN, 3), max_size=150)


def assert_finds_all_matches(patterns: list[list[int]], text: list[int]) -> None:
    lengths = np.array([len(pattern) for pattern in patterns], int)
    words = np.array([word for pattern in patterns for word in pattern], int)
    automaton, states = WordAutomaton.of(words, np.cumsum(lengths) - lengths, lengths)
    starts, ends, matched_states = (
        array.tolist() for array in automaton.matches(np.array(text, int))
    )
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, states.tolist())
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(starts, ends, matched_states)) == sorted(expected)
    assert ends == sorted(ends)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(PATTERNS, TEXTS)
def test_matches_brute_force_search(patterns, text):
    assert_finds_all_matches(patterns, text)


def test_finds_nested_patterns_across_lane_boundaries():
    rng = random.Random(1)
    text = [rng.randrange(2) for _ in range(3000)]
    patterns = [text[start : start + 1 + start % 10] for start in range(0, 600, 7)]
    assert_finds_all_matches(patterns, text)


def test_serialized_index_size_is_bounded_relative_to_text():
    rng = random.Random(2)
    vocabulary = [f"w{word_id:04}".encode() for word_id in range(5000)]
    items = [
        (str(item_id), b" ".join(rng.choices(vocabulary, k=60)))
        for item_id in range(2000)
    ]
    serialized_size = len(pickle.dumps(WindowIndex.of(items, 10)))
    assert serialized_size < 30 * sum(len(text) for _, text in items)
