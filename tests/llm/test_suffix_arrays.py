"""Test word splitting and suffix arrays against naive reference implementations."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pinglake.llm.suffix_arrays import (
    search_suffix_array,
    build_lcp_array,
    build_suffix_array,
)
from pinglake.llm.words import NOT_ALPHANUMERIC, iter_batch_slices, split_words
from tests.llm.corpus import plain_words, spaced_words

fuzz_settings = settings(deadline=None, database=None, max_examples=200)
sequences = st.lists(st.integers(0, 2), max_size=150)


@fuzz_settings
@given(st.lists(st.none() | st.text("aB9 \n\x0b.é\x85😀")))
def test_split_words_matches_regex_reference(texts):
    def to_word_lists(words) -> list[list[str]]:
        flat_words = [
            word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
        ]
        return [
            flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]

    batch = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    assert to_word_lists(split_words(batch)) == list(map(spaced_words, texts))
    assert to_word_lists(split_words(batch, NOT_ALPHANUMERIC, True)) == list(
        map(plain_words, texts)
    )


@fuzz_settings
@given(sequences, st.sampled_from([3, 2**20, 2**40]))
def test_suffix_and_lcp_arrays_match_brute_force(sequence, sentinel):
    symbols = [*sequence, sentinel]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    suffix_array = build_suffix_array(np.array(symbols))
    assert [symbols[start:] for start in suffix_array] == suffixes
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == expected_lcp


@fuzz_settings
@given(sequences, st.lists(st.integers(0, 2), min_size=1, max_size=4))
def test_binary_search_finds_all_occurrences(sequence, pattern):
    symbols = np.array([*sequence, 3])
    suffix_array = build_suffix_array(symbols)
    query_args = np.array([*pattern, 1, -1]), np.array([0]), np.array([len(pattern)])
    (low,), (high,) = (
        search_suffix_array(symbols, suffix_array, *query_args, is_upper)
        for is_upper in (False, True)
    )
    expected_starts = [
        start
        for start in range(len(sequence))
        if sequence[start : start + len(pattern)] == pattern
    ]
    assert sorted(suffix_array[low:high]) == expected_starts


def test_batch_slices_cover_all_items_and_split_after_oversized_item():
    sizes = [4, 4, 4, 100, 0, 1]
    assert [
        sizes[batch_slice] for batch_slice in iter_batch_slices(np.array(sizes), 10)
    ] == [[4, 4, 4], [100], [0, 1]]
