"""Find candidate texts for a regular expression using an inverted trigram index.

Based on Cox, "Regular expression matching with a trigram index", 2012. A trigram is three UTF-8
bytes with A to Z lowercased. Queries may return false positives but never false negatives.
"""

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pinglake.llm.words import to_utf8_buffer

# A subexpression is expanded into literals only if it matches at most this many distinct strings.
_MAX_STRINGS = 32


class TrigramQuery(NamedTuple):
    """A boolean AND or OR over trigrams and nested queries."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        nested = [
            term.trigrams() if isinstance(term, TrigramQuery) else {term}
            for term in self.terms
        ]
        return set().union(*nested)

    def candidates(
        self, postings: Mapping[bytes, np.ndarray], n_texts: int
    ) -> np.ndarray:
        """Return the indices of the texts that satisfy the query. An empty query matches all."""
        posting_lists = [
            (
                term.candidates(postings, n_texts)
                if isinstance(term, TrigramQuery)
                else postings[term]
            )
            for term in self.terms
        ]
        combine = np.intersect1d if self.needs_all else np.union1d
        return (
            reduce(combine, sorted(posting_lists, key=len))
            if posting_lists
            else np.arange(n_texts)
        )


FULL_SCAN = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that matches `pattern`, parsed with `re.ASCII`."""
    return _sequence_query(syntax.parse(pattern, re.ASCII))


def build_postings(
    texts: pa.Array, trigrams: Iterable[bytes]
) -> dict[bytes, np.ndarray]:
    """Map each trigram to its posting list: the sorted indices of the texts that contain it."""
    trigram_codes = {trigram: int.from_bytes(trigram) for trigram in trigrams}
    is_indexed = np.zeros(1 << 24, bool)
    is_indexed[list(trigram_codes.values())] = True
    data, offsets = to_utf8_buffer(texts)
    byte_values = np.frombuffer(data.lower(), np.uint8).astype(np.int32)
    codes = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    positions = np.flatnonzero(is_indexed.take(codes))
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    entries = (codes[positions].astype(np.int64) << 32 | text_ids)[
        positions + 3 <= offsets[text_ids + 1]
    ]
    codes, text_ids = np.divmod(np.unique(entries), 1 << 32)
    return {
        trigram: text_ids[slice(*np.searchsorted(codes, [code, code + 1]))]
        for trigram, code in trigram_codes.items()
    }


def _all_of(terms: Iterable[bytes | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {FULL_SCAN})


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    queries = frozenset(queries)
    return FULL_SCAN if FULL_SCAN in queries else TrigramQuery(False, queries)


def _contains_any_query(strings: set[bytes]) -> TrigramQuery:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _sequence_query(items: Iterable[tuple]) -> TrigramQuery:
    required, literals = [], {b""}
    for item in items:
        strings = _enumerate_strings([item])
        if extended := _concat_product(literals, strings):
            literals = extended
            continue
        required.append(_contains_any_query(literals))
        literals = strings or {b""}
        if not strings and (alternatives := _expand_alternatives(*item, at_least=True)):
            required.append(_any_of(map(_sequence_query, alternatives)))
    return _all_of([*required, _contains_any_query(literals)])


def _concat_product(
    prefixes: set[bytes] | None, suffixes: set[bytes] | None
) -> set[bytes] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= _MAX_STRINGS:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _enumerate_strings(items: Iterable[tuple]) -> set[bytes] | None:
    """Return all strings matched by a sequence of regex items, or None if unknown or too many."""
    matches = {b""}
    for opcode, value in items:
        if opcode is syntax.LITERAL:
            strings = {chr(value).encode().lower()}
        else:
            expansions = [
                _enumerate_strings(alt) for alt in _expand_alternatives(opcode, value)
            ]
            strings = set().union(*expansions) if all(expansions) else None
        matches = _concat_product(matches, strings)
    return matches


def _expand_alternatives(opcode, value, at_least: bool = False) -> list:
    """Return a regex item's alternative sequences (prefixes if `at_least`), or [] if unknown."""
    match opcode:
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return [[]]
        case syntax.BRANCH:
            return value[1]
        case syntax.SUBPATTERN if not value[1] & re.UNICODE:
            return [value[3]]
        case syntax.IN:
            return [[member] for member in value]
        case syntax.RANGE if value[1] - value[0] < _MAX_STRINGS:
            return [[(syntax.LITERAL, code)] for code in range(value[0], value[1] + 1)]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if at_least:
                return [list(body) * min(min_count, 3)]
            return (
                [list(body) * n for n in range(min_count, max_count + 1)]
                if max_count <= 3
                else []
            )
    return []
