"""An inverted index of byte trigrams, with Boolean queries derived from regular expressions.

Both the index and the queries lowercase A-Z, so one index serves case-sensitive and case-insensitive
patterns. Patterns are parsed with ``re.ASCII``. Queries may produce false positives but never false
negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicpanel.llm.batches import sorted_distinct, texts_to_bytes

# Subpatterns that can match more than this many strings are not expanded.
_MAX_EXPANSIONS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    parts: frozenset[bytes | TrigramQuery]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return {
            trigram
            for part in self.parts
            for trigram in (
                part.trigrams() if isinstance(part, TrigramQuery) else [part]
            )
        }


MATCH_ALL = TrigramQuery(True, frozenset())


class TrigramIndex:
    """Inverted index over a batch of texts, mapping each requested trigram to a sorted posting list of row indices."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self._texts = len(texts)
        data, offsets = texts_to_bytes(pc.ascii_lower(texts))
        data_int32 = data.astype(np.int32)
        codes = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]
        is_requested = np.zeros(1 << 24, bool)
        is_requested[[int.from_bytes(trigram) for trigram in trigrams]] = True
        positions = np.flatnonzero(is_requested[codes])
        row_indices = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = positions + 3 <= offsets[row_indices + 1]
        entries = sorted_distinct(
            codes[positions[in_bounds]].astype(np.int64) << 32 | row_indices[in_bounds]
        )
        self._codes = entries >> 32
        self._holders = entries & 0xFFFFFFFF

    def postings(self, trigram: bytes) -> np.ndarray:
        """Return the row indices of the texts containing the trigram."""
        code = int.from_bytes(trigram)
        return self._holders[slice(*np.searchsorted(self._codes, [code, code + 1]))]

    def search(self, query: TrigramQuery) -> np.ndarray:
        """Return the row indices matching the query, intersecting the shortest posting lists first."""
        if query == MATCH_ALL:
            return np.arange(self._texts)
        posting_lists = (
            self.search(part) if isinstance(part, TrigramQuery) else self.postings(part)
            for part in query.parts
        )
        return reduce(
            np.intersect1d if query.needs_all else np.union1d,
            sorted(posting_lists, key=len),
        )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching the pattern satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _sequence_query(syntax.parse(pattern, re.ASCII))


def _sequence_query(sequence: Sequence[tuple]) -> TrigramQuery:
    """Build a query by expanding each run of simple items into literals and recursing into the remaining items."""
    clauses, run_expansions = [], {b""}
    for item in sequence:
        item_expansions = _expand_item(*item)
        if extended := _concat_expansions(run_expansions, item_expansions):
            run_expansions = extended
        else:
            clauses += [
                _match_any_string(run_expansions),
                MATCH_ALL if item_expansions else _nested_query(*item),
            ]
            run_expansions = item_expansions or {b""}
    return _all([*clauses, _match_any_string(run_expansions)])


def _nested_query(opcode, argument) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
        return _sequence_query(argument[3])
    if opcode is syntax.BRANCH:
        return _match_any_query([_sequence_query(branch) for branch in argument[1]])
    if opcode in _REPEATS and argument[0] > 0:
        return _sequence_query(argument[2])
    return MATCH_ALL


def _expand_item(opcode, argument) -> set[bytes] | None:
    """Return all strings a pattern item can match, or None if there are too many or they cannot be determined."""
    if opcode is syntax.LITERAL:
        return {chr(argument).encode(errors="surrogatepass").lower()}
    if opcode in _ZERO_WIDTH:
        return {b""}
    if opcode is syntax.IN:
        branches = [[member] for member in argument]
    elif opcode is syntax.BRANCH:
        branches = argument[1]
    elif opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
        branches = [argument[3]]
    elif opcode in _REPEATS and argument[1] <= _MAX_EXPANSIONS:
        branches = [
            list(argument[2]) * repeat_count
            for repeat_count in range(argument[0], argument[1] + 1)
        ]
    else:
        return None
    expansions = [
        reduce(_concat_expansions, (_expand_item(*item) for item in branch), {b""})
        for branch in branches
    ]
    return (
        _concat_expansions({b""}, set().union(*expansions)) if all(expansions) else None
    )


def _concat_expansions(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if heads and tails and len(heads) * len(tails) <= _MAX_EXPANSIONS:
        return {head + tail for head in heads for tail in tails}
    return None


def _match_any_string(strings: set[bytes]) -> TrigramQuery:
    return _match_any_query(
        [
            TrigramQuery(
                True, frozenset(string[i : i + 3] for i in range(len(string) - 2))
            )
            for string in strings
        ]
    )


def _all(queries: list[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset(
            part
            for query in queries
            for part in (query.parts if query.needs_all else [query])
        ),
    )


def _match_any_query(queries: list[TrigramQuery]) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return queries[0] if len(queries) == 1 else TrigramQuery(False, frozenset(queries))
