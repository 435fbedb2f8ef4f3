"""Compile a regular expression into a query for the trigrams any match must contain (Cox, 2012).

Queries apply to lowercased text and use only ASCII trigrams, so they also work for case-insensitive
patterns. They may produce false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# A subpattern that matches more strings than this is not expanded into an exact set.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """An AND of ``terms`` if ``needs_all``, otherwise an OR. A term is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset[str | Query]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = [
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        ]
        return set().union(*trigram_sets)

    def holds_for(self, trigrams: Column) -> Column:
        """Convert the query to a predicate on an array column of trigrams."""
        conditions = [
            (
                F.array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        ]
        return reduce(
            and_ if self.needs_all else or_, conditions, F.lit(self.needs_all)
        )


MATCH_ALL = Query(True, frozenset())

# Analysis result for a subpattern: the exact set of strings it matches, or a query they satisfy.
_MatchInfo = set[str] | Query


def trigram_query(pattern: str) -> Query:
    """Return the pattern's query, or ``MATCH_ALL`` if it needs no trigram or is Java-only syntax."""
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _all_of(queries: Iterable[Query]) -> Query:
    terms = [query.terms if query.needs_all else {query} for query in queries]
    return Query(True, frozenset().union(*terms))


def _any_of(queries: Iterable[Query]) -> Query:
    """OR the queries, dropping redundant branches whose terms are a strict superset of another's."""
    branches = {_all_of([query]) for query in queries}
    minimal = [
        branch
        for branch in branches
        if not any(other.terms < branch.terms for other in branches)
    ]
    return minimal[0] if len(minimal) == 1 else Query(False, frozenset(minimal))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> _MatchInfo:
    """Concatenate the exact sets of adjacent nodes while the result stays within the size limit."""
    required: list[_MatchInfo] = []
    exact_strings = {""}
    for operator, argument in nodes:
        info = _analyze_node(operator.name, argument)
        if isinstance(info, Query):
            required, exact_strings = [*required, exact_strings, info], {""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], info
        else:
            exact_strings = {left + right for left in exact_strings for right in info}
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_node(operator: str, argument: Any) -> _MatchInfo:
    match operator, argument:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
        case "SUBPATTERN", (*_, subpattern):
            return _analyze_sequence(subpattern)
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "IN", members:
            return _analyze_alternation(
                [_analyze_sequence([member]) for member in members]
            )
        case "MAX_REPEAT" | "MIN_REPEAT", (0, 1, subpattern):
            return _analyze_alternation([{""}, _analyze_sequence(subpattern)])
        case "MAX_REPEAT" | "MIN_REPEAT", (min_repeats, _, subpattern):
            return _as_query(_analyze_sequence([*subpattern] * min(min_repeats, 3)))
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        exact_strings = set().union(*branches)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, branches))
