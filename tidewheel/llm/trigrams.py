"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012)."""

import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit

_MAX_ALTERNATIVES = 16
# Syntax that Java and Python parse differently: nested or intersected classes, \v, comments.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v|\(\?[a-z]*x")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if `needs_all`) or OR of `parts`, each a lowercase ASCII trigram or a subquery."""

    needs_all: bool
    parts: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        nested = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*nested)

    def holds(self, doc_trigrams: Column) -> Column:
        """Return whether an array of a document's trigrams satisfies the query."""
        predicates = (
            (
                array_contains(doc_trigrams, part)
                if isinstance(part, str)
                else part.holds(doc_trigrams)
            )
            for part in sorted(self.parts, key=str)
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, predicates, lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching `pattern` satisfies once lowercased.

    Returns `MATCH_ALL` if no trigram is required or the pattern uses Java-specific syntax.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


# Analysis result for a subpattern: the small set of exact strings it can match, or else a query.
_MatchInfo = frozenset[str] | TrigramQuery
_EMPTY_MATCH = frozenset({""})


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = (query.parts if query.needs_all else {query} for query in queries)
    return TrigramQuery(True, frozenset().union(*parts))


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else TrigramQuery(False, alternatives)
    )


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    trigrams = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )
    return _or_queries(TrigramQuery(True, parts) for parts in trigrams)


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate exact strings across nodes, flushing them to a query when they cannot extend."""
    required, exact = [], _EMPTY_MATCH
    for node in nodes:
        match_info = _analyze_node(*node)
        if isinstance(match_info, TrigramQuery):
            required += [_as_query(exact), match_info]
            exact = _EMPTY_MATCH
        elif len(exact) * len(match_info) > _MAX_ALTERNATIVES:
            required.append(_as_query(exact))
            exact = match_info
        else:
            exact = frozenset(
                prefix + suffix for prefix in exact for suffix in match_info
            )
    return _and_queries([*required, _as_query(exact)]) if required else exact


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if not any(isinstance(branch, TrigramQuery) for branch in branches):
        exact = frozenset().union(*branches)
        if len(exact) <= _MAX_ALTERNATIVES:
            return exact
    return _or_queries(map(_as_query, branches))


def _analyze_node(opcode: object, value: object) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if value < 128:
            return frozenset({chr(value).lower()})
        case syntax.RANGE if value[1] < 128:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, code)
                    for code in range(value[0], value[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([_EMPTY_MATCH, _analyze_sequence(body)])
            match_info = _analyze_sequence(list(body) * min(min_repeats, 3))
            return (
                match_info if min_repeats == max_repeats <= 3 else _as_query(match_info)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY_MATCH
    return MATCH_ALL
