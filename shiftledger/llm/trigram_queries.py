"""Compile a regular expression to a Boolean trigram query that all matches satisfy (Cox, 2012).

Trigrams are lowercase ASCII, so one index serves both case-sensitive and case-insensitive patterns.
Unsupported syntax adds no constraints: a query may give false positives but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_EXPANSIONS = 12

# Syntax that Java and Python interpret differently: nested or intersected character classes,
# the \v and \0 escapes, and the u and x flags.
_AMBIGUOUS_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of `terms` if `needs_all`, otherwise an OR. Each term is a trigram or a subquery."""

    needs_all: bool
    terms: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the prefilter query for `pattern`, or return `MATCH_ALL` if no trigram is required."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _build_sequence_query(sequence: Iterable) -> TrigramQuery:
    """Expand runs of nodes into at most `MAX_EXPANSIONS` literals each, and AND their queries."""
    clauses, run_expansions = [], {""}
    for node in sequence:
        node_expansions = _expand_node(*node)
        if extended := _concat_expansions(run_expansions, node_expansions):
            run_expansions = extended
            continue
        clauses.append(_expansions_to_query(run_expansions))
        run_expansions = node_expansions or {""}
        if not node_expansions:
            clauses.append(_build_node_query(*node))
    return _all_of([*clauses, _expansions_to_query(run_expansions)])


def _build_node_query(opcode, value) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN:
        return _build_sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _any_of([_build_sequence_query(branch) for branch in value[1]])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, _, body = value
        return _build_sequence_query(list(body) * min(min_repeats, 3))
    return MATCH_ALL


def _expand_sequence(sequence: Iterable) -> set[str] | None:
    """Return all strings matching `sequence`, lowercased, or None if too many or unknown."""
    expansions = {""}
    for node in sequence:
        expansions = _concat_expansions(expansions, _expand_node(*node))
    return expansions


def _expand_node(opcode, value) -> set[str] | None:
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, value[1]))
    if opcode is syntax.IN:
        return _union_expansions(_expand_node(*member) for member in value)
    if opcode is syntax.RANGE and value[1] - value[0] < MAX_EXPANSIONS:
        code_points = range(value[0], value[1] + 1)
        return _union_expansions(
            _expand_node(syntax.LITERAL, code_point) for code_point in code_points
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] < MAX_EXPANSIONS:
        min_repeats, max_repeats, body = value
        return _union_expansions(
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return None


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= MAX_EXPANSIONS:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if (
        all(alternatives)
        and len(merged := set().union(*alternatives)) <= MAX_EXPANSIONS
    ):
        return merged
    return None


def _expansions_to_query(expansions: set[str]) -> TrigramQuery:
    def build_literal_query(text: str) -> TrigramQuery:
        return TrigramQuery(
            True, tuple(dict.fromkeys(text[i : i + 3] for i in range(len(text) - 2)))
        )

    return _any_of([build_literal_query(text) for text in sorted(expansions)])


def _all_of(queries: list[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
    return terms[0] if len(terms) == 1 else TrigramQuery(True, terms)


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return queries[0] if len(queries) == 1 else TrigramQuery(False, tuple(queries))
