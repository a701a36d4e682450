"""Compile a regular expression to a trigram query that every matching text satisfies (Cox, 2012).

Trigrams are three lowercased ASCII characters. A query may produce false positives, but never
false negatives.
"""

import re
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

_MAX_EXACT_STRINGS = 12
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Java and Python interpret nested character classes, class intersections and \v differently.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v")


class Query(NamedTuple):
    """A Boolean ``AND`` or ``OR`` over trigrams and subqueries."""

    operator: str
    operands: frozenset

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        nested = (o.trigrams() if isinstance(o, Query) else {o} for o in self.operands)
        return set().union(*nested)


MATCH_ALL = Query("AND", frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a pattern's query, or ``MATCH_ALL`` if it requires no trigrams or is unsupported."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _analyze_sequence(nodes: list) -> set[str] | Query:
    """Return the exact strings a node sequence matches if there are few, otherwise a query."""
    exact_strings, required = {""}, []
    for node in nodes:
        result = _analyze_node(*node)
        if isinstance(result, Query):
            required += [_as_query(exact_strings), result]
            exact_strings = {""}
        elif len(exact_strings) * len(result) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
    return (
        _combine("AND", [*required, _as_query(exact_strings)])
        if required
        else exact_strings
    )


def _analyze_node(opcode, argument) -> set[str] | Query:
    if opcode is syntax.LITERAL and argument < 128:
        return {chr(argument).lower()}
    if opcode is syntax.AT:
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.IN:
        return _analyze_alternation([_analyze_node(*member) for member in argument])
    if opcode is syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode in _REPEAT_OPCODES and argument[0] > 0:
        return _as_query(_analyze_sequence([*argument[2]] * min(argument[0], 3)))
    return MATCH_ALL


def _analyze_alternation(branches: list) -> set[str] | Query:
    if any(isinstance(branch, Query) for branch in branches):
        return _combine("OR", map(_as_query, branches))
    return set().union(*branches)


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )
    return _combine("OR", (Query("AND", trigrams) for trigrams in trigram_sets))


def _combine(operator: str, queries) -> Query:
    operands = set(queries)
    if operator == "OR" and MATCH_ALL in operands:
        return MATCH_ALL
    operands.discard(MATCH_ALL)
    return (
        operands.pop() if len(operands) == 1 else Query(operator, frozenset(operands))
    )
