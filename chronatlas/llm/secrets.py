"""Detect and redact credentials with a trigram inverted index, using only built-in functions.

Each rule's pattern is compiled to a Boolean trigram query. The index stores one document bitmap per
trigram and block of 64 document ids, so posting lists are intersected with bitwise operations. Each
pattern runs only on its candidate documents, or on all of them if it has no required trigrams.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    explode_outer,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from chronatlas.llm.documents import materialize_for_join, quoted
from chronatlas.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query


class Rule(NamedTuple):
    """A secret detection rule that finds the leftmost non-overlapping matches of a regex.

    The pattern must never match the empty string. A match whose ``group`` has fewer than
    ``min_length`` characters is dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,60}-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[a-z]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]+"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)

RULES = GENERIC_RULES + FORMAT_RULES

_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"


def build_index(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Index ``trigrams``, with a document bitmap (``holders``) per ``trigram`` and ``block``."""
    trigram_array = array(*map(lit, sorted(trigrams))).cast("array<string>")
    matched = _let(
        lower("text"),
        lambda text: F.filter(trigram_array, lambda gram: text.contains(gram)),
    )
    block, bit = _bitmap_position(col("doc_id"))
    postings = docs.select(
        block.alias("block"), bit.alias("bit"), matched.alias("held")
    )
    # Use explode_outer: with explode, Catalyst would infer a filter that repeats the search.
    postings = postings.select("block", "bit", explode_outer("held").alias("trigram"))
    doc_bitmap = bit_or("bit").alias("holders")
    return (
        postings.filter("trigram IS NOT NULL")
        .groupBy("trigram", "block")
        .agg(doc_bitmap)
    )


def find_candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return each ``block`` that has a candidate, with one bitmap column per named query."""

    def evaluate_query(query: Query | str) -> Column:
        if isinstance(query, str):
            return coalesce(col("postings")[query], lit(0))
        combine = Column.bitwiseAND if query.operator == "AND" else Column.bitwiseOR
        return reduce(combine, map(evaluate_query, sorted(query.operands, key=str)))

    postings = map_from_entries(collect_list(struct("trigram", "holders"))).alias(
        "postings"
    )
    bitmaps = (evaluate_query(query).alias(name) for name, query in queries.items())
    blocks = index.groupBy("block").agg(postings).select("block", *bitmaps)
    return blocks.filter(
        reduce(operator.or_, (col(name) != 0 for name in queries), lit(False))
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``start``, ``rule``, ``end``, ``kind``).

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then
    by rule index, and spans from different rules may overlap. The full text is searched; null or
    empty text has no spans. Rows with duplicate or null ids are each searched, and other columns
    are ignored.
    """
    return _scan(docs.select("doc_id", "text"), rules).select("row.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets with ``marker``, merging overlaps and preserving all rows and columns."""
    scanned = _scan(docs, rules)
    text, spans = col("row.text"), col("spans")
    redacted = when(size(spans) > 0, _replace(text, spans, marker)).otherwise(text)
    return scanned.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _scan(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each input ``row`` as a struct, along with its matched ``spans``."""
    queries = {
        f"rule{n}": build_trigram_query(rule.pattern) for n, rule in enumerate(rules)
    }
    queries = {name: query for name, query in queries.items() if query != MATCH_ALL}
    trigrams = set().union(*(query.trigrams() for query in queries.values()))
    candidates = materialize_for_join(
        find_candidates(build_index(docs, trigrams), queries)
    )

    block, bit = _bitmap_position(col("doc_id"))
    row = struct(*map(quoted, docs.columns)).alias("row")
    df = docs.select(row, block.alias("block"), bit.alias("bit"))
    df = df.join(candidates, "block", "left")
    rule_spans = []
    for rule_idx, rule in enumerate(rules):
        name = f"rule{rule_idx}"
        is_candidate = (
            col(name).bitwiseAND(col("bit")) != 0 if name in queries else lit(True)
        )
        rule_spans.append(
            when(is_candidate, _find_rule_spans(col("row.text"), rule, rule_idx))
        )
    spans = sort_array(
        flatten(array_compact(array(array().cast(_SPANS_SCHEMA), *rule_spans)))
    )
    # Explode a single-element array so that downstream filters do not repeat the search.
    return df.select("row", explode_outer(array(spans)).alias("spans"))


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    numeric_id = coalesce(doc_id.cast("long"), lit(0))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(numeric_id, lit(64)).cast("int")
    )
    return shiftright(numeric_id, 6), bit


def _find_rule_spans(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Compute a rule's spans from the match and gap lengths, or return null if nothing matches."""
    kind = lit(rule.kind)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            _prefix_scan(lengths, operator.add),
            lambda match, end: struct(end - length(match), lit(rule_idx), end, kind),
        )
        captures = regexp_extract_all(text, lit(rule.pattern), rule.group)
        valid_spans = zip_with(
            spans,
            captures,
            lambda span, capture: when(length(capture) >= rule.min_length, span),
        )
        return when(size(matches) > 0, array_compact(valid_spans).cast(_SPANS_SCHEMA))

    return _let(regexp_extract_all(text, lit(rule.pattern), 0), build_spans)


def _replace(text: Column, spans: Column, marker: str) -> Column:
    """Replace ``spans`` with ``marker``, slicing in UTF-32 for constant-time offset lookups."""
    byte_order_mark = lit(bytes.fromhex("0000feff"))

    def join_gaps(utf32: Column) -> Column:
        gap_ends = array_append(spans["start"], length(text))
        gap_starts = array_prepend(_prefix_scan(spans["end"], greatest), 0)

        def extract_gap(start: Column, end: Column) -> Column:
            segment = concat(
                byte_order_mark, substring(utf32, 4 * start + 1, 4 * (end - start))
            )
            return when(start <= end, decode(segment, "UTF-32"))

        return array_join(zip_with(gap_starts, gap_ends, extract_gap), marker)

    return _let(encode(text, "UTF-32"), join_gaps)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling; repeated appends would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(x, get(acc, i - stride))
            ),
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(steps, items, scan_step)

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), body)[0]
