"""Find and replace text spans using only built-in Spark functions.

A span is a struct `(start, rank, end, kind, value)`. Positions are zero-based code point offsets
and `end` is exclusive. Sorting spans orders them by start and then by the rank of their rule.
"""

from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
)

_SCAN_BLOCK_SIZE = 128


class RegexRule(NamedTuple):
    """A rule that selects the leftmost non-overlapping matches of `pattern` that pass `accepts`.

    `clue` is a substring that every match must contain; texts without it skip the regex search.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)
    clue: str = ""


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is used inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def part(values: Column, start: Column, end: Column) -> Column:
    """Return `values[start:end]`. Avoids `slice`, which copies the whole array inside a loop."""
    elements = transform(sequence(start, end - 1), lambda i: get(values, i))
    return when(start < end, elements).otherwise(array())


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def find_spans(text: Column, rules: Sequence[RegexRule]) -> Column:
    """Return the sorted spans matched by all rules, ranking each rule by its index in `rules`."""
    return sort_array(
        concat(*(find(text, rule, rank) for rank, rule in enumerate(rules)))
    )


def find(text: Column, rule: RegexRule, rank: int = 0) -> Column:
    """Return the spans matched by one rule, deriving offsets from match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, F.size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(matches, prefix_scan(offset_deltas, add), make_span).cast(
            SPANS_TYPE
        )
        accepted = F.filter(spans, lambda span: rule.accepts(span["value"]))
        return when(exists(matches, lambda value: rule.accepts(value)), accepted)

    def make_span(value: Column, end: Column) -> Column:
        return struct(end - length(value), lit(rank), end, lit(rule.kind), value)

    matched_spans = bind_once(
        regexp_extract_all(text, lit(rule.pattern), 0), locate_matches
    )
    return coalesce(when(text.contains(rule.clue), matched_spans), empty_spans())


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of a non-empty integer array with `combine`, starting from 0.

    Appending to an array copies it, so the scan is computed in small blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        """Return `initial` followed by the running totals."""
        return aggregate(
            values,
            array(initial).cast("array<int>"),
            lambda acc, value: concat(acc, array(combine(element_at(acc, -1), value))),
        )

    def split_into_blocks(values: Column) -> Column:
        size = F.size(values)
        starts = sequence(lit(0), size - 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            starts,
            lambda start: part(values, start, least(start + _SCAN_BLOCK_SIZE, size)),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        initial_values = F.slice(scan(block_totals, lit(0)), 1, F.size(blocks))
        scans = zip_with(
            blocks,
            initial_values,
            lambda block, initial: F.slice(scan(block, initial), 2, _SCAN_BLOCK_SIZE),
        )
        return flatten(scans)

    return bind_once(bind_once(numbers, split_into_blocks), scan_blocks)


def rewrite(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text`. Spans must be sorted; overlapping spans are replaced as one."""

    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(part(chars, start, end), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = substring(prev_end, span["start"])
            return when(prev_end <= span["start"], concat(prefix, replacement(span)))

        suffix = substring(element_at(max_ends, -1), F.size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    running_max_ends = prefix_scan(spans["end"], greatest)
    rewritten = bind_once(
        split(text, ""),
        lambda chars: bind_once(
            running_max_ends, lambda ends: rebuild_text(chars, ends)
        ),
    )
    return when(F.size(spans) > 0, rewritten).otherwise(text)


def listing(spans: Column) -> Column:
    """Format the spans as a comma-separated string of `kind:start:end` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))
