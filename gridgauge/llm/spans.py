"""Column functions for text spans. All run per row in the JVM and need no shuffle.

A span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are zero-based, in code points.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

CONTEXT_CHARS = 40


class SpanPattern(NamedTuple):
    """A Java regex with no zero-length matches. Texts containing none of ``marks`` are skipped."""

    pattern: str
    marks: Sequence[str] = ("",)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def switch_on_kind(kind: Column, cases: Mapping[str, Column]) -> Column:
    """Return the case that matches ``kind`` without evaluating the others."""
    return coalesce(*(when(kind == name, case) for name, case in cases.items()))


def find_matches(text: Column, patterns: Mapping[str, SpanPattern]) -> Column:
    """Return the leftmost non-overlapping matches of each kind, ordered by kind, then position.

    Each match is a span with its ``value`` and the context ``before`` and ``after`` it. Context
    stops at ``CONTEXT_CHARS`` characters or at the adjacent match of the same kind.
    """

    def split_on_pattern(kind: str, span_pattern: SpanPattern) -> Column:
        has_marker = reduce(
            or_, (text.contains(marker) for marker in span_pattern.marks)
        )
        return bind(
            when(has_marker, regexp_extract_all(text, lit(span_pattern.pattern), 0)),
            lambda values: when(
                size(values) > 0,
                struct(
                    lit(kind).alias("kind"),
                    values.alias("values"),
                    split(text, span_pattern.pattern).alias("gaps"),
                ),
            ),
        )

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_span(value: Column, index: Column, gap_offsets: Column) -> Column:
            start = gap_offsets[index] + length(gaps[index])
            return struct(
                parts["kind"].alias("kind"),
                start.alias("start"),
                (start + length(value)).alias("end"),
                value.alias("value"),
                substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[index + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return bind(
            exclusive_scan(segment_lengths, add),
            lambda gap_offsets: transform(
                values, lambda value, i: build_span(value, i, gap_offsets)
            ),
        )

    parts_by_kind = array(
        *(
            split_on_pattern(kind, span_pattern)
            for kind, span_pattern in patterns.items()
        )
    )
    return flatten(
        transform(
            F.filter(parts_by_kind, lambda parts: parts.isNotNull()), locate_matches
        )
    )


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix sum or maximum of an array, starting from 0.

    Appending to an array copies it, so the ``n`` numbers are scanned in blocks of about
    ``sqrt(n)`` elements.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: concat(acc, array(combine(element_at(acc, -1), item))),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 1
        return transform(
            sequence(lit(0), block_size - 1),
            lambda i: F.slice(items, i * block_size + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda b: aggregate(b, lit(0), lambda acc, x: combine(acc, x))
        )
        return bind(
            scan(totals, lit(0)),
            lambda prefixes: transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 1, size(block)),
            ),
        )

    return flatten(bind(bind(numbers, split_into_blocks), scan_blocks))


def sort_spans(spans: Column, kinds: Sequence[str], *keys: str) -> Column:
    """Sort spans by ``keys``, keeping only the ``kind``, ``start`` and ``end`` fields.

    The ``kind`` field sorts in the order given by ``kinds``.
    """

    def with_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)), span["kind"])
        sort_fields = (
            (kind_rank if key == "kind" else span[key]).alias(key) for key in keys
        )
        projected_span = struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        )
        return struct(*sort_fields, projected_span.alias("span"))

    return transform(
        sort_array(transform(spans, with_sort_key)), lambda entry: entry["span"]
    )


def drop_adjacent_duplicates(spans: Column, *keys: str) -> Column:
    """Drop spans that equal the previous span on all of ``keys``."""

    def keys_differ(span: Column, previous: Column) -> Column:
        return reduce(or_, (~span[key].eqNullSafe(previous[key]) for key in keys))

    return bind(
        spans,
        lambda items: F.filter(items, lambda s, i: keys_differ(s, get(items, i - 1))),
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlaps. Spans must be sorted by start."""

    def build_masked_text(
        utf32_bytes: Column, sorted_spans: Column, covered_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Fixed-width UTF-32 is cheap to slice anywhere. Prepend a BOM to keep a leading U+FEFF.
            segment = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def build_masked_segment(span: Column, covered_end: Column) -> Column:
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= covered_end,
                concat(slice_text(covered_end, span["start"]), mask),
            )

        suffix = slice_text(array_max(sorted_spans["end"]), length(text))
        return concat(
            array_join(zip_with(sorted_spans, covered_ends, build_masked_segment), ""),
            suffix,
        )

    def mask_all(sorted_spans: Column) -> Column:
        covered_ends = exclusive_scan(sorted_spans["end"], greatest)
        masked_text = bind(
            encode(text, "UTF-32"),
            lambda utf32_bytes: build_masked_text(
                utf32_bytes, sorted_spans, covered_ends
            ),
        )
        return when(size(sorted_spans) > 0, masked_text).otherwise(text)

    return bind(spans, mask_all)
