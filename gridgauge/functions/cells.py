"""Helpers for locating headers and extracting values when the layout varies between files."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_min,
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_substr,
    transform,
    try_element_at,
    when,
)

from gridgauge.functions.text import fold_text


def contains_all(text: Column, tokens: Iterable[str]) -> Column:
    """Return whether the text contains every token."""
    return reduce(operator.and_, (text.contains(token) for token in tokens))


def row_has_tokens(cells: Column, tokens: Iterable[str]) -> Column:
    """Return whether every token occurs in some cell after case and accent folding."""
    lookaheads = "".join(rf"(?=.*\Q{token}\E)" for token in tokens)
    return fold_text(array_join(cells, "\n")).rlike(rf"(?s)\A{lookaheads}")


def find_header_index(header: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based index of the first matching column name, or null if none matches."""
    return array_min(
        transform(header, lambda name, index: when(predicate(name), index))
    )


def extract_metadata_value(text: Column, key: str) -> Column:
    """Return the trimmed value of the last ``KEY:;value`` line for ``key`` (case-insensitive).

    ``text`` is a single string with LF line endings. Returns null if the key is missing.
    """
    whitespace = r"[\p{IsWhite_Space}&&[^\n]]*"
    pattern = (
        rf"(?dim)^{whitespace}\Q{key}\E{whitespace}:;{whitespace}(.*?){whitespace}$"
    )
    return try_element_at(regexp_extract_all(text, lit(pattern)), lit(-1))


def municipality_code(state_part: Column, local_part: Column) -> Column:
    """Concatenate the first digit sequence of each part, zero-padded to 2 and 5 digits.

    Returns null if either part has no digits.
    """
    return concat(
        _extract_padded_digits(state_part, 2), _extract_padded_digits(local_part, 5)
    )


def _extract_padded_digits(text: Column, width: int) -> Column:
    digits = regexp_substr(text, lit("[0-9]+"))
    return lpad(digits, greatest(length(digits), lit(width)), "0")
