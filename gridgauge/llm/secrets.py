"""Finding credentials by fixed rules and by sliding-window entropy, in built-in functions only."""

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    get,
    instr,
    length,
    lit,
    regexp_extract,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
)

from gridgauge.llm import spans
from gridgauge.llm.spans import SpanPattern, bind
from gridgauge.llm.tables import select_id_and_text


class CharacterClass(NamedTuple):
    """An alphabet of keys, and the share of its greatest possible entropy that looks random."""

    pattern: str
    share: float

    @property
    def alphabet(self) -> str:
        """The characters of the class."""
        return "".join(re.findall(self.pattern, string.printable))


WINDOW_CHARS = 20
CHARACTER_CLASSES = {
    "base16": CharacterClass("[0-9a-fA-F]", 0.68),
    "base64": CharacterClass("[a-zA-Z0-9+/_-]", 0.87),
}

# Strings that have high entropy and are no secrets. A pattern may match anywhere in a candidate.
ALLOW_LIST = (
    r"^[0-9_/+-]++$",
    r"^(?:[A-Z]?+[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]{1,4}+(?![A-Za-z0-9])|[_/+-])++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|abcdefgh|01234567|12345678",
)

_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]+)"""
)
_RULES = {
    "assign": SpanPattern(_ASSIGNMENT_PATTERN, marks=":="),
    "access": SpanPattern("AKIA[A-Z0-9]{12,}", marks=["AKIA"]),
    "hex": SpanPattern("[0-9a-f]{32,}"),
}
RULE_KINDS = tuple(_RULES)
KINDS = (*RULE_KINDS, "entropy")

# Sums of logarithms are kept as whole multiples of this, so that no error builds up on the way.
_FIXED_POINT_UNIT = 2.0**-32
_CHUNK_CHARS = 1000


def find_secrets(
    documents: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = WINDOW_CHARS,
) -> DataFrame:
    """Per row, ``doc_id`` and the ``spans`` of ``secret_spans``; none for a null or empty text."""
    found = secret_spans(col("text"), allow_list, window)
    return select_id_and_text(documents).select("doc_id", found.alias("spans"))


def secret_spans(
    text: Column, allow_list: Sequence[str] = ALLOW_LIST, window: int = WINDOW_CHARS
) -> Column:
    """The likely secrets of a whole text, by start and then by the order of ``KINDS``.

    - ``assign``: a name such as ``token``, through the 8 or more characters assigned to it
    - ``access``: a cloud access key id
    - ``hex``: 32 or more lower-case hexadecimal digits
    - ``entropy``: a run of one character class in which some window looks random

    The allow-list suppresses only the last kind. By default it passes numbers, strings of words
    such as identifiers and paths, UUIDs and placeholders.
    """
    runs = {
        name: SpanPattern(f"{kind.pattern}{{{window},}}")
        for name, kind in CHARACTER_CLASSES.items()
    }

    def holds(match: Column) -> Column:
        assigned = regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 1)
        return (match["kind"] != "assign") | (length(assigned) >= 8)

    def looks_random(run: Column) -> Column:
        tests = {
            name: _has_high_entropy_window(run["value"], kind, window)
            for name, kind in CHARACTER_CLASSES.items()
        }
        allowed = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        return ~run["value"].rlike(allowed) & spans.switch_on_kind(run["kind"], tests)

    random_runs = F.filter(spans.find_matches(text, runs), looks_random)
    found = concat(
        F.filter(spans.find_matches(text, _RULES), holds),
        transform(random_runs, lambda run: run.withField("kind", lit("entropy"))),
    )
    order = ("start", "kind", "end")
    return spans.drop_adjacent_duplicates(
        spans.sort_spans(found, KINDS, *order), *order
    )


def _has_high_entropy_window(run: Column, kind: CharacterClass, window: int) -> Column:
    """A long run is scanned in overlapping stretches, so that memory does not grow with it."""
    least = kind.share * math.log2(min(window, len(kind.alphabet)))

    def scan(content: Column) -> Column:
        def is_random(start: Column) -> Column:
            stretch = substring(content, start, _CHUNK_CHARS + window - 1).cast(
                "string"
            )
            return max_window_entropy(stretch, kind.alphabet, window) >= least

        starts = sequence(lit(1), length(content) - window + 1, lit(_CHUNK_CHARS))
        return exists(starts, is_random)

    return bind(run.cast("binary"), scan)


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """The greatest Shannon entropy, in bits, of any window of a string over the alphabet.

    With counts ``c``, a window's entropy is ``log2(window) - sum(c * log2(c)) / window``. A step
    changes the counts of two characters only, and the sum is updated from those. The result is
    null for a string shorter than the window.
    """
    terms = [
        round(count * math.log2(max(count, 1)) / _FIXED_POINT_UNIT)
        for count in range(window + 1)
    ]
    rise = lit([terms[count + 1] - terms[count] for count in range(window)])

    def moves(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("enters"),
                coalesce(get(codes, i - window), lit(-1)).alias("leaves"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    def slide(state: Column, move: Column) -> Column:
        counts = state["counts"]
        enters = move["enters"]
        leaves = move["leaves"]
        fall = when(leaves >= 0, rise[counts[leaves] - 1]).otherwise(0)
        total = (
            state["total"]
            - fall
            + rise[counts[enters] - (enters == leaves).cast("int")]
        )

        def recounted(count: Column, code: Column) -> Column:
            return count + (code == enters).cast("int") - (code == leaves).cast("int")

        return struct(
            transform(counts, recounted).alias("counts"),
            total.alias("total"),
            when(move["is_full"], F.least(state["least"], total)).alias("least"),
        )

    empty = struct(
        array_repeat(lit(0), len(alphabet)).alias("counts"),
        lit(0).cast("long").alias("total"),
        lit(None).cast("long").alias("least"),
    )
    codes = transform(split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1)
    least = aggregate(bind(codes, moves), empty, slide)["least"]
    return math.log2(window) - least * (_FIXED_POINT_UNIT / window)
