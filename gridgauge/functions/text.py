"""Text cleaning and normalization."""

import json
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    from_json,
    lit,
    regexp_extract_all,
    substring,
    transform,
    translate,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Missing-value placeholders written by spreadsheets and export tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# No character at or above this code point decomposes to ASCII.
_FIRST_IDEOGRAPHIC_PLANE = 0x20000


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Strings that start and end with a visible ASCII byte skip the trim, which is five times
    slower than that check.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "\x7f") & last_byte.between(b"!", b"\x7f")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_missing(text: Column) -> Column:
    """Return whether the value is null or exactly matches one of ``MISSING_TOKENS``."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def clean(text: Column) -> Column:
    """Convert missing values to null and trim the rest. Whitespace-only values become ``''``."""
    return when(~text.isin(*MISSING_TOKENS), strip(text))


def fold_text(text: Column) -> Column:
    """Fold case and accents: trim, uppercase, decompose (NFKD) and drop non-ASCII characters.

    Spark has no Unicode normalization, but folding applies to each character independently. One
    ``translate`` call handles single-character mappings, and a map handles the rare longer ones.
    """
    source_chars, replacements, expansions = _build_folding_tables()
    translated = translate(strip(text), source_chars, replacements)
    segments = regexp_extract_all(translated, lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    lookup = from_json(lit(expansions), "map<string, string>")
    folded = transform(
        segments,
        lambda segment: when(segment < "\x80", segment).otherwise(lookup[segment]),
    )
    return array_join(folded, "")


@cache
def _build_folding_tables() -> tuple[str, str, str]:
    """Return the two ``translate`` arguments and a JSON object of multi-character mappings."""
    single_char_map, multi_char_map = {}, {}
    for character in map(chr, range(_FIRST_IDEOGRAPHIC_PLANE)):
        decomposed = unicodedata.normalize("NFKD", character.upper())
        if decomposed == character:
            continue
        folded = "".join(filter(str.isascii, decomposed))
        if len(folded) == 1:
            single_char_map[character] = folded
        elif folded:
            multi_char_map[character] = folded
    return (
        "".join(single_char_map),
        "".join(single_char_map.values()),
        json.dumps(multi_char_map),
    )
