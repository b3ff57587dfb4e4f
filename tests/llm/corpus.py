"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "spans score label node root group row place kept rows length offset part text_hash digest "
    "kind start end piece salt number fingerprint width"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "😀 é 漢字   İ ß",
    "﻿mark",
    "y" * 100_000,
]

_SYLLABLES = "ba co de fi gu ha jo ki lu me no pa qui ro su ta vé wo xa zü".split()


def generate_text(seed, num_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        syllables = rng.choices(_SYLLABLES, k=rng.randint(1, 4))
        return "".join(syllables) + rng.choice([""] * 8 + [",", "."])

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
        }
    )
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def sorted_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)
