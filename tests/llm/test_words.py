import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridgauge.llm.arrays import chunks
from gridgauge.llm.words import WHITE_SPACE, Words, hash_shingles

TEXTS = st.lists(st.text("aAb\x00é😀 \n", max_size=40), max_size=6)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingles_map_one_to_one_to_hashes(texts, width):
    hashes = hash_shingles(
        Words.of(pa.array(texts, pa.string()), WHITE_SPACE).hashes(), width
    )
    pairs = set()
    for index, text in enumerate(texts):
        words = re.findall("[^ \n]+", text.replace("A", "a"))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles = [tuple(words[start : start + width]) for start in starts]
        pairs.update(zip(shingles, hashes.row(index).tolist(), strict=True))
        assert hashes.tally()[0].sizes[index] == len(set(shingles))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_every_byte_of_long_word_affects_hash():
    words = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(Words.of(pa.array(words), WHITE_SPACE).hashes().values)) == 100


@given(TEXTS, st.integers(1, 900))
@settings(deadline=None)
def test_chunks_contain_each_row_exactly_once(texts, chunk_size):
    parts = [
        texts[row_slice]
        for row_slice in chunks(pa.array(texts, pa.string()), chunk_size)
    ]
    assert all(parts) and sum(parts, []) == texts
