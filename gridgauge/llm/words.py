"""Split a chunk of texts into words, and compute 64-bit hashes of words and shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridgauge.llm.arrays import Ragged, mix64, concat_ranges, sizes_to_offsets

# Sets of word separator bytes. Each includes the line feed, which also separates the texts.
LINE_ENDS = b"\n\r"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Byte ranges within ``data``. Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Lowercase ASCII letters and split on runs of separators. Texts must not be null."""
        rows = texts.cast(pa.large_binary()).to_pylist()
        # The padding lets ``hashes`` read eight bytes from any offset within a word.
        data = b"\n".join([b"", *rows, b"\n" * 8]).lower()
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(data.translate(is_word_byte), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        bounds = np.searchsorted(
            starts, sizes_to_offsets([len(row) + 1 for row in rows])
        )
        return cls(data, starts, edges[1::2] - edges[::2], bounds)

    def stems(self, size: int) -> "Words":
        """Truncate each word to its first ``size`` bytes."""
        return self._replace(lengths=np.minimum(self.lengths, size))

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        byte_indices = concat_ranges(self.starts[indices], self.lengths[indices])
        word_bytes = np.frombuffer(self.data, np.uint8)[byte_indices]
        return Ragged.of_sizes(word_bytes, self.lengths[indices]).to_binary()

    def hashes(self) -> Ragged:
        """Hash each word by summing the hashes of its eight-byte parts, and group by text."""
        hashes = self._part_hashes(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_parts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_parts)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_parts), extra_parts)
        extra_hashes = self._part_hashes(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        np.add.at(hashes, word_indices, extra_hashes)
        return Ragged(hashes, self.bounds)

    def _part_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        content = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(content + remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO)


def hash_shingles(hashes: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` consecutive words, in order.

    A shorter text produces a single shingle of all its words; a text with no words produces none.
    """
    sizes = hashes.sizes
    padded_starts = hashes.bounds[:-1] + width * np.arange(len(sizes))
    padded = np.zeros(len(hashes.values) + width * (len(sizes) + 1), np.uint64)
    padded[concat_ranges(padded_starts, sizes)] = hashes.values
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles *= _GOLDEN_RATIO
        shingles += padded[offset : offset + len(shingles)]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return Ragged.of_sizes(
        mix64(shingles[concat_ranges(padded_starts, counts)]), counts
    )
