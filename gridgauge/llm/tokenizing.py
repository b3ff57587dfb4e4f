"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

Words repeat in natural text, and the library spends most of its time re-encoding each occurrence.
Texts are therefore split at boundaries that no token can span, and each worker encodes a distinct
fragment only once. A fragment that is a single plain word needs no further splitting and is passed
directly to the tokenizer's model.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridgauge.errors import SetupError
from gridgauge.llm.arrays import Ragged, chunks

_BATCH_BYTES = 16 * 1024 * 1024
_REMEMBERED_FRAGMENTS = 450_000
_CACHE_BYTES = 8 * 1024 * 1024
_FRAGMENT_BATCH_BYTES = 512 * 1024
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Splitting is enabled only if this text produces the same token ids with and without it.
_PROBE_TEXT = "It's A McTest, ÀßÿÖ  of the 12.5 cuts.\n\nÉté é   ΟΔΟΣ, 漢字 x..., y.\n \tend.\nNew "


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so the file only needs to exist on the driver."""

    shared: Broadcast
    size: int
    takes_fragments: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load and broadcast a tokenizer. Its size depends on the vocabulary, not the corpus."""
        definition = Path(path).read_text("utf-8")
        tokenizer = _build_tokenizer(definition)
        added_token_probes = [
            f"a {token.content} b"
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE_TEXT, *added_token_probes])
        unsplit_ids, split_ids = (
            next(_Encoder(tokenizer, should_split).encode(probes))[1]
            for should_split in (False, True)
        )
        supports_fragments = np.array_equal(unsplit_ids.values, split_ids.values)
        broadcast = spark.sparkContext.broadcast({"definition": definition})
        return cls(broadcast, tokenizer.get_vocab_size(), supports_fragments)

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield sub-batches in order, with the ids of each (non-null) ``text`` plus ``end_id``."""
        for batch in batches:
            for sub_batch in (
                batch[rows] for rows in chunks(batch["text"], _BATCH_BYTES)
            ):
                for rows, ids in self._encoder().encode(sub_batch["text"]):
                    terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
                    yield sub_batch[rows], Ragged.of_sizes(
                        terminated_ids, ids.sizes + 1
                    )

    def _encoder(self) -> "_Encoder":
        """Return the worker's encoder, stored on the broadcast so its cache outlives each task."""
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(
                _build_tokenizer(worker_state["definition"]), self.takes_fragments
            )
        return worker_state["encoder"]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SetupError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def _build_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Encoder:
    """A tokenizer that caches the ids of the first fragments seen, which cover the common ones."""

    def __init__(self, tokenizer: Tokenizer, should_split: bool):
        self.tokenizer = tokenizer
        self.cuts = should_split
        self.seen = pa.array([], pa.binary())
        self.known = Ragged.of_sizes(np.zeros(0, "<u4"), [])

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """Yield (row slice, token ids) for each chunk of texts."""
        slices = chunks(texts)
        fragments, fragment_offsets = zip(
            *(_split_into_fragments(texts[rows], self.cuts) for rows in slices)
        )
        dict_chunks = (
            pa.chunked_array([self.seen, *fragments]).dictionary_encode().chunks
        )
        del fragments
        # The hash table was this worker's largest allocation, and Arrow would retain its memory.
        pa.default_memory_pool().release_unused()
        ids_by_fragment = self._learn(dict_chunks[-1].dictionary)
        for rows, chunk, offsets in zip(
            slices, dict_chunks[-len(slices) :], fragment_offsets
        ):
            ids = ids_by_fragment.take(chunk.indices.to_numpy())
            yield rows, Ragged(ids.values, ids.bounds[offsets])

    def _learn(self, distinct_fragments: pa.Array) -> Ragged:
        """Return each fragment's ids and update the cache. Cached fragments must come first."""
        uncached = distinct_fragments[len(self.seen) :].cast(pa.string())
        is_word = (
            np.asarray(pc.match_substring_regex(uncached, _PLAIN_WORD_PATTERN))
            & self.cuts
        )
        encoded_chunks = [
            *_encode_with_full_pipeline(self.tokenizer, uncached.filter(~is_word)),
            *_encode_words(self.tokenizer, uncached.filter(is_word)),
        ]
        if not encoded_chunks:
            return self.known
        indices = (
            np.where(
                is_word, np.sum(~is_word) + np.cumsum(is_word), np.cumsum(~is_word)
            )
            - 1
        )
        ids, offsets = Ragged.of_sizes(*map(np.concatenate, zip(*encoded_chunks))).take(
            indices
        )
        ids_by_fragment = Ragged(
            np.append(self.known.values, ids),
            np.append(self.known.bounds, len(self.known.values) + offsets[1:]),
        )

        count_within_budget = (
            np.searchsorted(Ragged.of_binary(distinct_fragments).bounds, _CACHE_BYTES)
            - 1
        )
        cache_size = min(count_within_budget, _REMEMBERED_FRAGMENTS)
        self.seen = distinct_fragments[:cache_size]
        self.known = Ragged(
            ids_by_fragment.values[: ids_by_fragment.bounds[cache_size]],
            ids_by_fragment.bounds[: cache_size + 1],
        )
        return ids_by_fragment


def _split_into_fragments(
    texts: pa.Array, should_split: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the fragments (plus a trailing empty one) and each text's offsets into them."""
    data, offsets = Ragged.of_binary(texts)
    is_start = np.zeros(len(data) + 1, bool)
    if should_split and len(data) > 2:
        before_previous = data[:-2]
        previous = data[1:-1]
        current = data[2:]
        is_letter = (data | 0x20) - ord("a") < 26
        # U+00C0 to U+07FF (UTF-8 lead bytes 0xC3 to 0xDF) contains no whitespace.
        after_visible = (previous > 0x20) & (previous < 0x7F) | (
            before_previous > 0xC2
        ) & (before_previous < 0xE0)
        is_start[2:-1] = after_visible & (
            (current == ord(" ")) | (current == ord("\n"))
        )
        is_start[2:-1] |= is_letter[1:-1] & (
            (current == ord(",")) | (current == ord("."))
        )
        is_start[2:-1] |= is_start[1:-2] & (previous == ord("\n")) & is_letter[2:]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return Ragged(data, np.append(starts, len(data))).to_binary(), np.searchsorted(
        starts, offsets
    )


def _encode_with_full_pipeline(
    tokenizer: Tokenizer, fragments: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the concatenated token ids and per-fragment token counts for each chunk."""
    for rows in chunks(fragments, _FRAGMENT_BATCH_BYTES):
        chunk = fragments[rows].to_pylist()
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunk)
        )
        yield np.array(encoding.ids, "<u4"), token_counts


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``_encode_with_full_pipeline``, but preprocess via a per-character lookup table."""

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        if tokenizer.pre_tokenizer is None:
            return text
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    translation_table = [preprocess(chr(code)) for code in range(256)]
    tokenize = tokenizer.model.tokenize
    for rows in chunks(words, _FRAGMENT_BATCH_BYTES):
        tokens = [
            tokenize(word.translate(translation_table))
            for word in words[rows].to_pylist()
        ]
        ids = [token.id for word_tokens in tokens for token in word_tokens]
        yield np.array(ids, "<u4"), np.array(
            [len(word_tokens) for word_tokens in tokens]
        )
