"""Utilities for processing text batches as NumPy arrays of bytes or dictionary-encoded words."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from octgrove.llm.documents import sanitize_text

SLICE_BYTES = 2 << 20

# Matches the seed of Spark's built-in xxhash64.
_HASH_SEED = 42
_TERM_SEPARATOR_PATTERN = r"[^\pL\pN\pM]+"


class Words(NamedTuple):
    """A batch of tokenized, dictionary-encoded texts.

    The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def terms_of(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric terms."""
        words = cls.of(texts)
        lowercased = pc.utf8_lower(words.vocabulary)
        terms = cls.of_lists(
            pc.split_pattern_regex(lowercased, _TERM_SEPARATOR_PATTERN)
        )
        term_ids_per_word = pa.LargeListArray.from_arrays(
            terms.offsets, terms.ids
        ).take(words.ids)
        offsets = term_ids_per_word.offsets.to_numpy()[words.offsets]
        return cls(term_ids_per_word.values.to_numpy(), terms.vocabulary, offsets)

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one list of tokens per text, dropping empty strings."""
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = pc.dictionary_encode(
            tokens if non_empty.all() else tokens.filter(non_empty)
        )
        offsets = prefix_sums(non_empty)[token_lists.offsets.to_numpy()]
        return cls(encoded.indices.to_numpy(), encoded.dictionary, offsets)

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the text index of each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one integer per word occurrence) by text."""
        return np.diff(prefix_sums(values)[self.offsets])

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word id and count of each distinct (text, word) pair."""
        stride = max(1, len(self.vocabulary))
        pair_keys, counts = np.unique(
            self.owners() * stride + self.ids, return_counts=True
        )
        return *np.divmod(pair_keys, stride), counts


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of an integer array, with a leading zero."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets in that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def xxh64(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = map(xxhash.xxh64_intdigest, byte_strings, itertools.repeat(_HASH_SEED))
    return np.fromiter(digests, np.uint64, len(byte_strings))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of about ``slice_bytes`` or less, to bound worker memory.

    Individual texts are never split. Workers are reused across tasks, so unused Arrow memory is
    released after the last slice.
    """
    offsets = prefix_sums(pc.binary_length(texts).to_numpy())
    byte_boundaries = np.linspace(0, offsets[-1], offsets[-1] // slice_bytes + 2)[:-1]
    starts = np.unique([*np.searchsorted(offsets, byte_boundaries), len(texts)])
    yield from itertools.starmap(slice, itertools.pairwise(starts.tolist()))
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], slice_bytes)
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    column: str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a text column, sanitized to contain no nulls."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return arrow_udf(apply_to_slices, return_type)(sanitize_text(column))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
