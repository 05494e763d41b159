"""Tokenize a corpus into blocks and build its vocabulary, with ids in descending frequency order."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
)

from octgrove.llm.documents import sanitize_text
from octgrove.llm.ngrams import parcels
from octgrove.llm.words import Words, slice_batches
from octgrove.plans.checkpoints import materialize_with_metrics
from octgrove.plans.groups import map_cogroups
from octgrove.plans.ranking import global_rank

# End-of-text token, also used to pad the initial context. Words never contain a space.
END = " "

_BLOCK_SCHEMA = """doc_ids array<long>, learn array<boolean>, lengths array<long>, words binary,
    tokens binary, n_words long, n_tokens long"""
_WORD_MESSAGE_SCHEMA = "block long, shard long, words binary, counts binary"


class WordCounts(NamedTuple):
    """Run-length encoded word counts, indexed by word id.

    ``N`` tokens have at most ``sqrt(2 N)`` distinct counts, so the arrays are always small.
    The last entry is the id shared by all unknown words, with a count of 0.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def n_words(self) -> int:
        return int(self.first_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]


@dataclass(frozen=True)
class Vocabulary:
    """A ``word, id, count`` table and a lookup of its counts by word id."""

    words: DataFrame
    counts: WordCounts

    @classmethod
    def of(cls, words: DataFrame) -> "Vocabulary":
        histogram = words.groupBy("count").agg(count("*").alias("n")).toArrow()
        histogram = histogram.sort_by([("count", "descending")])
        first_ids = np.cumsum(np.insert(histogram["n"].to_numpy(), 0, 0))
        return cls(
            words, WordCounts(first_ids, np.append(histogram["count"].to_numpy(), 0))
        )


@dataclass(frozen=True)
class Corpus:
    """Blocks of documents, with tokens dictionary-encoded against each block's distinct words."""

    blocks: DataFrame
    n_tokens: int
    word_shards: int

    @classmethod
    def of(cls, docs: DataFrame, learn: Column, shard_tokens: int) -> "Corpus":
        """Tokenize ``doc_id, text`` rows. Only rows where ``learn`` is true are used for training."""
        doc_id = col("doc_id").cast("long")
        is_training = coalesce(learn, lit(False))
        rows = docs.select(
            doc_id.alias("doc_id"), is_training.alias("learn"), sanitize_text()
        )
        # At roughly eight bytes per word, a block has about as many tokens as a shard.
        blocks = rows.mapInArrow(partial(_to_blocks, 8 * shard_tokens), _BLOCK_SCHEMA)
        blocks, metrics = materialize_with_metrics(
            blocks.withColumn("block", monotonically_increasing_id()),
            words="coalesce(sum(n_words), 0)",
            tokens="coalesce(sum(n_tokens), 0)",
        )
        return cls(blocks, metrics["tokens"], 2 * metrics["words"] // shard_tokens + 1)

    def vocabulary(self) -> Vocabulary:
        """Count the words in the training rows and assign ids in descending frequency order."""
        by_shard = (
            self._word_parcels().repartition(self.word_shards, "shard").groupBy("shard")
        )
        word_counts = by_shard.applyInArrow(_count_words, "word string, count long")
        ranked = global_rank(
            word_counts.selectExpr("*", "-count AS rarity"), ["rarity", "word"], "id"
        )
        return Vocabulary.of(ranked.rows.drop("rarity"))

    def with_ids(self, vocabulary: Vocabulary) -> DataFrame:
        """Return the blocks with the columns ``Block.read`` needs to map words to vocabulary ids."""
        shard = (crc32(col("word").cast("binary")) % self.word_shards).alias("shard")
        responses = map_cogroups(
            self._word_parcels().drop("counts"),
            vocabulary.words.select(shard, "word", "id"),
            ["shard"],
            partial(_look_up_words, vocabulary.counts.n_words),
            parcels.RESPONSE_SCHEMA,
            self.word_shards,
        )
        return parcels.join_responses(self.blocks, responses, "ids").withColumn(
            "word_shards", lit(self.word_shards)
        )

    def _word_parcels(self) -> DataFrame:
        return self.blocks.mapInArrow(
            partial(_word_parcels, self.word_shards), _WORD_MESSAGE_SCHEMA
        )


class Block(NamedTuple):
    """The concatenated tokens of a block's documents, as indices into its sorted word ids."""

    word_ids: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def read(cls, row: dict) -> "Block":
        shards = _assign_word_shards(
            parcels.unpack_words(row["words"]), row["word_shards"]
        )
        ids = parcels.restore_request_order(row["ids"], shards)
        word_ids, inverse = np.unique(ids, return_inverse=True)
        return cls(
            word_ids,
            inverse[parcels.unpack_ints(row["tokens"])],
            np.array(row["lengths"]),
        )

    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams and the index of the n-gram ending at each token."""
        positions = np.arange(len(self.tokens)) - np.repeat(self.starts(), self.lengths)
        n_ids = len(self.word_ids)
        end_token = self.tokens[-1]
        ngrams, inverse = np.empty((1, 0), np.int64), 0
        for lag in [*range(1, order), 0]:
            words = np.where(positions >= lag, np.roll(self.tokens, lag), end_token)
            keys, inverse = np.unique(inverse * n_ids + words, return_inverse=True)
            ngrams = np.column_stack(
                [ngrams[keys // n_ids], self.word_ids[keys % n_ids]]
            )
        return ngrams, inverse


def _to_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, block_bytes):
        words = Words.of(pc.ascii_lower(batch["text"]))
        tokens = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
        distinct_words = pa.concat_arrays(
            [words.vocabulary, pa.array([END], words.vocabulary.type)]
        )
        # Give frequent words the smallest indices to improve compression.
        by_frequency = np.argsort(-np.bincount(tokens), kind="stable")
        block = {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "learn": pa.ListArray.from_arrays([0, len(batch)], batch["learn"]),
            "lengths": [words.lengths() + 1],
            "words": [parcels.pack_words(distinct_words.take(by_frequency))],
            "tokens": [parcels.pack_ints(np.argsort(by_frequency)[tokens])],
            "n_words": [len(distinct_words)],
            "n_tokens": [len(tokens)],
        }
        yield pa.record_batch(block)


def _assign_word_shards(words: pa.Array, n_shards: int) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(word_bytes)) % n_shards
    )


def _word_parcels(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in parcels.iter_rows(batches):
        words = parcels.unpack_words(row["words"])
        training_tokens = parcels.unpack_ints(row["tokens"])[
            np.repeat(row["learn"], row["lengths"])
        ]
        counts = np.bincount(training_tokens, minlength=len(words))
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": row["block"],
                    "shard": shard,
                    "words": parcels.pack_words(words.take(indices)),
                    "counts": parcels.pack_ints(counts[indices]),
                }
                for shard, indices in parcels.group_by_shard(
                    _assign_word_shards(words, n_shards)
                )
            ]
        )


def _count_words(received: pa.Table) -> pa.Table:
    words = pa.chunked_array(map(parcels.unpack_words, received["words"].to_pylist()))
    counts = pa.chunked_array(map(parcels.unpack_ints, received["counts"].to_pylist()))
    by_word = pa.table({"word": words, "n": counts}).group_by("word", use_threads=False)
    totals = by_word.aggregate([("n", "sum")]).rename_columns(["word", "count"])
    return totals.filter(pc.greater(totals["count"], 0))


def _look_up_words(unknown: int, received: pa.Table, vocabulary: pa.Table) -> pa.Table:
    requests = [*map(parcels.unpack_words, received["words"].to_pylist())]
    indices = pc.index_in(
        pa.chunked_array(requests, pa.string()), vocabulary["word"].cast(pa.string())
    )
    ids = vocabulary["id"].take(indices).fill_null(unknown).to_numpy()
    return parcels.build_responses(received, [len(words) for words in requests], ids)
