"""Train an n-gram language model on a corpus of any size and score documents with it.

The vocabulary and n-grams are never pruned or collected to one machine. The model is a table of
tries, one per bounded-size shard. Document blocks send their distinct n-grams to the shards and
receive costs in response. N-grams are sharded by the last word of their context, so an entire
backoff chain is stored in one trie. To limit skew, n-grams that follow a frequent word are split
across several shards by their predicted word, which does not change any probability.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from octgrove.llm.ngrams import parcels
from octgrove.llm.ngrams.corpus import Block, Corpus, Vocabulary, WordCounts
from octgrove.llm.ngrams.trie import COST_STEP, ContextTotals, Trie, build_trie, to_cost
from octgrove.plans.groups import map_cogroups

_NGRAM_MESSAGE_SCHEMA = "block long, shard long, grams array<binary>, counts binary"
_SCORE_SCHEMA = """doc_id long, learned boolean, n_tokens long, n_known long, unigram_score double,
    score double"""

# Additive smoothing pseudo-count for the baseline unigram score.
_SMOOTHING_COUNT = 0.1
# Limits the n-grams following any one word to 1 / _PIECES_PER_SHARD of a shard.
_PIECES_PER_SHARD = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAM_BATCH_SIZE = 1 << 18


class ModelSettings(NamedTuple):
    order: int
    discount: float
    shard_tokens: int
    n_shards: int


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model, stored as a vocabulary and a ``shard, trie`` table."""

    settings: ModelSettings
    vocabulary: Vocabulary
    tries: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, unigram_score, score`` for every row.

        Text is split on ASCII whitespace, with A-Z lowercased and an end token appended; null or
        blank text has only the end token. ``score`` is the log10 probability of the tokens under
        the model, with all unknown words mapped to one token. ``unigram_score`` is a baseline: the
        log10 probability under unigram counts with add-0.1 smoothing.
        """
        corpus = Corpus.of(docs, lit(False), self.settings.shard_tokens)
        return (
            _NgramShuffle(corpus, self.vocabulary, self.settings)
            .scores(self.tries)
            .drop("learned")
        )

    def save(self, location: str) -> None:
        """Write the model as Parquet tables under ``location``, which must not already exist."""
        self.vocabulary.words.write.parquet(f"{location}/vocabulary")
        self.tries.write.parquet(f"{location}/tries")
        settings_cols = (
            lit(value).alias(name) for name, value in self.settings._asdict().items()
        )
        self.tries.sparkSession.range(1).select(*settings_cols).write.parquet(
            f"{location}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "NgramModel":
        settings = ModelSettings(
            **spark.read.parquet(f"{location}/settings").first().asDict()
        )
        vocabulary = Vocabulary.of(spark.read.parquet(f"{location}/vocabulary"))
        return cls(settings, vocabulary, spark.read.parquet(f"{location}/tries"))


class TrainingResult(NamedTuple):
    """A trained model and the scores of all input rows, where ``learned`` marks the training rows.

    Both are evaluated lazily.
    """

    model: NgramModel
    scores: DataFrame


def train_model(
    docs: DataFrame,
    learn: Column | None = None,
    order: int = 2,
    discount: float = 0.75,
    shard_tokens: int = 1_000_000,
) -> TrainingResult:
    """Train on the rows where ``learn`` is true (all rows by default), including duplicates.

    Probabilities are smoothed by interpolated absolute discounting (Ney et al., 1994), and the mass
    discounted from unigrams is assigned to the unknown word. With no training rows, every word is
    unknown and every score is 0. ``shard_tokens`` controls task size and does not affect results.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be at least 2, and discount between 0 and 1")
    corpus = Corpus.of(docs, lit(True) if learn is None else learn, shard_tokens)
    settings = ModelSettings(
        order, discount, shard_tokens, corpus.n_tokens // shard_tokens + 1
    )
    vocabulary = corpus.vocabulary()
    shuffle = _NgramShuffle(corpus, vocabulary, settings)
    tries = shuffle.tries()
    return TrainingResult(
        NgramModel(settings, vocabulary, tries), shuffle.scores(tries)
    )


class _NgramShuffle:
    """Partitions a corpus's n-grams by shard. Training and scoring reuse the same shuffle."""

    def __init__(self, corpus: Corpus, vocabulary: Vocabulary, settings: ModelSettings):
        self._settings = settings
        self._rules = _ModelContext(settings, vocabulary.counts)
        self._blocks = corpus.with_ids(vocabulary)
        self._sent = self._blocks.mapInArrow(
            partial(_partition_ngrams, self._rules), _NGRAM_MESSAGE_SCHEMA
        )

    def tries(self) -> DataFrame:
        return self._at_shards(
            self._divided_contexts(), _build_shard_trie, "shard long, trie binary"
        )

    def scores(self, tries: DataFrame) -> DataFrame:
        responses = self._at_shards(tries, _look_up_costs, parcels.RESPONSE_SCHEMA)
        blocks_with_costs = parcels.join_responses(self._blocks, responses, "costs")
        return blocks_with_costs.mapInArrow(
            partial(_score_documents, self._rules), _SCORE_SCHEMA
        )

    def _divided_contexts(self) -> DataFrame:
        """Return global totals for contexts split across shards, replicated to each such shard."""
        n_shards = self._settings.n_shards
        keys = ["home", "pieces", *_context_column_names(self._settings.order)]
        schema = ", ".join(f"{name} long" for name in [*keys, "total", "kinds"])
        rules = self._rules
        by_shard = self._sent.repartition(n_shards, "shard").groupBy("shard")
        totals = (
            by_shard.applyInArrow(
                lambda received: _count_split_contexts(rules, received), schema
            )
            .groupBy(*keys)
            .agg(F.sum("total").alias("total"), F.sum("kinds").alias("kinds"))
            .withColumn("piece", expr("explode(sequence(home, home + pieces - 1))"))
        )
        return totals.withColumn("shard", col("piece") % n_shards)

    def _at_shards(self, df: DataFrame, func: Callable, schema: str) -> DataFrame:
        func = partial(func, self._rules)
        n_shards = self._settings.n_shards
        return map_cogroups(self._sent, df, ["shard"], func, schema, n_shards)


@dataclass(frozen=True)
class _ModelContext:
    """Model settings, word counts and sharding rules passed to every task."""

    settings: ModelSettings
    counts: WordCounts

    def unigram(self, ids: np.ndarray) -> np.ndarray:
        if not self.counts.n_words:
            return np.ones(len(ids))
        counts = self.counts.of(ids)
        discount = self.settings.discount
        adjusted_counts = np.where(
            counts > 0, counts - discount, discount * self.counts.n_words
        )
        return adjusted_counts / self.counts.n_tokens

    def home(self, words: np.ndarray) -> np.ndarray:
        """Return the first shard for the n-grams that follow each word."""
        hashes = words.astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(16)
        return hashes.astype(np.int64) % self.settings.n_shards

    def pieces(self, words: np.ndarray) -> np.ndarray:
        """Return the number of shards that the n-grams following each word are split across."""
        n_splits = (
            self.counts.of(words) * _PIECES_PER_SHARD // self.settings.shard_tokens + 1
        )
        return np.minimum(n_splits, self.settings.n_shards)

    def shards(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard of each n-gram. ``ngrams`` must be sorted in ascending order."""
        words, run_lengths = np.unique(ngrams[:, 0], return_counts=True)
        first_shard = np.repeat(self.home(words), run_lengths)
        n_splits = np.repeat(self.pieces(words), run_lengths)
        return (first_shard + ngrams[:, -1] % n_splits) % self.settings.n_shards


def _context_column_names(order: int) -> list[str]:
    return [f"back{n}" for n in range(1, order)]


def _partition_ngrams(
    rules: _ModelContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in parcels.iter_rows(batches):
        ngrams, inverse = Block.read(row).ngrams(rules.settings.order)
        counts = np.bincount(
            inverse[np.repeat(row["learn"], row["lengths"])], minlength=len(ngrams)
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": row["block"],
                    "shard": shard,
                    "grams": parcels.pack_sorted_rows(ngrams[indices]),
                    "counts": parcels.pack_ints(counts[indices]),
                }
                for shard, indices in parcels.group_by_shard(rules.shards(ngrams))
            ]
        )


def _unpack_ngrams(received: pa.Table, order: int) -> tuple[np.ndarray, list[int]]:
    """Return the concatenated n-grams of all messages and the number of n-grams per message."""
    chunks = [*map(parcels.unpack_sorted_rows, received["grams"].to_pylist())]
    return np.concatenate([np.empty((0, order), np.int64), *chunks]), [
        len(chunk) for chunk in chunks
    ]


def _unpack_training_ngrams(
    received: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, _ = _unpack_ngrams(received, order)
    chunks = map(parcels.unpack_ints, received["counts"].to_pylist())
    counts = np.concatenate([np.empty(0, np.int64), *chunks])
    return ngrams[counts > 0], counts[counts > 0]


def _count_split_contexts(rules: _ModelContext, received: pa.Table) -> pa.Table:
    context_cols = _context_column_names(rules.settings.order)
    ngrams, counts = _unpack_training_ngrams(received, rules.settings.order)
    is_split = rules.pieces(ngrams[:, 0]) > 1
    table = pa.table(
        [*ngrams[is_split].T, counts[is_split]], [*context_cols, "word", "n"]
    )
    levels = []
    for length in range(1, len(context_cols) + 1):
        by_context = table.group_by(context_cols[:length], use_threads=False)
        stats = by_context.aggregate([("n", "sum"), ("word", "count_distinct")])
        words = stats[context_cols[0]].to_numpy()
        padding = [np.full(len(stats), -1)] * (len(context_cols) - length)
        keys = [
            rules.home(words),
            rules.pieces(words),
            *stats.select(context_cols[:length]),
            *padding,
        ]
        aggregates = [stats["n_sum"], stats["word_count_distinct"]]
        levels.append(
            pa.table(
                [*keys, *aggregates],
                ["home", "pieces", *context_cols, "total", "kinds"],
            )
        )
    return pa.concat_tables(levels)


def _build_shard_trie(
    rules: _ModelContext, key: tuple, received: pa.Table, divided: pa.Table
) -> pa.Table:
    settings = rules.settings
    contexts = np.column_stack(
        [divided[name].to_numpy() for name in _context_column_names(settings.order)]
    )
    split_totals = ContextTotals(
        contexts, divided["total"].to_numpy(), divided["kinds"].to_numpy()
    )
    ngrams, counts = _unpack_training_ngrams(received, settings.order)
    trie_bytes = build_trie(
        ngrams, counts, split_totals, rules.unigram, settings.discount
    )
    return pa.table({"shard": [key[0].as_py()], "trie": [trie_bytes]})


def _look_up_costs(
    rules: _ModelContext, received: pa.Table, tries: pa.Table
) -> pa.Table:
    ngrams, lengths = _unpack_ngrams(received, rules.settings.order)
    costs = to_cost(rules.unigram(ngrams[:, -1]))
    for trie_bytes in tries["trie"].to_pylist():
        trie = Trie(trie_bytes, rules.settings.order)
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            batch_slice = slice(start, start + _NGRAM_BATCH_SIZE)
            costs[batch_slice] = trie.costs(ngrams[batch_slice], costs[batch_slice])
    return parcels.build_responses(received, lengths, costs)


def _score_documents(
    rules: _ModelContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    smoothed_total = rules.counts.n_tokens + _SMOOTHING_COUNT * (
        rules.counts.n_words + 1
    )
    for row in parcels.iter_rows(batches):
        block = Block.read(row)
        ngrams, inverse = block.ngrams(rules.settings.order)
        costs = parcels.restore_request_order(row["costs"], rules.shards(ngrams))
        counts = rules.counts.of(block.word_ids)
        starts = block.starts()
        unigram_log_probs = np.log10((counts + _SMOOTHING_COUNT) / smoothed_total)
        scores = {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "learned": row["learn"],
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(np.sign(counts)[block.tokens], starts),
            "unigram_score": np.add.reduceat(unigram_log_probs[block.tokens], starts),
            "score": -np.add.reduceat(costs[inverse], starts) * COST_STEP,
        }
        yield pa.record_batch(scores)
