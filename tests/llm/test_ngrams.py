import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from octgrove.llm import queries
from octgrove.llm.documents import read_table
from octgrove.llm.ngrams.elias_fano import EliasFano
from octgrove.llm.ngrams.model import NgramModel, train_model
from octgrove.llm.ngrams.trie import COST_STEP, ContextTotals, Trie, build_trie, to_cost
from tests.llm.made_up import (
    ascii_lower,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    words_of,
)


def tokenize_text(text):
    return [*words_of(ascii_lower(text)), None]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.ngrams(text)):
            for start in range(order):
                self.after[context[start:]][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def ngrams(self, text):
        padded = [None] * (self.order - 1) + tokenize_text(text)
        windows = zip(*(padded[n:] for n in range(self.order)))
        return [(window[:-1], window[-1]) for window in windows]

    def backoff(self, context):
        return 0.75 * len(self.after[context]) / self.totals[context]

    def probability(self, context, word):
        discounted_prob = (
            max(self.after[context][word] - 0.75, 0) / self.totals[context]
        )
        if not context:
            return discounted_prob or self.backoff(context)
        return discounted_prob + self.backoff(context) * self.probability(
            context[1:], word
        )

    def cost(self, context, word):
        if context not in self.totals:
            return self.cost(context[1:], word)
        if word in self.after[context] or not context:
            return to_cost(self.probability(context, word))
        return to_cost(self.backoff(context)) + self.cost(context[1:], word)

    def score(self, text):
        return -COST_STEP * sum(self.cost(*ngram) for ngram in self.ngrams(text))


def generate_skewed_text(seed):
    """Generate text in which a single word accounts for about a third of the tokens."""
    rng = random.Random(seed)
    return " ".join(f"W{rng.randrange(rng.choice([1, 8, 400]))}" for _ in range(40))


@pytest.mark.parametrize("top", [1, 50, 10**4, 2**50])
def test_elias_fano_access_and_successor(top):
    rng = np.random.default_rng(0)
    values = np.sort(np.r_[0, rng.integers(0, top, 500), [top // 2] * 200])
    sequence = EliasFano(iter(EliasFano.encode(values)))
    query_values = np.r_[values, values + 1, rng.integers(0, 1000 * top, 500)]
    assert list(sequence[np.arange(len(values))]) == list(values)
    assert list(sequence.successor(query_values)) == list(
        np.searchsorted(values, query_values)
    )


def test_trie_is_compact_and_probabilities_sum_to_one():
    ngrams = np.random.default_rng(0).zipf(1.3, (20_000, 3)) % 1000
    empty_totals = ContextTotals(np.empty((0, 2), int), np.empty(0), np.empty(0))
    serialized = build_trie(
        ngrams, np.ones(len(ngrams)), empty_totals, lambda ids: ids * 0 + 0.001, 0.75
    )
    assert len(serialized) < 8 * len(np.unique(ngrams, axis=0))
    for context in ([1, 1], [1, 999], [998, 997], [5000, 1]):
        query_ngrams = np.column_stack([np.tile(context, (1000, 1)), np.arange(1000)])
        costs = Trie(serialized, 3).costs(query_ngrams, to_cost(np.full(1000, 0.001)))
        assert (10 ** (-COST_STEP * costs)).sum() == pytest.approx(1, rel=0.03)


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 600), (3, 600), (4, 10**6)])
def test_scores_match_reference_model_regardless_of_sharding(
    spark, order, shard_tokens
):
    rows = [(n, generate_skewed_text(n)) for n in range(100)]
    reference = ReferenceModel([text for n, text in rows if n % 5], order)
    is_train = col("doc_id") % 5 != 0
    _, scores = train_model(
        documents(spark, rows), is_train, order, shard_tokens=shard_tokens
    )
    actual = dict(scores.select("doc_id", "score").collect())
    assert actual == {n: reference.score(text) for n, text in rows}


def test_reloaded_model_scores_edge_case_rows(spark, tmp_path):
    texts = [text for _, text in make_edge_case_documents()[:9]]
    train_model(documents(spark, enumerate(texts))).model.save(str(tmp_path))
    scores = NgramModel.load(spark, str(tmp_path)).score(
        documents(spark, make_edge_case_documents())
    )
    reference = ReferenceModel(texts, 2)
    expected = [
        (n, len(tokenize_text(text)), reference.score(text))
        for n, text in make_edge_case_documents()
    ]
    assert collect_row_counts(scores.select("doc_id", "n_tokens", "score")) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_empty_training_set(spark, rows):
    _, scores = train_model(documents(spark, rows), lit(None))
    assert scores.collect() == [(1, False, 3, 0, 0.0, 0.0)] * len(rows)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 10 == 0}
    counts = Counter(
        token for n in texts.keys() - held_out for token in tokenize_text(texts[n])
    )
    total = counts.total()
    actual = queries.language_model_scores(spark, data_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        train_counts = [counts[token] for token in tokenize_text(texts[row.doc_id])]
        baseline_score = sum(
            math.log10((n + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for n in train_counts
        )
        assert row[1:5] == (
            row.doc_id in held_out,
            len(train_counts),
            np.count_nonzero(train_counts),
            total,
        )
        assert row.base_score == pytest.approx(baseline_score, rel=1e-12)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
