"""Toxicity classification using a classifier chain (Read et al., 2011).

One sparse logistic regression model per category is applied in sequence. Each takes the text
features and the probabilities of the preceding categories as input. Training uses out-of-fold
probabilities, so that downstream models learn how reliable they are on unseen documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from octgrove.llm.documents import sanitize_text
from octgrove.llm.logistic import SparseFeature, fit_logistic, sigmoid
from octgrove.llm.words import (
    Words,
    slice_batches,
    apply_text_udf,
    prefix_sums,
    to_struct_array,
)
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize_with_metrics,
)
from octgrove.plans.joins import hint_shuffle_hash

# Keywords used to assign categories to texts that are already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

# Word prefixes of these lengths approximate stems, so that unseen inflections still match.
_STEM_LENGTHS = (4, 5)
# Critical value of the likelihood-ratio test at p = 0.005.
_MIN_TEST_STATISTIC = 7.88
# Common words with a lower odds ratio would make the feature matrix denser for little benefit.
_MIN_ODDS_RATIO = 2
# Longer words are represented only by their stems, which bounds the model size.
_MAX_FEATURE_LENGTH = 100


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: each category's bias, feature weights and weights for earlier categories."""

    categories: tuple[str, ...]
    features: tuple[str, ...]
    biases: tuple[float, ...]
    feature_weights: tuple[np.ndarray, ...]
    chain_weights: tuple[np.ndarray, ...]

    def probabilities(self) -> Column:
        """Return a struct of per-category probabilities for the ``text`` column."""
        return apply_text_udf(
            self._predict, ", ".join(f"`{name}` double" for name in self.categories)
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        text_indices, feature_indices = _match_features(self.features, texts)
        probs = np.empty((len(texts), 0))
        for bias, weights, chain_weights in zip(
            self.biases, self.feature_weights, self.chain_weights
        ):
            margin = (
                bias
                + np.bincount(text_indices, weights[feature_indices], len(texts))
                + probs @ chain_weights
            )
            probs = np.column_stack([probs, sigmoid(margin)])
        return to_struct_array(**dict(zip(self.categories, probs.T)))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
) -> DataFrame:
    """Return ``doc_id, text, toxic`` for up to ``max_rows`` labelled documents, sampled by hash.

    Labels with a null id or value are ignored. Duplicate labels or texts for an id are resolved by
    taking the maximum.
    """
    toxic = F.max(col("toxic").cast("int") > 0).alias("toxic")
    valid_labels = labels.groupBy("doc_id").agg(toxic).dropna()
    matched_labels, n_matched = materialize_with_count(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Pre-filter to about twice the target row count to keep the sort small.
    candidates = matched_labels.filter(
        pmod(xxhash64("doc_id"), lit(n_matched + 1)) <= 2 * max_rows
    )
    sampled_labels = materialize_with_count(
        candidates.orderBy(xxhash64("doc_id")).limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(
        hint_shuffle_hash(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "toxic").agg(F.max(sanitize_text()).alias("text"))


def assign_categories(
    examples: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> tuple[DataFrame, list[str]]:
    """Derive category columns from ``toxic``; return the examples and categories in chain order.

    A toxic text is assigned to every category with a matching keyword, or to ``other_abuse`` if
    none match. ``toxic`` itself comes last, so that the final prediction can use all the others.
    """
    toxic = col("toxic")
    category_flags = {
        name: toxic & col("text").rlike(rf"(?i)\b({'|'.join(words)})\b")
        for name, words in keywords.items()
    }
    is_other_abuse = toxic & ~array_contains(array(lit(False), *category_flags), True)
    categorized = examples.withColumns(category_flags).withColumn(
        "other_abuse", is_other_abuse
    )
    return categorized, [*category_flags, "other_abuse", "toxic"]


def train_chain(
    examples: DataFrame,
    categories: Sequence[str],
    max_rows: int = 30_000,
    max_features: int = 2_000,
    n_folds: int = 5,
) -> ClassifierChain:
    """Fit a chain on ``doc_id, text`` and one 0/1 label column per category, treating null as 0.

    At most ``max_rows`` examples are used. Spark counts their words and stems and selects the
    ``max_features`` most strongly associated with any category; only that feature matrix is
    collected. A category without positive examples gets a probability near 0 for every text.
    """
    label_cols = [
        coalesce(col(name).cast("int") > 0, lit(False)) for name in categories
    ]
    sample_key = xxhash64("doc_id").alias("draw")
    labelled = examples.select(
        sample_key,
        sanitize_text(),
        array(*label_cols).cast("array<int>").alias("marks"),
    )
    sample, base_rates = _sample_examples(labelled, len(categories), max_rows)
    features = _select_features(sample.rows, base_rates, max_features)

    feature_indices = apply_text_udf(
        partial(_feature_index_lists, features), "array<int>"
    ).alias("found")
    matrix = (
        sample.rows.select("draw", "marks", feature_indices).toArrow().sort_by("draw")
    )
    targets = pc.list_flatten(matrix["marks"]).to_numpy().reshape(-1, len(categories))
    fold_ids = matrix["draw"].to_numpy() % n_folds
    text_features = _to_sparse_columns(matrix["found"].combine_chunks(), len(features))

    model_params, chain_features = [], []
    for target in targets.T:
        bias, weights, out_of_fold = fit_logistic(
            [*chain_features, *text_features], target, fold_ids, n_folds
        )
        model_params.append(
            (bias, weights[len(chain_features) :], weights[: len(chain_features)])
        )
        chain_features.append(SparseFeature(np.arange(len(target)), out_of_fold))
    return ClassifierChain(tuple(categories), features, *zip(*model_params))


def train_on_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
) -> ClassifierChain:
    """Fit a chain on at most ``max_rows`` documents that have a ``doc_id, toxic`` label."""
    return train_chain(
        *assign_categories(sample_labelled_docs(docs, labels, max_rows)), max_rows
    )


def classify(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, toxic`` and ``p_<category>`` for every row.

    A text is toxic if the last category's probability is strictly above the threshold. Null and
    empty texts have no features and get the same probabilities as a benign text.
    """
    scored = docs.select("doc_id", chain.probabilities().alias("p"))
    prob_cols = [scored["p"][name].alias(f"p_{name}") for name in chain.categories]
    return scored.select(
        "doc_id", (prob_cols[-1] > threshold).alias("toxic"), *prob_cols
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``classify`` flags as toxic, keeping all columns."""
    return docs.filter(chain.probabilities()[chain.categories[-1]] <= threshold)


def _sample_examples(
    labelled: DataFrame, n_categories: int, max_rows: int
) -> tuple[SizedFrame, list[float]]:
    """Return a sample of at most ``max_rows`` examples and each category's base rate in it."""
    rate_exprs = {
        f"rate{n}": f"coalesce(avg(marks[{n}]), 0D)" for n in range(n_categories)
    }
    rows, metrics = materialize_with_metrics(labelled, size="count(*)", **rate_exprs)
    if metrics["size"] > max_rows:
        return _sample_examples(
            rows.orderBy("draw", "text").limit(max_rows), n_categories, max_rows
        )
    return SizedFrame(rows, metrics["size"]), [metrics[name] for name in rate_exprs]


def _select_features(
    sample: DataFrame, base_rates: list[float], max_features: int
) -> tuple[str, ...]:
    hit_cols = [f"hits{n}" for n in range(len(base_rates))]
    schema = ", ".join(
        ["feature string", *(f"{name} double" for name in ["n", *hit_cols])]
    )
    counts = sample.mapInArrow(partial(_count_features, hit_cols), schema)
    by_feature = counts.filter(F.length("feature") <= _MAX_FEATURE_LENGTH).groupBy(
        "feature"
    )
    totals = by_feature.agg(*(F.sum(name).alias(name) for name in ["n", *hit_cols]))
    max_statistic = greatest(
        lit(0.0), *map(_association_statistic, map(col, hit_cols), base_rates)
    ).alias("evidence")
    significant = totals.select("feature", max_statistic).filter(
        col("evidence") >= _MIN_TEST_STATISTIC
    )
    return tuple(
        row.feature
        for row in significant.orderBy(desc("evidence"), "feature").take(max_features)
    )


def _association_statistic(hits: Column, rate: float) -> Column:
    """Return the G-test statistic for ``hits`` positives among a feature's ``n`` texts.

    The result is null unless the odds ratio against the base rate exceeds ``_MIN_ODDS_RATIO``.
    """

    def log_ratio_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("n") * expected_rate))
        ).otherwise(0.0)

    statistic = 2 * (
        log_ratio_term(hits, rate) + log_ratio_term(col("n") - hits, 1 - rate)
    )
    return when(
        hits * (1 - rate) > _MIN_ODDS_RATIO * (col("n") - hits) * rate, statistic
    )


def _count_features(
    hits: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        labels = batch["marks"].flatten().to_numpy().reshape(len(batch), -1)
        weights = dict(zip(["n", *hits], [np.ones(len(batch)), *labels.T]))
        for names, text_indices, name_indices in _extract_features(batch["text"]):
            if len(name_indices):
                sums = {
                    column: np.bincount(name_indices, weight[text_indices], len(names))
                    for column, weight in weights.items()
                }
                yield pa.record_batch({"feature": names, **sums}).filter(sums["n"] > 0)


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the feature names and distinct (text index, name index) pairs for each feature type.

    A word feature is named after the word; a stem feature has a ``-<length>`` suffix. One benign
    word may share a prefix with an abusive one, but two rarely do, so a stem that occurs in several
    distinct words of a text produces an additional feature with a ``+`` suffix.
    """
    words = Words.terms_of(texts)
    text_indices, word_ids, _ = words.frequencies()
    yield words.vocabulary, text_indices, word_ids
    for length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length)
        )
        stride = max(1, len(stems.dictionary))
        pair_keys, word_counts = np.unique(
            text_indices * stride + stems.indices.to_numpy()[word_ids],
            return_counts=True,
        )
        for suffix, matched_keys in ("", pair_keys), ("+", pair_keys[word_counts > 1]):
            names = pc.utf8_replace_slice(
                stems.dictionary, length, length, f"-{length}{suffix}"
            )
            yield names, *np.divmod(matched_keys, stride)


def _match_features(
    features: Sequence[str], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) matches, sorted by text index."""
    vocabulary = pa.array(features, texts.type)
    stride = max(1, len(features))
    pair_keys = []
    for names, text_indices, name_indices in _extract_features(texts):
        feature_indices = (
            pc.index_in(names, vocabulary).fill_null(-1).to_numpy()[name_indices]
        )
        pair_keys.append(
            text_indices[feature_indices >= 0] * stride
            + feature_indices[feature_indices >= 0]
        )
    return np.divmod(np.sort(np.concatenate(pair_keys)), stride)


def _feature_index_lists(features: Sequence[str], texts: pa.Array) -> pa.ListArray:
    text_indices, feature_indices = _match_features(features, texts)
    offsets = prefix_sums(np.bincount(text_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, feature_indices.astype(np.int32))


def _to_sparse_columns(
    feature_lists: pa.ListArray, n_features: int
) -> list[SparseFeature]:
    """Convert per-example lists of feature indices into one sparse column per feature."""
    feature_indices = feature_lists.flatten().to_numpy()
    ones = np.ones(len(feature_lists))
    row_indices = np.arange(len(feature_lists), dtype=np.int32).repeat(
        feature_lists.value_lengths().to_numpy()
    )
    end_offsets = np.cumsum(np.bincount(feature_indices, minlength=n_features))
    rows_by_feature = np.split(
        row_indices[np.argsort(feature_indices, kind="stable")], end_offsets
    )[:-1]
    return [SparseFeature(rows, ones[: len(rows)]) for rows in rows_by_feature]
