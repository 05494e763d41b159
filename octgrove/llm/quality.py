"""Text quality filters, mainly based on repetition within a document.

Repeats are detected with a word-level suffix array, so they can have any length and can cross
line or sentence boundaries.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from octgrove.llm.documents import WORD_PATTERN
from octgrove.llm.suffix_arrays import repeat_coverage_mask, repeat_lengths
from octgrove.llm.words import Words, apply_text_udf, to_struct_array, utf8_bytes

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# The n-gram size used to compute ``n_repeat_words``.
_WINDOW_WORDS = 3

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_words long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A value exactly at its threshold passes."""

    min_words: int = 50
    max_window_percent: int = 50
    """Maximum percentage of words that belong to repeated trigrams."""
    min_repeat_words: int = 5
    """Shorter repeats are treated as common phrases and do not count toward coverage."""
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 300


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and filter flags for each row. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in trigrams that occur at least twice
    - ``repeat_spans``: the union of all maximal repeats of at least ``min_repeat_words``, as
      end-exclusive word ranges; ``covered_fraction`` is the fraction of words they cover
    - ``longest_repeat``: length of the longest repeated word sequence, overlaps allowed
    - ``base_failed``: too few words, or too many words in repeated trigrams
    - ``kept``: not ``base_failed``, and within the covered fraction and longest repeat thresholds

    Null or blank text has all-zero metrics and fails the minimum word count.
    """
    metrics = apply_text_udf(
        partial(_compute_metrics, rules.min_repeat_words), _METRICS_SCHEMA
    ).alias("measures")
    metrics_df = docs.select("doc_id", metrics).select("doc_id", "measures.*")
    return metrics_df.withColumns(_evaluate_rules(rules)).drop("covered_words")


def _evaluate_rules(rules: QualityRules) -> dict[str, Column]:
    n_words = col("n_words")
    coverage = col("covered_words") / greatest(n_words, lit(1))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_window_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    repeat_too_long = col("longest_repeat") > rules.max_repeat_words
    passed = ~(base_failed | repeat_too_long | (coverage > rules.max_covered_fraction))
    return {"covered_fraction": coverage, "base_failed": base_failed, "kept": passed}


def _compute_metrics(min_repeat_words: int, texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    text_indices = words.owners()
    # Give each text a disjoint range of word IDs so one suffix array can handle the whole batch.
    lengths = repeat_lengths(text_indices * len(words.vocabulary) + words.ids)
    repeat_mask = repeat_coverage_mask(lengths, min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, lengths)
    data, offsets = utf8_bytes(texts)
    return to_struct_array(
        n_words=words.lengths(),
        word_chars=words.totals(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]),
        n_symbols=np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=words.totals(repeat_coverage_mask(lengths, _WINDOW_WORDS)),
        covered_words=words.totals(repeat_mask),
        longest_repeat=longest_repeat,
        repeat_spans=_marked_word_spans(words, text_indices, repeat_mask),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines.vocabulary, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    text_indices, line_ids, counts = lines.frequencies()
    return np.bincount(
        text_indices, (counts - 1) * has_word[line_ids], len(texts)
    ).astype(np.int64)


def _marked_word_spans(
    words: Words, text_indices: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    """Return the spans of consecutive words selected by ``mask`` in each text."""
    continues_span = mask[:-1] & mask[1:] & (text_indices[:-1] == text_indices[1:])
    first_indices = np.flatnonzero(mask & ~np.concatenate([[False], continues_span]))
    last_indices = np.flatnonzero(mask & ~np.concatenate([continues_span, [False]]))
    text_starts = words.offsets[text_indices[first_indices]]
    spans = to_struct_array(
        start=first_indices - text_starts, end=last_indices + 1 - text_starts
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_indices, words.offsets), spans
    )
