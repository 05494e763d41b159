import itertools
import os
import random
from collections import Counter

import numpy as np

from octgrove.llm.quality import QualityRules, measure_quality
from octgrove.llm.suffix_arrays import suffix_array
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)


def find_repeated_ngram_positions(words, ngram_size):
    ngrams = list(zip(*(words[n:] for n in range(ngram_size))))
    counts = Counter(ngrams)
    return {
        n + k
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(ngram_size)
    }


def test_suffix_array_and_lcp_match_brute_force():
    rng = np.random.default_rng(0)
    for size, alphabet_size in itertools.product([0, 1, 2, 7, 64, 200], [1, 2, 30]):
        symbols = rng.integers(0, alphabet_size, size)
        suffixes = sorted(symbols.tolist()[start:] for start in range(size))
        order, lcp = suffix_array(symbols)
        assert list(order) == [size - len(suffix) for suffix in suffixes]
        assert list(lcp) == [
            *map(len, map(os.path.commonprefix, itertools.pairwise(suffixes)))
        ]


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a", "b", "é😀", "#|", "<&>", "\n", "\n", "\r\n", "\n \n"]
    rows = [(n, " ".join(rng.choices(parts, k=rng.randrange(120)))) for n in range(200)]
    rows += make_edge_case_documents()
    actual = measure_quality(documents(spark, rows)).collect()
    for (doc_id, text), row in zip(rows, actual, strict=True):
        words, lines = words_of(text), [*filter(words_of, (text or "").split("\n"))]
        n_symbols = sum(map((text or "").count, "#*$%&|<>"))
        n_repeated = len(find_repeated_ngram_positions(words, 3))
        assert row[:4] == (doc_id, len(words), sum(map(len, words)), n_symbols)
        assert (row.n_dup_lines, row.n_repeat_words) == (
            len(lines) - len(set(lines)),
            n_repeated,
        )
        assert row.base_failed == (len(words) < 50 or 2 * n_repeated > len(words))
        min_unique_ngram_size = next(
            n for n in itertools.count(1) if not find_repeated_ngram_positions(words, n)
        )
        assert row.longest_repeat == min_unique_ngram_size - 1
        covered = [n for start, end in row.repeat_spans for n in range(start, end)]
        assert covered == sorted(find_repeated_ngram_positions(words, 5))
        assert row.covered_fraction == len(covered) / max(1, len(words))


def test_thresholds_reject_violations_and_accept_boundary_values(spark):
    def make_text_with_repeat(n_repeated, n_filler):
        return f"{generate_text(1, n_repeated)} {generate_text(2, n_filler)} {generate_text(1, n_repeated)}"

    texts = [
        generate_text(3, 50),
        generate_text(3, 49),
        make_text_with_repeat(20, 60),
        make_text_with_repeat(21, 58),
    ]
    texts += [
        make_text_with_repeat(40, 900),
        make_text_with_repeat(41, 900),
        "again " * 100_000,
    ]
    actual = measure_quality(
        documents(spark, enumerate(texts)), QualityRules(max_repeat_words=40)
    )
    passes = (False, True)
    fails_base = (True, False)
    fails_limits = (False, False)
    expected = [
        passes,
        fails_base,
        passes,
        fails_limits,
        passes,
        fails_limits,
        fails_base,
    ]
    assert actual.select("base_failed", "kept").collect() == expected


def test_empty_input(spark):
    assert measure_quality(documents(spark, [])).collect() == []
