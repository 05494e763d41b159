from collections import Counter

import numpy as np
import pytest

from octgrove.llm.mixing import mix_sources
from tests.comparing import get_executed_plan
from tests.llm.made_up import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 8 + ["Zed", "é", "😀", "￮", "", None]
ROWS = [
    (n, generate_text(n, 5 + n % 40), SOURCES[n % len(SOURCES)]) for n in range(280)
]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = [source for source in sorted_sources if source not in capped]
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = {source: 3 * sizes[source] for source in uncapped}
        over_cap = {
            source: cap
            for source, cap in over_cap.items()
            if weights[source] * words_per_weight > cap
        }
        if not over_cap:
            return capped | {
                source: weights[source] * words_per_weight for source in uncapped
            }
        capped |= over_cap


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_source_usage_matches_capped_targets(spark, either_limits, many_partitions):
    rows = [
        *ROWS,
        *((*row, "odd") for row in make_edge_case_documents()),
        (999, None, "blank"),
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_targets(sizes)
    usage = (
        mix_sources(documents(spark, rows, SCHEMA), (5, 2, 1), block_words=64)
        .usage()
        .collect()
    )
    assert Counter(row[:2] for row in usage) == Counter(
        (r[0], len(words_of(r[1]))) for r in rows
    )
    sampled_words = Counter()
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row["size"]
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_every_schedule_prefix_preserves_source_weights(spark, many_partitions):
    weights = {"hot": 6, "é": 1, None: 1}
    mix = mix_sources(documents(spark, ROWS, SCHEMA), weights, block_words=8)
    pieces = mix.pieces.toPandas().fillna({"source": "none"})
    slots = pieces.groupby(["slot", "source", "block"], as_index=False)["n_words"].sum()
    assert slots["slot"].is_unique and (slots["n_words"] != 8).sum() <= len(weights)
    for source, share in {"hot": 6 / 8, "é": 1 / 8, "none": 1 / 8}.items():
        source_mask = slots["source"] == source
        assert list(slots["block"][source_mask]) == list(range(source_mask.sum()))
        assert (
            np.abs(source_mask.cumsum() - share * np.arange(1, len(slots) + 1)).max()
            < 6
        )
    assert "Python" not in get_executed_plan(mix.usage())


def test_texts_match_usage_regardless_of_partitioning(spark):
    rows = [*ROWS, ROWS[1], (None, " padded\n\nwords ", "é"), (5, None, "é")]
    docs = documents(spark, rows, SCHEMA)
    mix = mix_sources(docs, (5, 2, 1), block_words=16)
    texts = mix.texts(docs).collect()
    originals = {doc_id: text for doc_id, text, _ in rows if text}
    assert all(originals[row.doc_id].startswith(row.text) for row in texts)
    assert [len(words_of(row.text)) for row in texts] == [row.taken for row in texts]
    assert (
        sum(row.taken for row in texts) == mix.usage().groupBy().sum("taken").first()[0]
    )
    reordered = documents(spark, rows[::-1], SCHEMA).repartition(7)
    reordered_texts = mix_sources(reordered, (5, 2, 1), block_words=16).texts(reordered)
    assert collect_row_counts(reordered_texts) == Counter(map(tuple, texts))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input(spark, rows):
    usage = mix_sources(documents(spark, rows, SCHEMA), (5, 2, 1)).usage().collect()
    assert usage == [(1, 0, 0, 0.0, 0, None, None)] * len(rows)
