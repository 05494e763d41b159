import itertools
import random
import re

import numpy as np
import pytest

from octgrove.llm import decontamination, tiling
from octgrove.llm.tiling import SeedIndex, Tokens, greedy_tiles
from tests.llm.made_up import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        length, item_start, doc_start = 0, 0, 0
        for i, j in itertools.product(range(len(item)), range(len(doc))):
            n = 0
            while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]:
                n += 1
            if n > length:
                length, item_start, doc_start = n, i, j
        if length < min_match:
            return tiles
        tiles.append((item_start, doc_start, length))
        item[item_start : item_start + length], doc[doc_start : doc_start + length] = [
            "<"
        ] * length, [">"] * length


@pytest.mark.parametrize("min_match", [1, 2, 4])
def test_greedy_tiles_matches_reference(min_match):
    rng = np.random.default_rng(min_match)
    for _ in range(60):
        item, doc = (
            rng.integers(1, 4, rng.integers(size), np.uint64) for size in (25, 50)
        )
        sequences = (Tokens(tokens, np.arange(len(tokens))) for tokens in (item, doc))
        assert greedy_tiles(*sequences, min_match) == reference_tiles(
            item, doc, min_match
        )


@pytest.mark.parametrize("min_match", [1, 2, 4])
def test_seed_index_matches_full_document_tiling(min_match):
    rng = np.random.default_rng(min_match)
    for _ in range(300):
        item, hashes = (
            rng.integers(1, 3, rng.integers(size), np.uint64) for size in (12, 80)
        )
        doc = Tokens(hashes, np.cumsum(1 + (rng.random(len(hashes)) < 0.1)))
        expected = greedy_tiles(Tokens(item, np.arange(len(item))), doc, min_match)
        assert SeedIndex(doc, min_match).tiles(item) == expected


def test_seed_index_tiles_only_overlapping_spans(monkeypatch):
    items = np.arange(20_000, dtype=np.uint64).reshape(-1, 20) ** 3
    items[:, :6] = items[0, :6]
    index = SeedIndex(Tokens(items.ravel(), np.arange(items.size)), 4)
    doc_lengths = []

    def spy_greedy_tiles(item, doc, min_match):
        doc_lengths.append(len(doc.hashes))
        return greedy_tiles(item, doc, min_match)

    monkeypatch.setattr(tiling, "greedy_tiles", spy_greedy_tiles)
    assert index.tiles(items[700]) == [(0, 14_000, 20)]
    assert index.tiles(np.roll(items[700, 6:], 5)) == [(5, 14_006, 9), (0, 14_015, 5)]
    assert max(doc_lengths) <= 20


def test_finds_all_leaks_in_document_containing_entire_benchmark(spark):
    items = [
        (n, f"which of the following is true {generate_text(n, 34)}")
        for n in range(3000)
    ]
    docs = documents(spark, [(1, "\n".join(text for _, text in items))])
    leaks_df = decontamination.find_leaks(docs, documents(spark, items, ITEM_SCHEMA))
    assert sorted(leaks_df.collect()) == [
        (1, n, 1.0, [(0, 40 * n, 40)]) for n in range(3000)
    ]


def test_seed_join_finds_all_matching_pairs(spark, either_limits):
    rng = random.Random(0)

    def random_letters(n):
        return " ".join(rng.choices("abcde", k=n))

    template = "which of these is right"
    items = [(n, f"{template} {random_letters(rng.randint(0, 12))}") for n in range(20)]
    docs = [
        (n, f"{template * (n % 2)} {random_letters(rng.randint(0, 50))}")
        for n in range(30)
    ]
    expected = {}
    for (doc_id, text), (item_id, item) in itertools.product(docs, items):
        tiles = reference_tiles(item.split(), text.split(), 3)
        if 2 * sum(length for *_, length in tiles) > len(item.split()):
            expected[doc_id, item_id] = tiles
    leaks_df = decontamination.find_leaks(
        documents(spark, docs), documents(spark, items, ITEM_SCHEMA), 3
    )
    assert 30 < len(expected) < 400
    assert {row[:2]: [*map(tuple, row.tiles)] for row in leaks_df.collect()} == expected


def test_detects_reordered_and_reformatted_items_among_edge_cases(spark):
    item = generate_text(1, 36)
    first, second, third = item.split("\n")
    leaks = [
        (1, f"{generate_text(2, 30_000)} {item}"),
        (2, f"{third} {generate_text(3)} {first} {generate_text(4)} {second}"),
        (3, re.sub(" ", ", ", item.upper())),
        (None, f"{second} {first}"),
        (904, item),
        (904, item),
    ]
    clean = [
        *make_edge_case_documents(),
        (4, f"{first} {generate_text(5)} {first}"),
        (5, " ".join(item.split()[:18])),
    ]
    items = documents(
        spark, [(8, item), (7, item), (7, item), (9, None), (None, "x")], ITEM_SCHEMA
    )
    docs = documents(spark, leaks + clean)
    flagged = decontamination.flag_contaminated(docs, items)
    assert flagged.count() == len(leaks + clean)
    assert collect_row_counts(flagged.filter("contaminated").drop("contaminated")) == {
        **{(doc_id, 2, 7, 1.0): 1 for doc_id in (1, 2, 3)},
        (None, 2, 7, 2 / 3): 1,
        (904, 2, 7, 1.0): 2,
    }
    assert collect_row_counts(
        decontamination.drop_contaminated(docs, items)
    ) == collect_row_counts(documents(spark, clean))


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, generate_text(1))]), ([(1, generate_text(1))], [])]
)
def test_empty_tables_have_no_leaks(spark, docs, items):
    tables = documents(spark, docs), documents(spark, items, ITEM_SCHEMA)
    flagged = decontamination.flag_contaminated(*tables).collect()
    assert flagged == [(1, False, 0, None, 0.0)] * len(docs)
