import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from octgrove.llm import queries, simhash
from octgrove.llm.documents import read_table
from tests import brute_force
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    ascii_lower,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)


def reference_fingerprint(text):
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(fingerprints, max_distance=2):
    pairs = itertools.combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return sorted(
        map(sorted, brute_force.find_connected_components(fingerprints, edges))
    )


def expected_rows(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    doc_ids = {value: [] for value in fingerprints}
    for (doc_id, _), value in zip(rows, fingerprints):
        doc_ids[value] += [] if doc_id is None else [doc_id]
    group_ids = {
        value: min((n for member in group for n in doc_ids[member]), default=None)
        for group in reference_groups(fingerprints)
        for value in group
    }
    return Counter(
        (row[0], f"{value:016x}", group_ids[value])
        for row, value in zip(rows, fingerprints)
    )


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(2, 16), (2, 1), (2, 999), (3, 16), (1, 2)]
)
def test_connected_components_match_brute_force(spark, distance, cell_rows):
    rng, values = random.Random(0), set()
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    for centre, size in zip(centres, [60, 10, 3, 9, 150]):
        for _ in range(size):
            bits = rng.sample(range(rng.choice([12, 64])), rng.randint(1, 5))
            values.add(centre ^ sum(1 << bit for bit in bits))
    values = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints = spark.createDataFrame(zip(values), "fingerprint long")
    edges = simhash.link_fingerprints(fingerprints, distance, cell_rows).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    components = brute_force.find_connected_components(values, edges)
    assert sorted(map(sorted, components)) == reference_groups(values, distance)


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark, either_limits):
    base_text = generate_text(1, 2000)
    rows = [
        *make_edge_case_documents(),
        *((n, f"{base_text} {n}") for n in range(20)),
        (None, base_text),
        (30, "X"),
    ]
    expected = expected_rows(rows)
    groups = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    assert (
        Counter((n, f"{value % 2**64:016x}", group_id) for n, value, group_id in groups)
        == expected
    )
    deduped = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert (
        len(deduped)
        == len(reference_groups([reference_fingerprint(text) for _, text in rows]))
        < 15
    )
    assert {row.doc_id for row in deduped} == {group_id for *_, group_id in expected}
    assert {row[2:] for row in deduped} == {tuple(CONFLICTING_COLUMN_NAMES)}


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_groups_match_brute_force_on_sample_data(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert collect_row_counts(queries.simhash_groups(spark, data_dir)) == expected_rows(
        rows
    )
