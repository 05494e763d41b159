"""Near-duplicate detection with SimHash (Charikar, 2002) and a segment-popcount embedding.

Each fingerprint is embedded as the vector of its segments' popcounts. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two embeddings is a lower bound on the
fingerprints' Hamming distance. A grid-based range join finds candidate pairs, which are then
verified against the exact Hamming distance.
"""

import itertools
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from octgrove.llm.documents import pack_rows, doc_key, deduplicate_docs, exclude_docs
from octgrove.llm.words import Words, apply_text_udf, xxh64
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from octgrove.plans.components import connected_components
from octgrove.plans.joins import lookup_join

# Wider segments are not selective enough: their popcounts concentrate around the mean.
_SEGMENT_BITS = 2
_SEGMENT_MASK = 2**_SEGMENT_BITS - 1
# The embedding's axes are split into this many groups. Each grid ignores a subset of them.
_AXIS_GROUPS = 8
_SHINGLE_BATCH_SIZE = 1 << 18
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of the ``text`` column as a long.

    ASCII letters are lowercased. Every shingle, including duplicates, is joined with spaces and
    hashed with XXH64. Each bit is set by majority vote over the hashes, with ties giving 0. Text
    shorter than ``shingle_words`` forms a single shingle. Null or blank text has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Blank
    documents get no special treatment. ``component_id`` is the smallest ID in the connected
    component, or null if all its IDs are null.
    """
    grouped = _group_by_fingerprint(docs, shingle_words, max_distance)
    return grouped.select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns."""
    grouped = _group_by_fingerprint(docs, shingle_words, max_distance)
    canonical_docs = exclude_docs(pack_rows(docs), grouped.filter("doc != first"))
    return deduplicate_docs(canonical_docs, grouped.filter("doc = first")).select(
        "row.*"
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, cell_rows: int = 16
) -> DataFrame:
    """Return edges ``a, b`` between distinct ``fingerprint`` values within ``max_distance`` bits.

    Any two values within that distance are connected, but not always by a direct edge: values in
    grid cells with more than ``cell_rows`` rows are linked through midpoints instead of pairwise.
    """
    if not 0 <= max_distance <= _AXIS_GROUPS // 2:
        raise ValueError(f"max_distance must be between 0 and {_AXIS_GROUPS // 2}")
    embeddings = materialize(
        fingerprints.select("fingerprint", _segment_bit_counts().alias("point"))
    )
    cells = embeddings.select("*", explode(_grid_cells(max_distance)).alias("cell"))
    shared_cells, metrics = materialize_with_metrics(
        cells.groupBy("cell").count().filter("count > 1"),
        size="count(*)",
        fullest="max(count)",
    )
    cell_members = lookup_join(
        cells, SizedFrame(shared_cells, metrics["size"]), ["cell"]
    )
    edges = _link_within_cells(
        cell_members.filter(col("count") <= cell_rows), max_distance
    )
    if (metrics["fullest"] or 0) > cell_rows:
        skewed_fingerprints = (
            cell_members.filter(col("count") > cell_rows)
            .select("fingerprint")
            .distinct()
        )
        edges = edges.unionByName(
            _link_via_midpoints(skewed_fingerprints, max_distance)
        )
    return edges.distinct()


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc, fingerprint, first``, where ``first`` is the group's canonical document.

    Fingerprints are deduplicated beforehand, so each one is joined only once.
    """
    fingerprints = materialize(
        docs.select(doc_key(), fingerprint(shingle_words).alias("fingerprint"))
    )
    sort_key = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    distinct = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    edges = link_fingerprints(distinct.rows, max_distance)
    labels = connected_components(edges.withColumn("place", col("a")))
    labels = SizedFrame(labels.rows.toDF("fingerprint", "label"), labels.size)

    labelled = lookup_join(distinct.rows, labels, ["fingerprint"], "left")
    labelled = labelled.withColumn("label", coalesce("label", "fingerprint"))
    groups = labelled.groupBy("label").agg(
        F.min("rank").alias("best"), F.count("*").alias("n")
    )
    with_groups = lookup_join(
        labelled, SizedFrame(groups.filter("n > 1"), labels.size), ["label"], "left"
    )
    canonical_docs = with_groups.select(
        "fingerprint", coalesce("best", "rank")["doc"].alias("first")
    )
    return lookup_join(fingerprints, canonical_docs, ["fingerprint"])


def _unpack_segments(packed: Column) -> list[Column]:
    shifts = range(0, 64, _SEGMENT_BITS)
    return [
        shiftrightunsigned(packed, shift).bitwiseAND(_SEGMENT_MASK) for shift in shifts
    ]


def _segment_bit_counts() -> Column:
    """Pack each segment's popcount into a long, at that segment's bit offset."""
    counts = (
        bit_count(segment).cast("long")
        for segment in _unpack_segments(col("fingerprint"))
    )
    shifted = (shiftleft(count, i * _SEGMENT_BITS) for i, count in enumerate(counts))
    return reduce(lambda left, right: left.bitwiseOR(right), shifted)


def _grid_cells(max_distance: int) -> Column:
    """Return an array of the point's cell ID in each grid.

    Points within ``max_distance`` differ in at most that many axis groups. There is one grid per
    combination of groups. Its cells ignore those axes and are one unit wide on all others.
    """
    group_bits = 64 // _AXIS_GROUPS
    cells = []
    for ignored_groups in itertools.combinations(range(_AXIS_GROUPS), max_distance):
        axis_mask = _to_signed_int64(
            ~sum(
                (2**group_bits - 1) << (group * group_bits) for group in ignored_groups
            )
        )
        cells.append(xxhash64(lit(axis_mask), col("point").bitwiseAND(axis_mask)))
    return array(*cells)


def _link_within_cells(cell_members: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        cell_members.selectExpr(
            "cell", f"fingerprint AS {side}", f"point AS point_{side}"
        )
        for side in "ab"
    )
    axis_diffs = map(
        lambda a, b: F.abs(a - b),
        _unpack_segments(col("point_a")),
        _unpack_segments(col("point_b")),
    )
    candidates = left.join(right.hint("shuffle_hash"), "cell").filter("a < b")
    candidates = candidates.filter(sum(axis_diffs) <= max_distance)
    return candidates.filter(f"bit_count(a ^ b) <= {max_distance}").select("a", "b")


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints from skewed cells at a cost linear in their number.

    Two values within ``max_distance`` share a midpoint within half that distance, rounded down for
    one and up for the other. Any value within the rounded-down radius of a midpoint is within
    ``max_distance`` of all that midpoint's neighbours, so it can be the centre of a star graph.
    """
    flip_masks = (
        _to_signed_int64(sum(1 << bit for bit in bits))
        for n_bits in range((max_distance + 1) // 2 + 1)
        for bits in itertools.combinations(range(64), n_bits)
    )
    flip_col = explode(expr(f"array({', '.join(f'{flip}L' for flip in flip_masks)})"))
    with_flips = fingerprints.select("fingerprint", flip_col.alias("flip"))
    midpoint_groups = with_flips.groupBy(expr("fingerprint ^ flip")).agg(
        expr(
            f"min(fingerprint) FILTER (WHERE bit_count(flip) <= {max_distance // 2}) AS a"
        ),
        collect_list("fingerprint").alias("around"),
    )
    edges = midpoint_groups.filter("size(around) > 1").select(
        "a", explode("around").alias("b")
    )
    return edges.filter(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}")


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, text_indices = _hash_shingles(
        Words.of(pc.ascii_lower(texts)), shingle_words
    )
    histograms = (
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = [histogram @ _BITS_OF_BYTE for histogram in histograms]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and the index of its source text."""
    text_indices = words.owners()
    shingle_sizes = np.minimum(words.lengths(), shingle_words)[text_indices]
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + shingle_sizes <= words.offsets[text_indices + 1]
    )
    separator = pa.scalar(" ", words.vocabulary.type)
    hashes = []
    for batch_starts in np.array_split(starts, len(starts) // _SHINGLE_BATCH_SIZE + 1):
        word_ids = (
            pa.array(
                words.ids.take(batch_starts + i, mode="clip"),
                mask=shingle_sizes[batch_starts] <= i,
            )
            for i in range(shingle_words)
        )
        parts = map(words.vocabulary.take, word_ids)
        hashes.append(
            xxh64(pc.binary_join_element_wise(*parts, separator, null_handling="skip"))
        )
    return np.concatenate(hashes), text_indices[starts]
