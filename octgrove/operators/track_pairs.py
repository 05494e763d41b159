"""Proximity and similarity self-joins on trajectories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from octgrove.functions.cells import level_bound
from octgrove.functions.coordinates import per_axis
from octgrove.functions.paths import paths_to
from octgrove.functions.times import floor_to_minutes
from octgrove.operators.pairs import contact_distance, pairs_within
from octgrove.operators.tracks import is_usable_sample, kept_samples
from octgrove.plans.checkpoints import SizedFrame, materialize_with_count, materialize
from octgrove.plans.joins import HotKeys, block_join, fits_broadcast, lookup_join
from octgrove.plans.sequences import Sequences

# Prevents floating-point error from rounding a required overlap up, which would drop valid pairs.
_EPSILON = 1e-6


def track_encounters(samples: DataFrame, radius: float | None = None) -> DataFrame:
    """Find pairs of tracks whose first samples in the same clock minute are within ``radius``.

    The radius defaults to the contact distance for the number of tracks. Returns ``id_a, id_b``
    with the number of matching minutes, the earliest such minute and the minimum distance.
    """
    positions = materialize_with_count(
        samples.filter(is_usable_sample())
        .groupBy("id", floor_to_minutes("sampled_at", 1).alias("minute"))
        .agg(expr("min(struct(sampled_at, x, y, z)) AS first"))
        .select("id", "minute", *per_axis("first.{0}"))
    )
    radius = radius or contact_distance(positions.rows.select("id").distinct().count())
    return (
        pairs_within(positions, radius, by=["minute"])
        .groupBy(
            expr("least(a.id, b.id) AS id_a"), expr("greatest(a.id, b.id) AS id_b")
        )
        .agg(
            expr("count(*) AS n_minutes"),
            expr("min(minute) AS first_minute"),
            expr("min(distance) AS min_distance"),
        )
    )


def similar_tracks(
    samples: DataFrame, min_similarity: float = 0.5, depth: int | None = None
) -> DataFrame:
    """Find all pairs of tracks whose footprints have Jaccard similarity >= ``min_similarity``.

    The depth defaults to the level bound for the number of samples. Returns ``id_a, id_b,
    n_shared, similarity``. A footprint is the set of cells a track visits. Footprints are never
    collected into arrays, so a track may cover any number of cells.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    valid_samples = materialize_with_count(kept_samples(samples))
    depth = level_bound(valid_samples.size) if depth is None else depth
    code = paths_to(depth).of_position().alias("code")
    footprints = materialize_with_count(
        valid_samples.rows.select("id", code).distinct()
    )
    duplicates = _find_duplicate_footprints(footprints)
    if not duplicates.size:
        return _order_pair_ids(_find_similar_footprints(footprints, min_similarity))

    # Compare one representative per distinct footprint, then expand the result to its duplicates.
    redundant_tracks = SizedFrame(
        duplicates.rows.filter("id != leader"), duplicates.size
    )
    deduplicated = materialize_with_count(
        lookup_join(footprints.rows, redundant_tracks, ["id"], "left_anti")
    )
    pairs = _find_similar_footprints(deduplicated, min_similarity)
    for side in ("one", "other"):
        pairs = materialize_with_count(pairs)
        members = SizedFrame(
            redundant_tracks.rows.selectExpr(f"leader AS {side}", "id"), duplicates.size
        )
        expanded = block_join(pairs, members, [side]).withColumn(side, col("id"))
        pairs = pairs.rows.unionByName(expanded.select(*pairs.rows.columns))
    identical_pairs = (
        block_join(duplicates, duplicates, ["leader"])
        .filter("a.id < b.id")
        .selectExpr(
            "a.id AS one", "b.id AS other", "a.size AS n_shared", "1D AS similarity"
        )
    )
    return _order_pair_ids(pairs.unionByName(identical_pairs))


def _order_pair_ids(pairs: DataFrame) -> DataFrame:
    id_exprs = ("least(one, other) AS id_a", "greatest(one, other) AS id_b")
    return pairs.selectExpr(*id_exprs, "n_shared", "similarity")


def _find_duplicate_footprints(footprints: SizedFrame) -> SizedFrame:
    """Return ``id, leader, size`` for tracks with identical footprints, matched by 128-bit hash."""
    digests = (expr(f"bit_xor(xxhash64({n}, code)) AS digest{n}") for n in (1, 2))
    signatures = materialize_with_count(
        footprints.rows.groupBy("id").agg(expr("count(*) AS size"), *digests)
    )
    key_cols = ["size", "digest1", "digest2"]
    groups = signatures.rows.groupBy(*key_cols).agg(
        *map(expr, ["min(id) leader", "count(*) n"])
    )
    duplicate_groups = SizedFrame(groups.filter("n > 1"), signatures.size // 2)
    return materialize_with_count(
        lookup_join(signatures.rows, duplicate_groups, key_cols).select(
            "id", "leader", "size"
        )
    )


def _find_similar_footprints(
    footprints: SizedFrame, min_similarity: float
) -> DataFrame:
    """Return ``one, other, n_shared, similarity`` for pairs that meet the similarity threshold."""
    shared_cells = _rank_shared_cells(footprints)
    cells = SizedFrame(shared_cells.rows.select("id", "code"), shared_cells.size)
    probes = block_join(
        _generate_candidate_pairs(shared_cells, min_similarity), cells, ["id"]
    ).selectExpr("id AS smaller", "larger AS id", "code", "both_sizes")
    probes = probes if fits_broadcast(cells) else materialize(probes)
    return (
        lookup_join(probes, cells, ["id", "code"], "left_semi")
        .groupBy("smaller", "id", "both_sizes")
        .count()
        .selectExpr(
            "smaller AS one",
            "id AS other",
            "count AS n_shared",
            "count / (both_sizes - count) AS similarity",
        )
        .filter(f"similarity >= {min_similarity}D")
    )


def _rank_shared_cells(footprints: SizedFrame) -> SizedFrame:
    """Return ``id, code, size, rank`` for the cells covered by more than one track.

    ``size`` is the size of the track's full footprint. ``rank`` orders a track's cells from most
    to least frequent, using the same global ordering for all tracks.
    """
    df = footprints.rows
    frequencies = (
        df.groupBy("code").agg(expr("-count(*) AS rarity")).filter("rarity < -1")
    )
    sizes = df.groupBy("id").agg(expr("count(*) AS size"))
    shared_cells = lookup_join(
        df, SizedFrame(frequencies, footprints.size // 2), ["code"]
    )
    hot_keys = HotKeys.find(footprints, ["id"])
    by_frequency = Sequences.of(shared_cells, hot_keys, ["rarity", "code"])
    ranked = by_frequency.with_running_total(lit(1), "rank").rows()
    return materialize_with_count(lookup_join(ranked, sizes, ["id"]).drop("rarity"))


def _generate_candidate_pairs(
    shared_cells: SizedFrame, min_similarity: float
) -> SizedFrame:
    """Return ``id, larger, both_sizes`` for a superset of the similar pairs.

    Prefix filter: tracks that must share ``n`` cells still share ``m`` after each drops its
    ``n - m`` most frequent ones. This keeps most frequent cells out of the join, and requiring
    several matches for larger tracks prunes those that merely cross.

    Positional filter: after a match, two tracks can share no more cells than either has
    remaining, which prunes pairs that overlap only in their frequent cells.
    """
    threshold = f"{min_similarity}D"

    def min_matches_sql(size_col: str) -> str:
        return f"(1 + floor({threshold} * {size_col} / 4))"

    def select_prefix(overlap_ratio: str) -> SizedFrame:
        overlap = f"ceil({overlap_ratio} * size - {_EPSILON}D)"
        return SizedFrame(
            shared_cells.rows.filter(f"rank > {overlap} - {min_matches_sql('size')}"),
            shared_cells.size,
        )

    index_prefix = select_prefix(f"2 * {threshold} / (1 + {threshold})")
    probe_prefix = select_prefix(threshold)
    min_overlap = f"ceil({threshold} / (1 + {threshold}) * both_sizes - {_EPSILON}D)"
    return materialize_with_count(
        block_join(index_prefix, probe_prefix, ["code"])
        .filter(
            f"(a.size, a.id) < (b.size, b.id) AND a.size >= {threshold} * b.size - {_EPSILON}D"
        )
        .selectExpr(
            "a.id",
            "a.size",
            "b.id AS larger",
            "a.size + b.size AS both_sizes",
            "least(a.rank, b.rank) - 1 AS n_left",
        )
        .filter(f"n_left + {min_matches_sql('size')} >= {min_overlap}")
        .groupBy("id", "size", "larger", "both_sizes")
        .agg(expr("count(*) AS n_matches"), expr("min(n_left) AS n_left"))
        .filter(
            f"n_matches >= {min_matches_sql('size')} AND n_matches + n_left >= {min_overlap}"
        )
        .select("id", "larger", "both_sizes")
    )
