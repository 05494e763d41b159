"""Deletion-neighbourhood join for any maximum edit distance, using only DataFrame operations.

A line of ``n`` characters has about ``n^k`` variants with ``k`` deletions, but few are needed.
Some minimal edit sequence between two lines starts at their *branch point*, the first position at
which they differ. A variant is therefore stored as ``context``, a hash of the consumed prefix, and
``rest``, the remaining suffix. Each step advances to every branch point with another variant of the
same context, and either deletes or keeps the character there. Lines within ``k`` edits then share a
variant after at most ``k`` steps. A variant's ``route`` holds its line's position (``place``) and
the branch points it has visited (``forks``).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    floor,
    length,
    monotonically_increasing_id,
    substr,
    xxhash64,
)

from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from octgrove.plans.joins import hint_shuffle_hash, lookup_join

# Number of sub-windows per window at each level of the branch point search.
_FAN_OUT = 32
# Bytes of line text that count as one row towards the broadcast threshold.
_ROW_BYTES = 32


def find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``place, edits`` for each distinct ``line`` 1 to ``max_edits`` from an earlier line.

    Exact duplicates are represented by their lowest ``place``. Lines must not contain line feeds.
    """
    distinct_lines = materialize(
        lines.groupBy("line").agg(F.min("place").alias("place"))
    )
    candidates = _filter_by_shared_segment(distinct_lines, max_edits)
    route_expr = "struct(place, array(length(line)) AS forks) AS route"
    variants = candidates.rows.selectExpr(route_expr, "0L AS context", "line AS rest")
    pairs = []
    for _ in range(max_edits):
        next_variants = _generate_deletion_variants(variants)
        pairs.append(_find_earliest_matches(next_variants))
        # Deduplicate variants: later lines are already matched, so the earliest represents them.
        variants = next_variants.groupBy("context", "rest").agg(
            F.min("route").alias("route")
        )
    return _verify_edit_distance(
        materialize(reduce(DataFrame.union, pairs).distinct()), candidates, max_edits
    )


def _filter_by_shared_segment(lines: DataFrame, max_edits: int) -> SizedFrame:
    """Keep lines that could match: the edits must leave one of ``max_edits + 1`` segments whole."""
    keys = lines.select("place", explode(_segment_keys(max_edits)).alias("key"))
    shared_keys = keys.groupBy("key").count().filter("count > 1").select("key")
    candidate_ids = materialize_with_count(
        lookup_join(keys, shared_keys, ["key"], "left_semi").select("place").distinct()
    )
    size_expr = f"coalesce(sum(1 + octet_length(line) div {_ROW_BYTES}), 0)"
    candidates, metrics = materialize_with_metrics(
        lines.join(hint_shuffle_hash(candidate_ids), "place", "left_semi"),
        size=size_expr,
    )
    return SizedFrame(candidates, metrics["size"])


def _segment_keys(max_edits: int) -> Column:
    """Build a blocking key per segment, length difference to a shorter line and resulting shift."""
    keys = []
    for length_diff in range(max_edits + 1):
        base_length = length("line").cast("long") - length_diff
        boundaries = [
            floor(base_length * n / (max_edits + 1)).cast("int")
            for n in range(max_edits + 2)
        ]
        shifts = [[0], *[range(length_diff + 1)] * (max_edits - 1), [length_diff]]
        for start, end, segment_shifts in zip(boundaries, boundaries[1:], shifts):
            segments = (
                substr("line", start + shift + 1, end - start)
                for shift in segment_shifts
            )
            keys += [xxhash64(base_length, start, segment) for segment in segments]
    return array_distinct(array(*keys))


def _generate_deletion_variants(variants: DataFrame) -> DataFrame:
    """Return ``route, context, rest`` for the suffixes at and just after each branch point.

    A route stores its branch points as offsets from the end of the line.
    """
    with_ids = variants.withColumn("number", monotonically_increasing_id())
    with_ids, metrics = materialize_with_metrics(
        with_ids, longest="coalesce(max(length(rest)), 0)"
    )
    branched = with_ids.drop("context").join(
        hint_shuffle_hash(_find_branch_points(with_ids, metrics["longest"])), "number"
    )
    suffixes_expr = (
        "explode(array(substr(rest, passed + 1), substr(rest, passed + 2))) AS rest"
    )
    branch_points_expr = "array_append(route.forks, length(rest) - passed) AS forks"
    return branched.selectExpr(
        f"struct(route.place, {branch_points_expr}) AS route", "context", suffixes_expr
    )


def _find_branch_points(variants: DataFrame, max_length: int) -> SizedFrame:
    """Return ``number, passed, context``: variant id, prefix length and hash per branch point.

    A window contains a branch point if the windows sharing its context are not all equal. Only
    those windows are split further.
    """
    widths = [1]
    while widths[-1] * _FAN_OUT <= max_length:
        widths.append(widths[-1] * _FAN_OUT)
    # Append a line feed as a sentinel so a variant branches from longer ones it is a prefix of.
    windows = variants.selectExpr(
        "number", "0 AS passed", "context", r"rest || '\n' AS window"
    )
    for width in reversed(widths):
        starts_expr = f"explode(sequence(0, length(window) - 1, {width})) AS start"
        subwindows = windows.selectExpr("*", starts_expr).selectExpr(
            "number",
            "passed + start AS passed",
            "xxhash64(context, left(window, start)) AS context",
            f"substr(window, start + 1, {width}) AS window",
        )
        windows_differ = expr(
            "min(xxhash64(window)) != max(xxhash64(window)) AS differ"
        )
        branching_contexts = (
            subwindows.groupBy("context")
            .agg(windows_differ)
            .filter("differ")
            .select("context")
        )
        windows, n_windows = materialize_with_count(
            lookup_join(subwindows, branching_contexts, ["context"], "left_semi")
        )
    return SizedFrame(windows.drop("window"), n_windows)


def _find_earliest_matches(variants: DataFrame) -> DataFrame:
    """Return ``route, first``, pairing each route with the earliest line's route to its variant.

    Only variants shared with an earlier line are included.
    """
    join_keys = ["context", "digest"]
    hashed = materialize(
        variants.selectExpr("route", "context", "xxhash64(rest) AS digest")
    )
    earliest = hashed.groupBy(*join_keys).agg(
        F.min("route").alias("first"), count("*").alias("uses")
    )
    matches = lookup_join(hashed, earliest.filter("uses > 1"), join_keys)
    return matches.filter("route.place > first.place").select("route", "first")


def _verify_edit_distance(
    pairs: DataFrame, lines: SizedFrame, max_edits: int
) -> DataFrame:
    """Verify candidate pairs by counting edits in the original text between branch points.

    This takes linear time, whereas ``levenshtein`` is quadratic even with a threshold.
    """
    earlier_lines = SizedFrame(
        lines.rows.selectExpr("place AS first_place", "line AS earlier"), lines.size
    )
    keyed_pairs = pairs.selectExpr("*", "route.place", "first.place AS first_place")
    text_pairs = lookup_join(keyed_pairs, earlier_lines, ["first_place"]).join(
        lines.rows.hint("merge"), "place"
    )
    cost_expr = f"""CASE WHEN a = b THEN 0
        WHEN substr(a, 2) IN (b, substr(b, 2)) OR a = substr(b, 2) THEN 1
        ELSE {max_edits + 1} END"""
    line_segments = _split_at_branch_points("line", "route.forks")
    earlier_segments = _split_at_branch_points("earlier", "first.forks")
    edits_expr = f"aggregate(zip_with({line_segments}, {earlier_segments}, (a, b) -> {cost_expr}), 0, (sum, n) -> sum + n)"
    near_duplicates = text_pairs.selectExpr("place", f"{edits_expr} AS edits").filter(
        col("edits") <= max_edits
    )
    return near_duplicates.groupBy("place").agg(F.min("edits").alias("edits"))


def _split_at_branch_points(line_col: str, branch_points_col: str) -> str:
    length_expr = f"fork - coalesce(get({branch_points_col}, n + 1), 0)"
    return f"transform({branch_points_col}, (fork, n) -> left(right({line_col}, fork), {length_expr}))"
