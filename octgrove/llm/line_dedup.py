"""Remove exact and near-duplicate lines by edit distance, using only DataFrame operations.

Two strings are within one edit only if deleting at most one character from each makes them equal
(Bocek et al., 2007). These deletion variants are hashed into join keys, and the edit distance of
each candidate pair is then verified.

A line has as many variants as characters, so candidates are pruned coarse-to-fine. A *window* is
the part of a line that may contain the edit, and its *context* is a hash of the rest of the line.
Windows start as halves and are subdivided as long as another line has the same context. This
pruning causes no false negatives, and a line with no similar lines generates only four keys.

Multiple edits may span windows, so variants for ``max_edits > 1`` come from ``deletions``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from octgrove.llm.deletions import find_near_duplicate_lines
from octgrove.llm.documents import WORD_PATTERN, pack_rows, doc_key, sanitize_text
from octgrove.plans.checkpoints import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from octgrove.plans.joins import hint_shuffle_hash, lookup_join

# Deletion variants are generated for windows of up to this many characters.
_WINDOW_CHARS = 32
# Longer windows are split into at most this many sub-windows per iteration.
_FAN_OUT = 48

# The four initial windows of a line, as (characters longer than the matching line, half index).
_HALVES = [(extra, half) for extra in (0, 1) for half in (0, 1)]
_HALF_KEYS = [f"context{extra}{half}" for extra, half in _HALVES]


def find_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return ``doc_id, line_no, edits`` for each line within ``max_edits`` of an earlier line.

    ``edits`` is the edit distance to the closest earlier line.

    Lines are split on line feeds and numbered from 0. They are ordered by ``doc_id`` and then by
    line number, and an earlier line counts even if it is itself a duplicate. Different texts with
    the same id are ordered by their hash. An edit inserts, deletes or replaces a code point. Blank
    lines, and therefore null texts, are never duplicates. Rows with the same id and text count as
    one document and are reported once.
    """
    return (
        _find_duplicates(docs, max_edits)
        .distinct()
        .select("doc.doc_id", "line_no", "edits")
    )


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return ``doc_id, text, n_removed, n_near`` for every row, with duplicate lines removed.

    ``n_near`` counts the removed lines that have no earlier exact match. A null text stays null.
    """
    cleaned_df = _remove_duplicate_lines(docs.select("doc_id", "text"), max_edits)
    return cleaned_df.select("row.doc_id", "text", "n_removed", "n_near")


def drop_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines, preserving all columns and dropping rows that lose every word."""
    retained_df = _remove_duplicate_lines(docs, max_edits).filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return retained_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_lines(docs: DataFrame, max_edits: int) -> DataFrame:
    removals_df = (
        _find_duplicates(docs, max_edits)
        .groupBy("doc")
        .agg(
            expr("sort_array(collect_set(line_no)) AS removed"),
            expr("size(collect_set(line_no) FILTER (WHERE edits > 0)) AS n_near"),
        )
    )
    # Never broadcast the removals: most documents lose a line, so they grow with the corpus.
    joined_df = pack_rows(docs).join(removals_df.hint("shuffle_hash"), "doc", "left")
    # The outer transform only binds the split text to a variable, so split() is evaluated once.
    cleaned_text_expr = r"""transform(array(split(row.text, '\n')), lines -> array_join(flatten(zip_with(
        array_prepend(removed, -1), array_append(removed, size(lines)),
        (after, before) -> slice(lines, after + 2, before - after - 1))), '\n'))[0]"""
    return joined_df.selectExpr(
        "row",
        f"if(removed IS NULL, row.text, {cleaned_text_expr}) AS text",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed",
        "bigint(coalesce(n_near, 0)) AS n_near",
    )


def _find_duplicates(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return ``doc, line_no, edits`` for each duplicate line.

    Exact duplicates are collapsed first, so only distinct lines enter the similarity join.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    lines_df = _explode_lines(docs)
    context_cols = (
        _line_half(*map(lit, half))[0].alias(key)
        for half, key in zip(_HALVES, _HALF_KEYS)
    )
    # Together the context hashes cover the whole line, so they also identify exact duplicates.
    keyed_df = materialize(lines_df.select("place", *context_cols))
    distinct_df = materialize(
        keyed_df.groupBy(*_HALF_KEYS).agg(
            F.min("place").alias("first"), count("*").alias("uses")
        )
    )
    exact_matches_df = lookup_join(
        keyed_df, distinct_df.filter("uses > 1"), _HALF_KEYS
    ).filter("place > first")
    duplicates_df = exact_matches_df.select("place.*", lit(0).alias("edits"))
    if max_edits == 1:
        near_matches_df = _find_single_edit_matches(
            _narrow_windows(_find_shared_halves(lines_df, distinct_df))
        )
        duplicates_df = duplicates_df.unionByName(
            near_matches_df.select("place.*", lit(1).alias("edits"))
        )
    elif max_edits > 1:
        near_matches_df = find_near_duplicate_lines(lines_df, max_edits)
        duplicates_df = duplicates_df.unionByName(
            near_matches_df.select("place.*", "edits")
        )
    return duplicates_df


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``place, line, n_chars`` per non-blank line, where ``place`` is ``(doc, line_no)``."""
    explode_expr = r"""inline(transform(split(text, '\n'),
        (line, n) -> struct(struct(doc, n AS line_no) AS place, line)))"""
    lines_df = docs.select(doc_key(), sanitize_text()).selectExpr(explode_expr)
    return lines_df.filter(col("line").rlike(WORD_PATTERN)).withColumn(
        "n_chars", length("line")
    )


def _window_part(
    context: Column,
    window: Column,
    base_length: Column,
    extra: Column,
    part_index: Column,
    n_parts: Column,
) -> tuple[Column, Column]:
    """Return the context hash and text of one of ``n_parts`` equal parts of a window.

    Boundaries are computed on the shorter line of a candidate pair, whose window has
    ``base_length`` characters. This window is ``extra`` characters longer than that.
    """
    start, end = (
        floor(base_length.cast("long") * n / n_parts).cast("int")
        for n in (part_index, part_index + 1)
    )
    prefix = substr(window, lit(1), start)
    suffix = substr(window, end + extra + 1)
    subwindow = substr(window, start + 1, end - start + extra)
    return xxhash64(context, part_index, prefix, suffix), subwindow


def _line_half(extra: Column, half: Column) -> tuple[Column, Column]:
    base_length = col("n_chars") - extra
    return _window_part(base_length, col("line"), base_length, extra, half, lit(2))


def _find_shared_halves(lines_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Return ``place, extra, context, window`` for the line halves that may contain an edit."""
    stack_args = (
        f"{extra}, {half}, {key}" for (extra, half), key in zip(_HALVES, _HALF_KEYS)
    )
    stack_expr = (
        f"stack({len(_HALVES)}, {', '.join(stack_args)}) AS (extra, half, context)"
    )
    shared_halves = materialize_with_count(
        _filter_shared_keys(distinct_df.selectExpr("first AS place", stack_expr))
    )
    _, window = _line_half(col("extra"), col("half"))
    candidates_df = lines_df.join(hint_shuffle_hash(shared_halves), "place")
    return candidates_df.select(
        "place", "extra", "context", window.alias("window")
    ).distinct()


def _filter_shared_keys(windows_df: DataFrame, key: str = "context") -> DataFrame:
    """Keep the rows whose key occurs more than once, and at least once with ``extra = 0``.

    Two rows that both represent the longer line of a pair do not need to be compared.
    """
    key_flags_df = windows_df.groupBy(key).agg(
        expr("count(*) > 1 AND min(extra) = 0 AS shared")
    )
    return lookup_join(
        windows_df, key_flags_df.filter("shared").select(key), [key], "left_semi"
    )


def _narrow_windows(windows_df: DataFrame) -> DataFrame:
    """Split windows until all fit ``_WINDOW_CHARS``, keeping parts whose context is still shared."""
    extra = col("extra")
    base_length = length("window") - col("extra")
    n_parts = greatest(lit(1), least(ceil(base_length / _WINDOW_CHARS), lit(_FAN_OUT)))
    context, window = _window_part(
        col("context"), col("window"), base_length, extra, col("part"), n_parts
    )
    while True:
        windows_df, metrics = materialize_with_metrics(
            windows_df, longest="coalesce(max(length(window) - extra), 0)"
        )
        if metrics["longest"] <= _WINDOW_CHARS:
            return windows_df
        split_df = windows_df.withColumn("part", explode(sequence(lit(0), n_parts - 1)))
        split_df = split_df.select(
            "place", "extra", context.alias("context"), window.alias("window")
        )
        windows_df = _filter_shared_keys(split_df)


def _find_single_edit_matches(windows_df: DataFrame) -> DataFrame:
    """Return the ``place`` of each line that is one edit away from an earlier line.

    Lines that produce the same variant by deleting at the same position (``gap``) are equivalent
    for matching, so the earliest represents them all. Each variant therefore joins to at most one
    row per position, no matter how many lines share it.
    """
    # Gap 0 deletes nothing; gap n deletes the n-th character.
    gaps_df = windows_df.selectExpr(
        "*", "explode(sequence(extra, length(window))) AS gap"
    )
    variant_expr = "xxhash64(context, concat(left(window, gap - 1), substr(window, gap + 1))) AS variant"
    variants_df = _filter_shared_keys(gaps_df.selectExpr("*", variant_expr), "variant")
    earliest = F.min(struct("place", "window")).alias("first")
    candidates_df = lookup_join(
        variants_df,
        variants_df.groupBy("variant", "gap").agg(earliest).drop("gap"),
        ["variant"],
    )
    verified_df = candidates_df.filter(
        "first.place < place AND levenshtein(window, first.window, 1) >= 0"
    )
    return verified_df.select("place").distinct()
