"""Detect benchmark contamination with greedy string tiling, which tolerates reordered passages.

A seed is an n-gram of ``min_match`` tokens, and every tile consists of seeds. A single scan can
therefore reduce each document to an excerpt: the tokens in seeds that pass a size-capped Bloom
filter. Excerpts are joined to benchmark items on seed, and pairs with enough overlap are tiled.
A document may contain an entire benchmark, so its excerpt is tiled against blocks of items rather
than copied once per item.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
)

from octgrove.llm.documents import pack_rows, doc_key, sanitize_text, exclude_docs
from octgrove.llm.tiling import SeedIndex, Tile, Tokens, rolling_hashes
from octgrove.llm.words import Words, apply_text_udf, to_struct_array, xxh64
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from octgrove.plans.joins import hint_shuffle_hash, lookup_join

_EXCERPT_SCHEMA = "tokens array<long>, positions array<long>, seeds array<long>"

# Each seed sets four bits in one 64-bit Bloom filter word, chosen by hash bits at these offsets.
_FILTER_PROBES = (8, 14, 20, 26)
# Cap the filter at 2^22 words (32 MB). Larger benchmarks only raise the false positive rate.
_FILTER_INDEX_BITS = 22
# Seeds that occur more often than this in the benchmark are treated as template text.
_TEMPLATE_SEED_THRESHOLD = 16
# Maximum number of items tiled against one copy of an excerpt.
_ITEMS_PER_BLOCK = 512


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` for each benchmark item found in a document.

    ``benchmark`` has the columns ``item_id, text``. Tokens are lower-case alphanumeric runs.
    ``coverage`` is the fraction of the item's tokens in tiles of at least ``min_match`` tokens,
    and an item is reported if it exceeds ``threshold``. Each tile has ``item_start``,
    ``doc_start`` and ``length``, measured in tokens. Texts that are null or shorter than
    ``min_match`` never match. Duplicate rows count once.
    """
    _, leaks = _find_excerpts_and_leaks(docs, benchmark, min_match, threshold)
    return leaks.select("doc.doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, coverage`` for every input row.

    ``item_id`` and ``coverage`` describe the matched item with the highest coverage, with ties
    broken by lowest id. They are null and 0 for a clean document.
    """
    doc_keys, leaks = _find_excerpts_and_leaks(docs, benchmark, min_match, threshold)
    best_match = F.min(
        struct((-col("coverage")).alias("gap"), "item_id", "coverage")
    ).alias("best")
    leak_stats = materialize_with_count(
        leaks.groupBy("doc").agg(count("*").alias("n_items"), best_match)
    )
    return doc_keys.join(hint_shuffle_hash(leak_stats), "doc", "left").selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``find_leaks`` reports as contaminated, preserving all columns."""
    _, leaks = _find_excerpts_and_leaks(docs, benchmark, min_match, threshold)
    return exclude_docs(pack_rows(docs), leaks).select("row.*")


def _find_excerpts_and_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    if min_match < 1 or not 0 <= threshold < 1:
        raise ValueError(
            "min_match must be at least 1, and threshold at least 0 and below 1"
        )
    item_excerpt = apply_text_udf(
        partial(_extract_excerpts, min_match, None), _EXCERPT_SCHEMA
    ).alias("whole")
    texts = benchmark.select("item_id", sanitize_text()).distinct()
    keyed_items = texts.select(
        monotonically_increasing_id().alias("item"), "item_id", item_excerpt
    )
    items, metrics = materialize_with_metrics(
        keyed_items.select("item", "item_id", "whole.*"), n="sum(size(tokens) + 1)"
    )
    n_tokens = metrics["n"] or 0

    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, n_tokens)
    )
    doc_excerpt = apply_text_udf(
        partial(_extract_excerpts, min_match, seed_filter), _EXCERPT_SCHEMA
    ).alias("excerpt")
    excerpts = materialize(
        docs.select(doc_key(), doc_excerpt).select("doc", "excerpt.*")
    )
    candidate_docs = excerpts.filter("size(seeds) > 0").dropDuplicates(["doc"])

    pairs = _find_candidate_pairs(
        candidate_docs, SizedFrame(items, n_tokens), min_match, threshold
    )
    pairs_with_items = lookup_join(
        pairs, SizedFrame(items.drop("seeds"), n_tokens), ["item"]
    )
    by_block = pairs_with_items.groupBy("doc", expr(f"item div {_ITEMS_PER_BLOCK}"))
    blocks = by_block.agg(collect_list(struct("item_id", "tokens")).alias("items"))
    tiled = blocks.join(candidate_docs, "doc").select(
        "doc", "items", _match_tiles(min_match).alias("tiles")
    )
    covered_tokens_expr = "aggregate(tiles, 0L, (total, tile) -> total + tile.length)"
    exploded = tiled.selectExpr(
        "doc", "inline(arrays_zip(items, tiles)) AS (item, tiles)"
    )
    scored = exploded.selectExpr(
        "doc",
        "item.item_id",
        f"{covered_tokens_expr} / size(item.tokens) AS coverage",
        "tiles",
    )
    return excerpts.select("doc"), scored.filter(col("coverage") > threshold)


def _find_candidate_pairs(
    candidate_docs: DataFrame, items: SizedFrame, min_match: int, threshold: float
) -> DataFrame:
    """Return the ``doc, item`` pairs whose shared seeds could reach the coverage threshold.

    Template seeds are hot join keys that would pair every document containing them with every item
    containing them. If they cannot reach an item's threshold on their own, they are excluded from
    the join and assumed to match in every pair.
    """
    required_tokens = (size("tokens") * threshold).alias("needed")
    seeds = items.rows.select(
        "item", required_tokens, posexplode("seeds").alias("start", "seed")
    )
    template_seeds = (
        seeds.groupBy("seed").count().filter(col("count") > _TEMPLATE_SEED_THRESHOLD)
    )
    flagged_seeds = lookup_join(
        seeds,
        SizedFrame(template_seeds, items.size // _TEMPLATE_SEED_THRESHOLD),
        ["seed"],
        "left",
    )
    in_template = col("count").isNotNull()
    span = when(in_template, sequence("start", col("start") + min_match - 1))
    spans = collect_list(span).over(Window.partitionBy("item"))
    with_template_size = flagged_seeds.withColumn(
        "template", size(array_distinct(flatten(spans)))
    )
    can_skip_template = col("template") < col("needed")
    remaining_tokens = (
        col("needed") - when(can_skip_template, col("template")).otherwise(0)
    ).alias("lacking")
    inverted_index = (
        with_template_size.filter(~(in_template & can_skip_template))
        .groupBy("seed", "item", remaining_tokens)
        .count()
    )

    doc_seeds = candidate_docs.select(
        "doc", explode(array_distinct("seeds")).alias("seed")
    )
    by_pair = lookup_join(
        doc_seeds, SizedFrame(inverted_index, items.size), ["seed"]
    ).groupBy("doc", "item", "lacking")
    upper_bounds = by_pair.agg((F.sum("count") * min_match).alias("reach"))
    return upper_bounds.filter("reach >= lacking").select("doc", "item")


def _build_bloom_filter(items: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter of the benchmark's seeds."""
    index_bits = min(_FILTER_INDEX_BITS, n_seeds.bit_length() + 2)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {offset}) & 63))"
        for offset in _FILTER_PROBES
    )
    nonzero_words = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(shiftrightunsigned("seed", 64 - index_bits).alias("index"))
        .agg(expr(f"bit_or({mask_expr})").alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << index_bits, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(seed_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    index_bits = len(seed_filter).bit_length() - 1
    words = seed_filter[seeds >> np.uint64(64 - index_bits)]
    probes = [
        words >> ((seeds >> np.uint64(offset)) & np.uint64(63))
        for offset in _FILTER_PROBES
    ]
    return (np.bitwise_and.reduce(probes) & np.uint64(1)).astype(bool)


def _extract_excerpts(
    min_match: int, seed_filter: Broadcast | None, texts: pa.Array
) -> pa.StructArray:
    """Return each text's seeds that pass the filter, with their tokens and token positions."""
    words = Words.terms_of(texts)
    tokens = xxh64(words.vocabulary)[words.ids]
    text_indices = words.owners()
    token_indices = np.arange(len(tokens))
    seeds = rolling_hashes(np.pad(tokens, (0, min_match - 1)), min_match)
    seed_mask = token_indices + min_match <= words.offsets[text_indices + 1]
    if seed_filter is not None:
        seed_mask &= _might_contain(seed_filter.value, seeds)
    token_mask = (
        np.maximum.accumulate(np.where(seed_mask, token_indices + min_match, 0))
        > token_indices
    )

    def to_list_array(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
        offsets = np.searchsorted(np.flatnonzero(mask), words.offsets)
        return pa.ListArray.from_arrays(offsets, values[mask].view(np.int64))

    return to_struct_array(
        tokens=to_list_array(tokens, token_mask),
        positions=to_list_array(
            token_indices - words.offsets[text_indices], token_mask
        ),
        seeds=to_list_array(seeds, seed_mask),
    )


def _match_tiles(min_match: int) -> Column:
    """Return a column with the tiles of each of ``items`` in the excerpt ``tokens, positions``."""

    def iter_arrays(list_array: pa.Array, dtype: type) -> Iterator[np.ndarray]:
        return (row.values.to_numpy().view(dtype) for row in list_array)

    @arrow_udf("array<array<struct<item_start: long, doc_start: long, length: long>>>")
    def tile_blocks(
        blocks: pa.Array, doc_tokens: pa.Array, positions: pa.Array
    ) -> pa.Array:
        excerpts = map(
            Tokens, iter_arrays(doc_tokens, np.uint64), iter_arrays(positions, np.int64)
        )
        tiles = [
            list(
                map(
                    SeedIndex(excerpt, min_match).tiles,
                    iter_arrays(block.values, np.uint64),
                )
            )
            for excerpt, block in zip(excerpts, blocks)
        ]
        tile_type = pa.struct(dict.fromkeys(Tile._fields, pa.int64()))
        return pa.array(tiles, pa.list_(pa.list_(tile_type)))

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the result.
    return tile_blocks.asNondeterministic()("items.tokens", "tokens", "positions")
