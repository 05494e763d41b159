"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks of equal word count. Slot ``i`` of the mix is assigned to the source whose
cumulative weight interval contains the ``i``-th van der Corput point, and a source's ``n``-th slot
takes its ``n``-th block. Any contiguous range of the mix therefore matches the target proportions,
with an error in blocks that grows only logarithmically with the length of the range.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
)

from octgrove.llm.documents import (
    WORD_PATTERN,
    pack_rows,
    doc_key,
    deduplicate_docs,
    sanitize_text,
)
from octgrove.plans.checkpoints import (
    SizedFrame,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)
from octgrove.plans.joins import hint_shuffle_hash, lookup_join
from octgrove.plans.limits import partitions_for
from octgrove.plans.ranking import with_exclusive_running_sum

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The plan for a weighted mix of sources.

    ``pieces`` has one row per span of a document's words within a block: ``slot, source, block,
    doc_id, epoch, first_word, n_words`` and ``start``, the span's offset in its source's stream.
    Sorting by ``slot`` and ``start`` gives the order of the mix. Slot numbers are not contiguous.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, first_slot`` per input row.

        ``taken`` is the number of words sampled from the document, including repeats.
        """
        doc_usage = self.pieces.groupBy("row_no").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(doc_usage, "row_no", "left").selectExpr(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "origin.source",
            "first_slot",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, text, source, epoch, slot, start, taken`` per document occurrence.

        ``docs`` must be the rows the plan was built from. A document gets the slot of its first
        word. The last document of each source is truncated after the word that reaches the target.
        """
        occurrences = self.pieces.groupBy(
            "doc", "row_no", "size", "source", "epoch"
        ).agg(
            F.min("slot").alias("slot"),
            F.min("start").alias("start"),
            F.sum("n_words").alias("taken"),
        )
        unique_docs = deduplicate_docs(
            pack_rows(docs.select("doc_id", "text", "source"), "source"), self.documents
        )
        spaced_words = regexp_extract_all(
            "row.text", lit(rf"\G[\x20\x09-\x0D]*{WORD_PATTERN}"), 0
        )
        truncated = array_join(F.slice(spaced_words, 1, col("taken").cast("int")), "")
        text = when(col("taken") < col("size"), truncated).otherwise(col("row.text"))
        return unique_docs.join(
            hint_shuffle_hash(materialize_with_count(occurrences)), "doc"
        ).select(
            "doc.doc_id",
            text.alias("text"),
            "source",
            "epoch",
            "slot",
            "start",
            "taken",
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``doc_id, text, source`` rows with ``budget`` times their total word count.

    ``weights`` is either a mapping from source to weight, where unlisted sources get weight 0, or
    a sequence that is cycled over the sources in code-point order, with the null source last.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources by weight. Each source contributes its target, rounded to a whole word.

    Null and blank texts have size 0 and are never sampled. Duplicate rows are separate documents.
    The result depends only on the rows and the seed, not on row order or partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, budget) < 0
        or min(max_epochs, block_words) < 1
    ):
        raise ValueError(
            "weights and budget cannot be negative, nor epochs and blocks below 1"
        )
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    row_no = monotonically_increasing_id().alias("row_no")
    doc_sizes = materialize(docs.select(doc_key("source"), source_key, size, row_no))

    sources = _add_word_targets(
        _assign_source_weights(doc_sizes, weights), budget, max_epochs
    )
    documents = lookup_join(doc_sizes, sources, ["origin"])
    blocks = _blocks(documents, block_words, seed)
    pieces = blocks.join(_schedule_blocks(sources, block_words), ["source_no", "block"])
    return MixPlan(
        documents, pieces.selectExpr("*", "doc.doc_id", "origin.source").drop("origin")
    )


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("unnamed", col("origin.source").isNull())
    numbered = with_exclusive_running_sum(
        sources, [], ["unnamed", "origin"], lit(1), "source_no"
    )
    if isinstance(weights, Mapping):
        source_col = col("origin.source")
        weight_cases = (
            when(source_col.eqNullSafe(source), value)
            for source, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0))
    else:
        weight_index = (col("source_no") % len(weights)).cast("int")
        weight = get(array(*map(lit, weights)), weight_index)
    return numbered.withColumn("weight", weight.cast("double")).drop("unnamed")


def _add_word_targets(sources: DataFrame, budget: float, max_epochs: int) -> SizedFrame:
    """Add ``target`` and ``quota``, which is the target rounded to a whole number of words.

    Uses water-filling: all uncapped sources get the same number of words per unit of weight.
    Sources reach their caps in order of cap / weight, so that rate is the maximum over all
    prefixes of capped sources of the remaining words divided by the remaining weight.
    """
    cap = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    sources, metrics = materialize_with_metrics(
        sources.withColumn("cap", cap),
        n="count(*)",
        words="sum(source_size)",
        weight="sum(weight)",
    )
    weighted = sources.filter("weight > 0").selectExpr("*", "cap / weight AS reach")
    for name in ("cap", "weight"):
        weighted = with_exclusive_running_sum(
            weighted, [], ["reach", "source_no"], col(name), f"{name}_ahead"
        )
    remaining_words = budget * (metrics["words"] or 0) - col("cap_ahead")
    remaining_weight = greatest(
        (metrics["weight"] or 0) - col("weight_ahead"), "weight"
    )
    words_per_weight = (
        weighted.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least(col("cap").cast("double"), col("weight") * words_per_weight)
    with_targets = sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )
    return SizedFrame(with_targets.drop("cap", "weight"), metrics["n"])


def _schedule_blocks(sources: SizedFrame, block_words: int) -> DataFrame:
    """Assign a source block to each slot, returning ``slot, source_no, block``.

    Scaled by 2^m, the first 2^m van der Corput points are the integers below 2^m. Because weights
    are measured in blocks, each source gets exactly as many slots as it has blocks.
    """
    n_blocks = expr(f"(quota + {block_words - 1}) div {block_words}").alias("n_blocks")
    block_counts = sources.rows.filter("quota > 0").select("source_no", n_blocks)
    intervals = with_exclusive_running_sum(
        block_counts, [], ["source_no"], col("n_blocks"), "low"
    )
    intervals, metrics = materialize_with_metrics(
        intervals, total="coalesce(sum(n_blocks), 0)"
    )
    n_bits = metrics["total"].bit_length()

    # Bin by the mean interval width so that the point-in-interval range join becomes an equi-join.
    bin_width = max(1, -(-metrics["total"] // max(1, sources.size)))
    bins_expr = f"explode(sequence(low div {bin_width}, (low + n_blocks - 1) div {bin_width})) AS cell"
    binned_intervals = SizedFrame(
        intervals.selectExpr("*", bins_expr), 2 * sources.size
    )
    spark = intervals.sparkSession
    slots = spark.range(
        2**n_bits, numPartitions=partitions_for(spark, 2**n_bits)
    ).toDF("slot")
    points = slots.withColumn("point", _van_der_corput(col("slot"), n_bits))
    candidates = lookup_join(
        points.selectExpr("*", f"point div {bin_width} AS cell"),
        binned_intervals,
        ["cell"],
    )
    assigned_slots = candidates.filter(
        "point >= low AND point < low + n_blocks"
    ).select("slot", "source_no")
    return with_exclusive_running_sum(
        assigned_slots, ["source_no"], ["slot"], lit(1), "block"
    )


def _van_der_corput(index: Column, n_bits: int) -> Column:
    """Return the lowest ``n_bits`` bits of ``index`` in reverse order."""
    reversed_bits = (
        shiftright(index, i).bitwiseAND(1) * 2 ** (n_bits - 1 - i)
        for i in range(n_bits)
    )
    return sum(reversed_bits, lit(0).cast("long"))


def _blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source per epoch, truncate its stream at the quota, and split it into blocks."""
    doc_cols = ["row_no", "doc", "origin", "source_no", "size"]
    epochs_expr = "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
    occurrences = documents.filter("size > 0 AND quota > 0").selectExpr(
        *doc_cols, "quota", epochs_expr
    )
    hashed = occurrences.withColumn("draw", xxhash64("doc", "epoch", lit(seed)))
    order_cols = ["epoch", "draw", "row_no"]
    stream = with_exclusive_running_sum(
        hashed, ["source_no"], order_cols, col("size"), "opens"
    )
    within_quota = stream.filter("opens < quota").selectExpr(
        "*", "least(opens + size, quota) AS closes"
    )
    blocks_expr = f"explode(sequence(opens div {block_words}, (closes - 1) div {block_words})) AS block"
    start_expr = f"greatest(opens, block * {block_words})"
    return within_quota.selectExpr("*", blocks_expr).selectExpr(
        *doc_cols,
        "epoch",
        "block",
        f"{start_expr} AS start",
        f"{start_expr} - opens AS first_word",
        f"least(closes, (block + 1) * {block_words}) - {start_expr} AS n_words",
    )
