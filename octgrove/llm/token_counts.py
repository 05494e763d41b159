"""Count tokens without tokenizing each document in full.

A tokenizer splits text into pre-tokens (roughly words), and no piece crosses a pre-token boundary.
A text's token count is therefore the sum over its pre-tokens, and each distinct pre-token only
needs to be encoded once. Its piece count is then joined to its frequency in each document.

Frequent pre-tokens would be hot keys in that join, so they are broadcast in a size-limited lookup
table. The rest are shuffled by pre-token and encoded within each partition.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    sequence,
    when,
)

from octgrove.llm.documents import doc_key, sanitize_text
from octgrove.llm.vocabularies import Vocabulary, get_vocabulary_class
from octgrove.llm.words import slice_batches
from octgrove.plans import limits
from octgrove.plans.checkpoints import materialize

_SLICE_BYTES = 4 << 20
# For the broadcast row limit, a pre-token counts as one row plus one more per this many bytes.
_ROW_BYTES = 32


def count_tokens(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row, as if its full text were encoded.

    ``model_file`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. BOS and EOS
    tokens are not counted, nothing is truncated, and null or empty text has zero tokens. Duplicate
    rows are preserved, each with the count for a single copy. Models whose pieces cross pre-token
    boundaries are rejected.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary_cls = get_vocabulary_class(model_file)
    model_broadcast = sc.broadcast(Path(model_file).read_bytes())

    def load_vocabulary() -> Vocabulary:
        return vocabulary_cls(model_broadcast.value)

    @arrow_udf("long")
    def count_pieces_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_count_pieces, load_vocabulary()), batches)

    load_vocabulary().check()
    frequent = _find_frequent_pre_tokens(docs, load_vocabulary).withColumn(
        "pieces", count_pieces_udf("pre_token")
    )

    # Each document emits a subtotal row for its frequent pre-tokens and one row per rare pre-token.
    partial_counts = docs.select(doc_key(), sanitize_text()).mapInArrow(
        partial(
            _split_frequent_and_rare_pre_tokens,
            load_vocabulary,
            sc.broadcast(frequent.toArrow()),
        ),
        "doc_id long, digest long, n_bytes long, pre_token binary, amount long",
    )
    is_subtotal = col("pre_token").isNull()
    partition_key = when(is_subtotal, F.hash("doc_id", "digest")).otherwise(
        F.hash("pre_token")
    )
    shuffled = partial_counts.repartition(partition_key).sortWithinPartitions(
        "pre_token"
    )
    totals = (
        shuffled.withColumn(
            "tokens", col("amount") * coalesce(count_pieces_udf("pre_token"), lit(1))
        )
        .groupBy("doc_id", "digest")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            count("n_bytes").alias("rows"),
            F.sum("tokens"),
        )
    )
    exploded = totals.withColumn("row", explode(sequence(lit(1), "rows")))
    return exploded.selectExpr(
        "doc_id", "n_bytes", "`sum(tokens)` div rows AS n_tokens"
    )


def _find_frequent_pre_tokens(
    docs: DataFrame, load: Callable[[], Vocabulary]
) -> DataFrame:
    """Return the most frequent pre-tokens that fit within the broadcast limit."""
    repeat_counts = docs.select(sanitize_text()).mapInArrow(
        partial(_count_repeated_pre_tokens, load), "pre_token binary, n long"
    )
    frequency_bucket = floor(4 * log2(F.sum("n"))).alias("rank")
    bucketed = materialize(repeat_counts.groupBy("pre_token").agg(frequency_bucket))
    remaining_rows = limits.max_broadcast_rows(docs.sparkSession)
    min_bucket = None
    n_rows = expr(f"sum(1 + length(pre_token) div {_ROW_BYTES})")
    for bucket, bucket_rows in sorted(
        bucketed.groupBy("rank").agg(n_rows).collect(), reverse=True
    ):
        remaining_rows -= bucket_rows
        if remaining_rows >= 0:
            min_bucket = bucket
    return bucketed.filter(col("rank") >= lit(min_bucket)).select("pre_token")


def _count_repeated_pre_tokens(
    load: Callable[[], Vocabulary], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = load()
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = vocabulary.pre_tokens(batch["text"])
        counts = np.bincount(words.ids)
        yield pa.record_batch({"pre_token": words.vocabulary, "n": counts}).filter(
            counts > 1
        )


def _split_frequent_and_rare_pre_tokens(
    load: Callable[[], Vocabulary],
    frequent: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = load()
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = vocabulary.pre_tokens(batch["text"])
        text_indices, word_ids, frequencies = words.frequencies()
        lookup_indices = pc.index_in(words.vocabulary, frequent.value["pre_token"])
        piece_counts = (
            frequent.value["pieces"]
            .take(lookup_indices)
            .fill_null(0)
            .to_numpy()[word_ids]
        )
        is_rare = piece_counts == 0
        subtotal_columns = {
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "pre_token": pa.nulls(len(batch), pa.binary()),
            "amount": np.bincount(
                text_indices, piece_counts * frequencies, len(batch)
            ).astype(np.int64),
        }
        rare_columns = {
            "n_bytes": pa.nulls(is_rare.sum(), pa.int64()),
            "pre_token": words.vocabulary.take(word_ids[is_rare]),
            "amount": frequencies[is_rare],
        }
        for doc_keys, columns in (batch["doc"], subtotal_columns), (
            batch["doc"].take(text_indices[is_rare]),
            rare_columns,
        ):
            yield pa.record_batch(
                dict(zip(["doc_id", "digest"], doc_keys.flatten())) | columns
            )


def _count_pieces(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    dictionary_array = pc.dictionary_encode(words)
    distinct_words = (
        dictionary_array.dictionary.cast(pa.string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    piece_counts = vocabulary.count_pieces(distinct_words)
    return pa.array(np.fromiter(piece_counts, np.int64, len(distinct_words))).take(
        dictionary_array.indices
    )
