"""Serialization of the compressed messages exchanged between document blocks and model shards.

Using one Spark row per token would shuffle more than ten times the size of the text. Instead, each
message is a single row that holds all the data one block sends to one shard.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

RESPONSE_SCHEMA = "block long, shard long, answer binary"


def pack_ints(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with Zstandard."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    compressed_planes = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *compressed_planes, compressor.flush()])


def unpack_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return sum(plane.astype(np.int64) << 8 * i for i, plane in enumerate(planes))


def pack_sorted_rows(rows: np.ndarray) -> list[bytes]:
    """Compress each column of a matrix using delta and zigzag encoding."""
    deltas = np.diff(rows, axis=0, prepend=0)
    return [pack_ints(column) for column in ((deltas << 1) ^ (deltas >> 63)).T]


def unpack_sorted_rows(columns: Sequence[bytes]) -> np.ndarray:
    zigzag_columns = map(unpack_ints, columns)
    return np.column_stack(
        [np.cumsum((column >> 1) ^ -(column & 1)) for column in zigzag_columns]
    )


def pack_words(words: pa.Array) -> bytes:
    """Compress a non-empty array of strings, which must not contain line feeds."""
    word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string()))
    return zstandard.compress(pc.binary_join(word_list, "\n")[0].as_buffer())


def unpack_words(packed: bytes) -> pa.Array:
    return pc.split_pattern(
        pa.array([zstandard.decompress(packed)], pa.string()), "\n"
    ).flatten()


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return ``(shard, indices)`` pairs in ascending shard order."""
    order = np.argsort(shards, kind="stable")
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    return zip(shards[order[starts]].tolist(), np.split(order, starts[1:]))


def build_responses(
    requests: pa.Table, lengths: Sequence[int], values: np.ndarray
) -> pa.Table:
    """Split a shard's concatenated ``values`` by ``lengths`` into one response per request."""
    responses = [
        pack_ints(chunk)
        for chunk in np.split(values, np.cumsum(lengths, dtype=int))[:-1]
    ]
    return requests.select(["block", "shard"]).append_column(
        "answer", pa.array(responses, "binary")
    )


def join_responses(
    blocks: DataFrame, responses: DataFrame, output_col: str
) -> DataFrame:
    """Join each block to its responses, sorted by shard. They never exceed the block's size."""
    sorted_responses = sort_array(collect_list(struct("shard", "answer")))["answer"]
    return blocks.join(
        responses.groupBy("block")
        .agg(sorted_responses.alias(output_col))
        .hint("merge"),
        "block",
    )


def restore_request_order(responses: Sequence[bytes], shards: np.ndarray) -> np.ndarray:
    """Unpack a block's responses into request order, given the shard of each requested item."""
    values = np.empty(len(shards), np.int64)
    values[np.argsort(shards, kind="stable")] = np.concatenate(
        [*map(unpack_ints, responses)]
    )
    return values


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
