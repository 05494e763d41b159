"""Helpers for reading and keying documents, and for filtering and deduplicating them by key."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from octgrove.plans.checkpoints import materialize_with_count
from octgrove.plans.joins import hint_shuffle_hash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, selecting and casting its schema's columns by name.

    Also lowers the Arrow batch size unless the session already sets it: text columns fill Spark's
    default 64 MB batches, and the JVM and the Python worker each hold several at once.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "15m")
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return df.select(*(col(column).cast(dtype) for column, dtype in fields))


def get_tables_version(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a fingerprint that changes when a non-empty file is added, removed or rewritten."""
    file_hash = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    tables = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in table_names)
    hashes_df = reduce(
        DataFrame.union, (table.selectExpr(f"{file_hash} AS stamp") for table in tables)
    )
    return (
        hashes_df.distinct().selectExpr("hex(coalesce(bit_xor(stamp), 0))").first()[0]
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def doc_key(*extra_cols: str) -> Column:
    """Build the non-null join key ``doc`` from the id and a hash of the text and ``extra_cols``."""
    digest = xxhash64(sanitize_text(), *extra_cols).alias("digest")
    return struct(col("doc_id").cast("long").alias("doc_id"), digest).alias("doc")


def pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc, row``, packing each row into a struct to avoid column name collisions."""
    return docs.select(doc_key(*extra_cols), struct("*").alias("row"))


def exclude_docs(packed_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the packed rows whose ``doc`` key is not in ``rejected_df``."""
    return packed_df.join(
        hint_shuffle_hash(materialize_with_count(rejected_df.select("doc").distinct())),
        "doc",
        "left_anti",
    )


def deduplicate_docs(packed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one packed row per ``doc`` key.

    ``keys_df`` is a narrow table with the ``doc`` key of every row. It identifies the duplicate
    rows, so that only their texts need to be sorted.
    """
    duplicate_keys = materialize_with_count(
        keys_df.groupBy("doc").count().filter("count > 1").select("doc")
    )
    if not duplicate_keys.size:
        return packed_df
    deduped_df = packed_df.join(
        hint_shuffle_hash(duplicate_keys), "doc", "left_semi"
    ).dropDuplicates(["doc"])
    return packed_df.join(
        hint_shuffle_hash(duplicate_keys), "doc", "left_anti"
    ).unionByName(deduped_df)
