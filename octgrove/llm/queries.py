"""Predefined text queries over a directory of Parquet tables; each takes ``(spark, data_dir)``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from octgrove.llm import (
    decontamination,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from octgrove.llm.documents import read_table
from octgrove.llm.html.extraction import extract_main_text
from octgrove.llm.ngrams.model import train_model

# Mixing weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def toxicity_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and predict each document's toxicity and category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    classifier_chain = toxicity.train_on_labels(
        docs, read_table(spark, data_dir, "labels")
    )
    return toxicity.classify(docs, classifier_chain)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain more than half of a benchmark item, in any order."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mixture."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 10% holdout."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 10
    model, scores = train_model(
        read_table(spark, data_dir, "documents"), learn=fold != 0
    )
    return scores.select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.counts.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's formatted secret spans, with counts and a hash of base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, using the tokenizer in ``$TOKENIZER_DIR``."""
    model_file = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), model_file
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality.measure_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )
