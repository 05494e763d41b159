"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the retained documents with the
input schema. ``sf_dir`` also contains ``labels`` and ``benchmark``. See each stage's operator for
how it handles nulls, blank and long texts, duplicate rows and extra columns. Empty input produces
empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from octgrove.llm import decontamination, line_dedup, mixing, simhash, toxicity
from octgrove.llm.documents import read_table, get_tables_version
from octgrove.llm.queries import SOURCE_WEIGHTS
from octgrove.plans.checkpoints import new_work_folder
from octgrove.plans.folders import Folder

INPUTS = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents."""
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(*training_dfs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, and documents that lose all words.

    ``n_chars`` is recomputed, and is null when the text is null.
    """
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain more than half of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the mix: one row per document occurrence, to be read in ``slot``, ``start`` order."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, resume_in: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result to the shared directory.

    If ``resume_in`` is set, checkpoints are written there instead, and a rerun on the same input
    files resumes after the last completed stage. Nothing there is overwritten or deleted: each
    stage attempt writes to its own directory.
    """
    checkpoint_dir = new_work_folder(spark)
    if resume_in is not None:
        checkpoint_dir = f"{resume_in}/{get_tables_version(spark, sf_dir, *INPUTS)}"
    docs = read_table(spark, sf_dir, "documents")
    is_resuming = True
    for name, stage in STAGES:
        stage_dir = Folder(spark, f"{checkpoint_dir}/{name}")
        attempt = max(map(int, stage_dir.names()), default=0)
        is_resuming = is_resuming and stage_dir.exists(f"{attempt}/_SUCCESS")
        if not is_resuming:
            attempt += 1
            stage(spark, docs, sf_dir).write.parquet(stage_dir.path(f"{attempt}"))
        docs = spark.read.parquet(stage_dir.path(f"{attempt}"))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    parser.add_argument(
        "--resume-in", help="shared folder that keeps finished stages for a rerun"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    mixed_df = run(spark, args.tables, args.resume_in)
    mixed_df.orderBy("slot", "start").write.parquet(args.output)


if __name__ == "__main__":
    main()
