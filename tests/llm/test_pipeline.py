"""The documents, insults and labels in these tests are synthetic."""

from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from octgrove.llm.documents import SCHEMAS
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)

BENCHMARK_TEXT = generate_text(500, 36)
LONG_TEXT = generate_text(501, 3000)
TOXIC_DOCS = {n: f"{generate_text(n)} idiot moron" for n in range(30)}
CLEAN_DOCS = {n: generate_text(n) for n in range(30, 120)} | {120: LONG_TEXT}
INJECTED_DOCS = {
    200: f"{generate_text(200)}\n{generate_text(30, 12)}!",
    201: generate_text(31),
    202: LONG_TEXT.replace("\n", " "),
    203: f"{generate_text(203)} {' '.join(BENCHMARK_TEXT.splitlines()[::-1])}",
}


def make_document_rows(texts):
    return [
        (n, text, "en", f"s{len(text or '') % 3}", len(text or "")) for n, text in texts
    ]


def write_corpus(spark, output_dir, texts):
    labels = [(n, 1, int(n in TOXIC_DOCS)) for n in texts if n % 3 and n < 120]
    tables = {
        "documents": make_document_rows(texts.items()),
        "labels": labels,
        "benchmark": [(1, BENCHMARK_TEXT)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        TOXIC_DOCS | CLEAN_DOCS | INJECTED_DOCS,
    )


def test_each_stage_drops_expected_documents_and_handles_edge_cases(
    spark, corpus, tmp_path
):
    rows = make_document_rows(
        [
            *(TOXIC_DOCS | CLEAN_DOCS | INJECTED_DOCS).items(),
            *make_edge_case_documents(),
        ]
    ) + [(None,) * 5]
    docs = documents(spark, rows, SCHEMAS["documents"])
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs.dtypes
        dropped_rows = (
            docs.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .orderBy("doc_id")
            .collect()
        )
        dropped_by_stage[name], docs = [row.doc_id for row in dropped_rows], output_df
    assert dropped_by_stage == {
        "toxicity": list(TOXIC_DOCS),
        "line_dedup": [201],
        "simhash_near_dedup": [None, None, 202, 901, 902, 904],
        "benchmark_decontamination": [203],
    }
    deduped_row = docs.filter("doc_id = 200").drop("lang", "source").first()
    assert deduped_row == (
        200,
        generate_text(200),
        len(generate_text(200)),
        *CONFLICTING_COLUMN_NAMES,
    )
    mixed = corpus_pipeline.mix(spark, docs, corpus)
    n_words = sum(len(words_of(row.text)) for row in docs.collect())
    assert mixed.select(F.sum("taken")).first()[0] == pytest.approx(n_words, abs=2)


def test_mix_contains_only_documents_that_pass_all_stages(spark, corpus):
    output_ids = {row.doc_id for row in corpus_pipeline.run(spark, corpus).collect()}
    assert output_ids <= {*CLEAN_DOCS, 200} and len(output_ids) > len(CLEAN_DOCS) / 2


def test_rerun_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    input_dir = write_corpus(spark, tmp_path / "tables", CLEAN_DOCS)
    checkpoint_dir = str(tmp_path / "kept")
    calls = []

    def run_with_filters(**conditions):
        def stage(name, spark, docs, sf_dir):
            calls.append(name)
            return docs.filter(conditions[name])

        stages = [(name, partial(stage, name)) for name in conditions]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, input_dir, checkpoint_dir).collect()
        )

    with pytest.raises(PySparkException, match="made-up crash"):
        run_with_filters(
            low="doc_id < 36", even="raise_error('made-up crash ' || doc_id) IS NULL"
        )
    assert run_with_filters(low="doc_id < 36", even="doc_id % 2 = 0") == [30, 32, 34]
    assert calls == ["low", "even", "even"]

    new_docs = spark.createDataFrame(
        make_document_rows([(2, "new")]), SCHEMAS["documents"]
    )
    new_docs.write.parquet(f"{input_dir}/documents.parquet", "append")
    assert run_with_filters(low="doc_id < 36", even="doc_id % 2 = 0") == [2, 30, 32, 34]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).count() == 0
