"""The insults and labels in these tests are synthetic."""

import random

import numpy as np
import pytest

from octgrove.llm import toxicity
from octgrove.llm.documents import read_table
from octgrove.llm.logistic import SparseFeature, fit_logistic, sigmoid
from tests.llm.made_up import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, insults):
    words = generate_text(seed).split(" ")
    rng = random.Random(seed)
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def chain(spark):
    insult_groups = {
        0: ["idiot", "Moron!"],
        1: ["scum", "trash,"],
        2: ["grumfa", "grumfig", "grumfos"],
    }
    rows = [
        (
            n,
            (
                generate_toxic_text(n, insult_groups[n % 9])
                if n % 9 in insult_groups
                else generate_text(n)
            ),
        )
        for n in range(450)
    ]
    labels = [(n, int(n % 9 in insult_groups)) for n in range(450)] + [
        (None, 1),
        (900, None),
        (9, 0),
    ]
    docs = documents(spark, rows + make_edge_case_documents())
    return toxicity.train_on_labels(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_predicts_categories_for_unseen_texts(spark, chain):
    rows = [
        (1, generate_toxic_text(1001, ["IDIOT"])),
        (2, generate_toxic_text(1002, ["scum"])),
        (3, generate_toxic_text(1003, ["grumfest"])),
        (4, generate_text(1004)),
        (5, generate_text(1005, 30_000) + " you moron"),
    ]
    predictions = sorted(toxicity.classify(documents(spark, rows), chain).collect())
    assert [row.toxic for row in predictions] == [True, True, True, False, True]
    predicted_categories = [
        {name for name in chain.categories if row[f"p_{name}"] > 0.5}
        for row in predictions
    ]
    assert predicted_categories[:3] == [
        {"insult", "toxic"},
        {"contempt", "toxic"},
        {"other_abuse", "toxic"},
    ]


def test_distinguishes_multiple_forms_of_stem_from_single_benign_word(spark):
    def make_text(seed, n_forms):
        forms = (
            [f"grumf{seed}x{form % n_forms}" for form in range(2)] if n_forms else []
        )
        return " ".join([generate_text(seed), *forms])

    rows = [(n, make_text(n, n % 3)) for n in range(360)]
    labels = spark.createDataFrame(
        [(n, int(n % 3 == 2)) for n in range(300)], LABEL_SCHEMA
    )
    model = toxicity.train_on_labels(documents(spark, rows), labels)
    predictions = toxicity.classify(documents(spark, rows[300:]), model)
    assert sorted(row.doc_id for row in predictions.filter("toxic").collect()) == [
        *range(302, 360, 3)
    ]


def test_chained_classifiers_use_earlier_probabilities(chain):
    assert [len(weights) for weights in chain.chain_weights] == [0, 1, 2, 3, 4]
    insult_weight, contempt_weight, _, _ = chain.chain_weights[-1]
    assert insult_weight > 1 and contempt_weight > 1


def test_out_of_fold_predictions_have_no_label_leakage():
    indices = np.arange(200)
    target = (indices % 20 == 0).astype(int)
    fold = indices % 5
    leaky_feature = SparseFeature(np.flatnonzero(target), np.ones(10))
    bias, (weight,), out_of_fold = fit_logistic([leaky_feature], target, fold, 5)
    assert sigmoid(bias + weight) > 0.8
    assert out_of_fold[target == 1].max() < 0.1


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(spark, chain):
    docs = documents(spark, [*make_edge_case_documents(), (7, "idiot moron")])
    prediction_counts = collect_row_counts(
        toxicity.classify(docs, chain).select("toxic")
    )
    assert prediction_counts == {(False,): len(make_edge_case_documents()), (True,): 1}
    assert collect_row_counts(toxicity.drop_toxic(docs, chain)) == collect_row_counts(
        documents(spark, make_edge_case_documents())
    )


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, [])
    untrained_model = toxicity.train_on_labels(
        empty_df, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert toxicity.classify(empty_df, untrained_model).count() == 0
    assert (
        toxicity.drop_toxic(documents(spark, [(1, "idiot")]), untrained_model).count()
        == 1
    )


def test_training_sample_respects_max_rows(spark):
    docs = documents(spark, [(n % 30, generate_text(n)) for n in range(60)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    assert toxicity.sample_labelled_docs(docs, labels, max_rows=20).count() == 20


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_on_labels(docs, labels.filter("doc_id % 4 != 0"))
    held_out_labels = labels.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    confusion_matrix = collect_row_counts(
        toxicity.classify(docs, model)
        .join(held_out_labels, "doc_id")
        .select("truth", "toxic")
    )
    assert (
        confusion_matrix[True, True] + confusion_matrix[False, False]
        > 0.9 * confusion_matrix.total()
    )
    assert confusion_matrix[True, True] > confusion_matrix[False, True]
