from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from octgrove.models import mixture, motion, species
from octgrove.operators.tracks import assemble_tracks, kept_samples
from octgrove.queries import learning, sql
from octgrove.sources.datasets import SCHEMAS, read_cloud, read_dataset
from tests import brute_force
from tests.comparing import run_sql
from tests.made_up import POINT_SCHEMA, START_TIME, numbered


def mean_log_density(positions, weights, means, stdevs):
    z_scores = (positions[:, None] - means) / stdevs
    log_terms = np.log(weights + 1e-300) - (z_scores**2 / 2 + np.log(stdevs)).sum(
        axis=2
    )
    return np.logaddexp.reduce(log_terms, axis=1).mean()


def test_kmeans_matches_reference_lloyd_iterations(spark, tables):
    positions = brute_force.load_point_cloud(tables)[1]
    centroids = (np.array([(n % 4, n // 4 % 4, n // 16) for n in range(64)]) + 0.5) / 4
    for _ in range(10):
        assignments = np.argmin(
            [
                brute_force.compute_distances(centroid, positions)
                for centroid in centroids
            ],
            axis=0,
        )
        for cluster_id in set(assignments):
            centroids[cluster_id] = positions[assignments == cluster_id].mean(axis=0)
    actual = learning.kmeans_regions(spark, tables).toPandas().sort_values("centre_no")
    assert list(actual["n_points"]) == list(np.bincount(assignments, minlength=64))
    np.testing.assert_allclose(actual[["x", "y", "z"]], centroids, rtol=1e-9)


def test_mixture_outperforms_single_gaussian_on_held_out_points(spark, tables):
    ids, positions = brute_force.load_point_cloud(tables)
    training = positions[ids % 5 != 0]
    held_out = positions[ids % 5 == 0]
    model = learning.fit_density_mixture(spark, tables).toPandas().to_numpy()
    weights = model[:, 1]
    means = model[:, 2:5]
    stdevs = model[:, 5:]
    assert list(model[:, 0]) == list(range(16)) and np.isfinite(model).all()
    assert (
        weights.sum() == pytest.approx(1)
        and weights.min() >= 0
        and stdevs.min() >= 0.001
    )
    baseline = mean_log_density(
        held_out, 1, training.mean(axis=0), training.std(axis=0)
    )
    assert mean_log_density(held_out, weights, means, stdevs) >= baseline + 0.6


def test_species_classifier_outperforms_majority_class_baseline(spark, data_dir):
    predictions = (
        learning.classify_species(spark, data_dir).toPandas().sort_values("id")
    )
    labels_sql = (
        f"SELECT id, species FROM {sql.CLOUD} LEFT JOIN particle_traits USING (id)"
    )
    ground_truth = run_sql(f"{labels_sql} ORDER BY id", data_dir).to_pandas()
    subset = np.where(
        ground_truth["species"].isna(),
        "unlabelled",
        np.where(ground_truth["id"] % 5, "train", "test"),
    )
    assert (list(predictions["id"]), list(predictions["subset"])) == (
        list(ground_truth["id"]),
        list(subset),
    )
    assert set(predictions["predicted"]) <= set(
        ground_truth["species"][subset == "train"]
    )
    held_out = ground_truth["species"][subset == "test"]
    accuracy = (
        predictions["predicted"].to_numpy()[subset == "test"] == held_out
    ).mean()
    assert accuracy >= held_out.value_counts(normalize=True).max() + 0.3


def test_held_out_labels_do_not_leak_into_classifier(spark, odd_dir):
    is_held_out = expr("id % 5 = 0")
    traits = read_dataset(spark, odd_dir, "particle_traits")
    traits = traits.withColumn(
        "species", when(is_held_out, "unseen").otherwise(col("species"))
    )
    predictions = species.classify_species(
        read_cloud(spark, odd_dir), traits, is_held_out
    )
    assert predictions.where("predicted IS NULL").isEmpty()
    assert species.held_out_accuracy(predictions).first()[1:] == (0.0, 1.0)


def test_motion_model_outperforms_last_position_baseline(spark, data_dir):
    ground_truth = run_sql(
        f"""SELECT id, sampled_at, [x, y, z] AS hidden, lag([x, y, z]) OVER along AS previous
            FROM {sql.tracks()} WINDOW along AS (PARTITION BY id ORDER BY sampled_at)
            QUALIFY row_number() OVER along >= 5 AND lead(id) OVER along IS NULL ORDER BY id""",
        data_dir,
    )
    predictions = (
        learning.predict_track_position(spark, data_dir).toArrow().sort_by("id")
    )
    assert (
        predictions.select([0, 1]).to_pylist()
        == ground_truth.select([0, 1]).to_pylist()
    )
    held_out, previous = (
        np.array(ground_truth[name].to_pylist()) for name in ("hidden", "previous")
    )
    errors = brute_force.compute_distances(
        np.column_stack([predictions[axis] for axis in "xyz"]), held_out
    )
    assert np.median(errors) <= 0.4 * np.median(
        brute_force.compute_distances(previous, held_out)
    )


def test_held_out_positions_do_not_leak_into_motion_model(spark, odd_dir, tight_limits):
    samples = kept_samples(read_dataset(spark, odd_dir, "track_samples"))
    is_last = col("sampled_at") == F.max("sampled_at").over(Window.partitionBy("id"))
    masked_samples = samples.withColumn(
        "x", when(is_last, expr("0F")).otherwise(col("x"))
    )
    predictions, masked_predictions = (
        np.array(
            sorted(
                motion.predict_last_positions(assemble_tracks(df))
                .select("id", "x", "y", "z")
                .collect()
            )
        )
        for df in (samples, masked_samples)
    )
    assert len(predictions) > 3 and np.isfinite(predictions).all()
    np.testing.assert_allclose(predictions, masked_predictions, rtol=1e-9)


def test_species_classifier_handles_high_cardinality_labels(spark):
    position_exprs = (
        "id % 6 / 6 AS x",
        "id div 6 % 5 / 5 AS y",
        "id div 30 % 5 / 5 AS z",
    )
    ids_df = spark.range(9000)
    traits = ids_df.selectExpr(
        "id", "1D mass", "1F temperature", "string(id % 150) species"
    )
    predictions = species.classify_species(
        ids_df.selectExpr("id", *position_exprs), traits, expr("id < 900")
    )
    assert predictions.select("predicted").distinct().count() == 150
    assert species.held_out_accuracy(predictions).first().accuracy > 0.95


def test_motion_model_trains_on_short_tracks(spark):
    """Each particle oscillates, so constant-velocity extrapolation would mispredict it."""
    rows = [
        (
            id_,
            START_TIME + timedelta(minutes=step),
            0.1 + id_ / 500 + 0.01 * (step % 2),
            0.5,
            0.5,
        )
        for id_ in range(300)
        for step in range(5)
    ]
    samples = spark.createDataFrame(rows, SCHEMAS["carrier_samples"])
    errors = motion.median_errors(
        motion.predict_last_positions(assemble_tracks(samples))
    ).first()
    assert errors.n_tracks == 300 and errors.median_error < 0.5 * errors.median_step


def test_mixture_resolves_components_below_grid_resolution(spark):
    rng = np.random.default_rng(0)
    positions = np.vstack(
        [rng.normal(0.3, 0.001, (3000, 3)), rng.normal(0.3, 0.004, (3000, 3))]
    )
    model = mixture.fit_density_mixture(
        spark.createDataFrame(numbered(positions), POINT_SCHEMA)
    )
    narrow_weight = model.where("x_stdev < 0.0013").agg(F.sum("weight")).first()[0]
    assert narrow_weight == pytest.approx(0.5, abs=0.1)
