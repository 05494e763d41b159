"""Queries that model the point cloud and its motion, holding out 20% of particles for scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from octgrove.models import kmeans, mixture, motion, species
from octgrove.operators.tracks import assemble_tracks
from octgrove.plans.checkpoints import new_work_folder
from octgrove.sources.datasets import read_cloud, read_dataset
from octgrove.sources.tables import overwrite_table, publish_report

_IS_HELD_OUT = "id % 5 = 0"


def kmeans_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 64 cluster centroids after ten k-means iterations, initialized on a regular grid."""
    return kmeans.kmeans_regions(read_cloud(spark, data_dir))


def fit_density_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 16-component Gaussian mixture to the particles in the training set."""
    return mixture.fit_density_mixture(
        read_cloud(spark, data_dir).filter(f"NOT {_IS_HELD_OUT}")
    )


def classify_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each particle's species and write an ``accuracy`` report for the held-out set."""
    traits = read_dataset(spark, data_dir, "particle_traits")
    work_dir = new_work_folder(spark)
    classified = species.classify_species(
        read_cloud(spark, data_dir), traits, expr(_IS_HELD_OUT)
    )
    predictions = overwrite_table(classified, f"{work_dir}/predictions")
    publish_report(species.held_out_accuracy(predictions), f"{work_dir}/accuracy")
    return predictions.drop("species")


def predict_track_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last position of each trajectory and write a ``median_errors`` report."""
    tracks = assemble_tracks(read_dataset(spark, data_dir, "track_samples"))
    predictions = motion.predict_last_positions(tracks)
    publish_report(
        motion.median_errors(predictions), f"{new_work_folder(spark)}/median_errors"
    )
    return predictions.drop("error", "step")
