"""Species classification from a particle's position, local density and measurements."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from octgrove.functions.coordinates import AXES, is_finite
from octgrove.functions.geometry import distance
from octgrove.operators.octree import Octree
from octgrove.plans import limits
from octgrove.plans.checkpoints import materialize
from octgrove.plans.joins import lookup_join

_FEATURES = [*AXES, "off_centre", "density", "mass", "temperature"]
# Local density is estimated from the smallest cell containing about this many points.
_DENSITY_POINTS = 64
# Tree splits depend only on ordering, so a value below all valid ones can encode missing data.
_MISSING_SENTINEL = -1e30


def classify_species(
    points: DataFrame, traits: DataFrame, is_held_out: Column, seed: int = 0
) -> DataFrame:
    """Classify every point with a random forest and return ``id, subset, predicted, species``.

    ``subset`` is ``unlabelled``, ``test`` for labelled points that are held out, or ``train``. No
    feature is derived from labels. ``predicted`` is null only if the training set is empty.
    """
    subset = (
        when(isnull("species"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    features_df = _build_features(points, traits).withColumn("subset", subset)
    features_df = materialize(features_df.select("id", "subset", "species", *_FEATURES))
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        features_df
    )
    predictions = _fit_and_predict(examples, examples.filter("subset = 'train'"), seed)
    return predictions.select("id", "subset", "predicted", "species")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy and the majority-class baseline on the ``test`` subset."""
    return (
        predictions.filter("subset = 'test'")
        .groupBy("species")
        .agg(expr("count(*) AS n"), expr("count_if(predicted = species) AS n_right"))
        .selectExpr(
            "coalesce(sum(n), 0) AS n_held_out",
            "sum(n_right) / sum(n) AS accuracy",
            "max(n) / sum(n) AS commonest_share",
        )
    )


def _build_features(points: DataFrame, traits: DataFrame) -> DataFrame:
    tree = Octree.grow(points, _DENSITY_POINTS)
    feature_cols = {
        "off_centre": distance("{0}", "0.5D"),
        "density": expr("n_points * pow(8, length(cell))"),
        "mass": when(is_finite("mass") & (col("mass") > 0), col("mass")).otherwise(
            _MISSING_SENTINEL
        ),
        "temperature": when(is_finite("temperature"), col("temperature")).otherwise(
            _MISSING_SENTINEL
        ),
    }
    return (
        lookup_join(tree.locate(points), tree.leaves(), ["cell"])
        .repartition(limits.partitions_for(points.sparkSession, tree.n_points), "id")
        .join(traits, "id", "left")
        .withColumns(feature_cols)
    )


def _fit_and_predict(examples: DataFrame, train_df: DataFrame, seed: int) -> DataFrame:
    labels = sorted(
        row.species for row in train_df.select("species").distinct().collect()
    )
    if len(labels) < 2:
        return examples.withColumn(
            "predicted", lit(labels[0] if labels else None).cast("string")
        )
    label_indexer = StringIndexerModel.from_labels(labels, "species", "label")
    # More classes require deeper trees and more candidate split thresholds.
    label_bits = (len(labels) - 1).bit_length()
    forest = RandomForestClassifier(
        numTrees=12,
        maxDepth=min(30, max(8, 2 * label_bits + 2)),
        maxBins=max(32, 2 * label_bits**2),
        minInstancesPerNode=3,
        seed=seed,
    )
    model = (
        forest.fit(label_indexer.transform(train_df))
        .setRawPredictionCol("")
        .setProbabilityCol("")
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    return label_decoder.transform(model.transform(examples))
