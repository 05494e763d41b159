"""Schemas and readers for the input datasets."""

from pyspark.sql import DataFrame, SparkSession

from octgrove.functions.coordinates import in_unit_cube, per_axis

SCHEMAS = {
    "raw_points": "id long, x double, y double, z double, seq long",
    "particles": "id long, x float, y float, z float",
    "stored_index": "cell string, id long, x float, y float, z float",
    "particle_changes": (
        "change_id long, id long, is_removal boolean, x double, y double, z double, "
        "changed_at timestamp_ntz"
    ),
    "particle_traits": "id long, mass double, temperature float, species string",
    "track_samples": (
        "id long, sampled_at timestamp_ntz, x float, y float, z float, arrived_at timestamp_ntz"
    ),
    "point_lines": "file_name string, line_no long, line_text string",
    "probes": "probe_id long, x double, y double, z double",
    "cell_requests": "request_id long, cell string",
    "search_boxes": (
        "box_id long, x_min double, x_max double, y_min double, y_max double, "
        "z_min double, z_max double, starts_at timestamp_ntz, ends_at timestamp_ntz"
    ),
    "search_spheres": "sphere_id long, x double, y double, z double, radius double",
    "carrier_samples": "id long, sampled_at timestamp_ntz, x float, y float, z float",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_cloud(
    spark: SparkSession, data_dir: str, name: str = "particles"
) -> DataFrame:
    """Read a dataset, keeping only the points inside the unit cube."""
    return read_dataset(spark, data_dir, name).filter(in_unit_cube())


def read_masses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``id, mass`` for particles with a finite, positive mass."""
    traits = read_dataset(spark, data_dir, "particle_traits")
    return traits.filter("mass > 0 AND mass < double('inf')").select("id", "mass")


def cast_to_point_schema(df: DataFrame) -> DataFrame:
    """Select the point columns by name, casting ``id`` to long and ``x, y, z`` to double."""
    return df.selectExpr("bigint(id) AS id", *per_axis("double({0}) AS {0}"))
