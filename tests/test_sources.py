from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from octgrove.sources.catalog import CatalogTable
from octgrove.sources.generator import generate_points
from octgrove.sources.keyed import KeyedTable
from octgrove.sources.tables import (
    INDEX_LAYOUT,
    POINTS_LAYOUT,
    AppendOnlyTable,
    TableLayout,
    Table,
)
from octgrove.sources.text import parse_lines, read_lines, write_lines
from tests.comparing import list_data_files
from tests.made_up import POINT_SCHEMA


@pytest.mark.parametrize(
    ("size", "n_rows", "n_ids"),
    [(0, 0, 0), (1, 2, 2), (10, 12, 10), (12, 12, 10), (13, 20, 17)],
)
def test_generated_ids_overlap_between_runs(spark, size, n_rows, n_ids):
    rows = generate_points(spark, size).collect()
    n_runs = round(size**0.5)
    assert [row.seq for row in rows] == list(range(n_rows))
    assert [row.id for row in rows] == [
        i * n_runs + j for i in range(n_runs) for j in range(n_runs + 1)
    ]
    assert len({row.id for row in rows}) == n_ids


def test_generated_coordinates_are_independent_and_normally_distributed(spark):
    positions = generate_points(spark, 100_000).toPandas()[["x", "y", "z"]].to_numpy()
    assert len(np.unique(positions, axis=0)) == 100_172
    np.testing.assert_allclose(positions.mean(axis=0), 0.5, atol=0.5 / 316)
    np.testing.assert_allclose(positions.std(axis=0), 0.1, atol=0.5 / 316)
    np.testing.assert_allclose(
        (abs(positions - 0.5) <= 0.1).mean(axis=0), 0.6827, atol=2.5 / 316
    )
    np.testing.assert_allclose(np.corrcoef(positions.T), np.eye(3), atol=5 / 316)


def test_generation_depends_on_seed_but_not_on_partitioning(spark, request):
    baseline = generate_points(spark, 30_000, seed=1).toArrow()
    assert not baseline.equals(generate_points(spark, 30_000, seed=2).toArrow())
    request.getfixturevalue("tight_limits")
    assert baseline.equals(generate_points(spark, 30_000, seed=1).toArrow())


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a table"), POINTS_LAYOUT).create()


def points(spark, *rows):
    return spark.createDataFrame([(id_, x, 0.0, 0.0) for id_, x in rows], POINT_SCHEMA)


def contents(table):
    """Return the table's sorted (id, x) pairs, read with the standard Parquet reader."""
    return sorted(
        (row.id, row.x) for row in table.spark.read.parquet(table.location).collect()
    )


def test_upsert_replaces_by_key_and_casts_to_float32(spark, table):
    table.upsert(points(spark, (1, 0.25), (2, 0.25), (3, 0.25)))
    for _ in range(2):
        table.upsert(
            points(spark, (2, 0.49999999), (4, 0.1)),
            remove=points(spark, (3, 0.0), (9, 0.0)),
        )
        assert contents(table) == [(1, 0.25), (2, 0.5), (4, 0.10000000149011612)]


def test_create_preserves_rows_and_truncate_preserves_schema(spark, table):
    table.overwrite(points(spark, (1, 0.25)))
    assert contents(KeyedTable(spark, table.location, POINTS_LAYOUT).create()) == [
        (1, 0.25)
    ]
    table.truncate()
    truncated_df = spark.read.parquet(table.location)
    assert (truncated_df.count(), truncated_df.schema) == (0, table.read().schema)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(points(spark, (1, 0.25)))
    failing_df = spark.range(100).selectExpr(
        "id", "if(id < 99, 0, raise_error('lost')) x", "0 y", "0 z"
    )
    for write in (table.overwrite, table.upsert):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df)
    assert contents(table) == [(1, 0.25)]


def test_truncate_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        Table(spark, str(tmp_path), POINTS_LAYOUT).truncate()
    assert (tmp_path / "thesis.txt").exists()


def test_upsert_reads_and_rewrites_only_affected_partition(spark, table, tight_limits):
    ids = [-(2**63), *range(-3000, 3000), *range(10**15, 10**15 + 3000), 2**63 - 1]
    table.overwrite(points(spark, *((id_, 0.25) for id_ in ids)))
    first_partition, *other_partitions = (
        table.partition(label).location for label in table.labels()
    )
    assert len(other_partitions) > 10
    # Corrupt the other partitions so that reading any of them fails.
    backups = {
        file: file.read_bytes()
        for partition_dir in other_partitions
        for file in list_data_files(partition_dir)
    }
    for file in backups:
        file.write_bytes(b"made-up damage")
    table.upsert(points(spark, *((id_, 0.5) for id_ in ids[:100])))
    assert set(list_data_files(table.location)) - set(backups) == set(
        list_data_files(first_partition)
    )
    for file, content in backups.items():
        file.write_bytes(content)
    assert contents(table) == [
        (id_, 0.5 if i < 100 else 0.25) for i, id_ in enumerate(ids)
    ]


def test_upsert_splits_large_partitions_and_handles_empty_ones(
    spark, table, tight_limits
):
    table.upsert(points(spark, (5, 0.25)))
    bulk_df = points(spark, *((id_, 0.5) for id_ in range(10, 2000)))
    table.upsert(bulk_df)
    assert len(table.labels()) > 5 and len(contents(table)) == 1991
    table.upsert(points(spark, (1500, 0.75)), remove=bulk_df)
    assert contents(table) == [(5, 0.25), (1500, 0.75)]


def test_upsert_preserves_rows_in_plain_parquet_directory(spark, tmp_path):
    POINTS_LAYOUT.conform(points(spark, (1, 0.25), (2, 0.25))).write.parquet(
        str(tmp_path / "plain")
    )
    table = KeyedTable(spark, str(tmp_path / "plain"), POINTS_LAYOUT)
    table.upsert(points(spark, (2, 0.5)))
    assert contents(table) == [(1, 0.25), (2, 0.5)]


def test_cell_keys_round_trip_as_strings_and_support_prefix_scans(
    spark, tmp_path, tight_limits
):
    table = KeyedTable(spark, str(tmp_path), INDEX_LAYOUT)
    cells = ["", "7", "07", "007", "7/é" * 99]
    rows = [(cell, id_, 0.0, 0.0, 0.0) for cell in cells for id_ in range(600)]
    table.overwrite(spark.createDataFrame(rows, INDEX_LAYOUT.schema))
    stored_rows = spark.read.parquet(str(tmp_path)).collect()
    assert Counter(row.cell for row in stored_rows) == dict.fromkeys(cells, 600)
    scanned_rows = table.read_under(
        spark.createDataFrame([("0",)], "cell string")
    ).collect()
    cell_counts = Counter(row.cell for row in scanned_rows)
    assert cell_counts["07"] == cell_counts["007"] == 600 and cell_counts.total() < 1800


def test_partitions_can_be_read_and_overwritten_individually(spark, tmp_path):
    table = Table(spark, str(tmp_path), TableLayout("id long", folder="string(id % 2)"))
    table.overwrite(spark.range(4))
    table.overwrite(spark.range(7, 8), labels=["1"])
    assert sorted(row.id for row in table.read().collect()) == [0, 2, 7]
    assert sorted(row.id for row in table.read(["0"]).collect()) == [0, 2]


def test_append_once_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendOnlyTable(
        spark, str(tmp_path / "log"), TableLayout("id long")
    ).create()
    for batch_id, n_rows in [(0, 2), (1, 3), (0, 9)]:
        table.append_once(batch_id, spark.range(n_rows))
    assert spark.read.parquet(table.location).count() == 5


def test_catalog_table_upsert_is_idempotent(spark):
    table = CatalogTable(spark, "repeated.points", POINTS_LAYOUT).create()
    table.upsert(points(spark, (1, 0.25), (2, 0.25)))
    for _ in range(2):
        table.upsert(points(spark, (2, 0.5), (3, 0.5)))
    assert sorted(row[:2] for row in table.read().collect()) == [
        (1, 0.25),
        (2, 0.5),
        (3, 0.5),
    ]


def test_long_unicode_file_names_round_trip_through_text_layout(spark, tmp_path):
    rows = [("", "a"), ("点" * 200, "b"), ("😀/%2F", "c")]
    write_lines(
        spark.createDataFrame(rows, "file_name string, line_text string"),
        f"{tmp_path}/t",
    )
    assert sorted(read_lines(spark, f"{tmp_path}/t").collect()) == rows


def test_plain_text_files_are_parsed_with_source_file_name(spark, tmp_path):
    # The input deliberately includes malformed lines.
    (tmp_path / "scan.csv").write_bytes(
        b"id,x,y,z\r\n+1, 2.,\t.5,-3e1\r\n2,1\r2,3,4\n3;1;2;3"
    )
    parsed_df = parse_lines(read_lines(spark, str(tmp_path))).drop("line_text")
    assert [tuple(row) for row in parsed_df.collect()] == [
        ("scan.csv", "ok", 1, 2.0, 0.5, -30.0),
        ("scan.csv", "bad_coordinate", None, None, None, None),
        ("scan.csv", "field_count", None, None, None, None),
    ]
