"""Command-line interface. Spark configuration comes from ``spark-submit`` or its defaults."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from octgrove import queries
from octgrove.jobs import checks, exports, files, indexing, rebuilding
from octgrove.operators.builders import BUILDERS
from octgrove.operators.octree import DEFAULT_CAPACITY
from octgrove.sources.datasets import SCHEMAS
from octgrove.sources.tables import Table, overwrite_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"octgrove {options.command}").getOrCreate()
    try:
        options.run(spark, options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a store with raw input points and build their index."""
    index_args = options.capacity, options.max_levels, options.builder
    store = _get_store(spark, options)
    _print_report(
        indexing.index_reports(_read_raw_points(spark, options), store, *index_args)
    )


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a store with a synthetic Gaussian point cloud and its bottom-up index."""
    store = _get_store(spark, options)
    _print_report(
        indexing.index_generated(store, options.size, options.seed, options.capacity)
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a store with raw input points and compare the three builders on them."""
    store = _get_store(spark, options)
    indexing.index_and_compare(
        _read_raw_points(spark, options), store, options.capacity
    ).show()


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a store's index from its points, resuming any interrupted rebuild."""
    store = _get_store(spark, options)
    rebuilding.rebuild_index(
        _read_existing_table(store.points), store.index, options.capacity
    )
    _print_report(indexing.write_index_report(store))


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate each row of a store's index against the octree invariants."""
    store = _get_store(spark, options)
    checks.validate_index(
        _read_existing_table(store.index), f"{store.reports}/audit", options.capacity
    )
    spark.read.parquet(f"{store.reports}/audit/status_counts").show()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a store's index, partitioned by tile."""
    index_df = _read_existing_table(_get_store(spark, options).index)
    exports.export_tiles(index_df, options.output).drop("folder").orderBy("tile").show()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse text files of id,x,y,z lines into a typed table, quarantining invalid lines."""
    points_df, quarantine_df = files.load_point_files(
        spark, options.input, options.output
    )
    print(
        f"{points_df.count()} points loaded, {quarantine_df.count()} lines quarantined"
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    result_df = queries.get_queries()[options.name](spark, options.data_dir)
    (
        overwrite_table(result_df, f"{options.output}/{options.name}")
        if options.output
        else result_df
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="octgrove", description="Octree indexing on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store", required=True, help="folder for tables, quarantine and reports"
    )
    store_parser.add_argument(
        "--points", help="folder to keep the table points in (default: STORE)"
    )
    store_parser.add_argument(
        "--index", help="folder to keep the table index in (default: STORE)"
    )
    capacity_parser = argparse.ArgumentParser(add_help=False, parents=[store_parser])
    capacity_parser.add_argument(
        "--capacity", type=int, default=DEFAULT_CAPACITY, help="points per cell"
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[capacity_parser])
    input_parser.add_argument(
        "input", help="files with the columns id, x, y, z and perhaps seq"
    )
    input_parser.add_argument(
        "--format", default="parquet", help="their Spark data source"
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    index_parser = add_command("index", _index, input_parser)
    index_parser.add_argument("--builder", choices=BUILDERS, default="bottom_up")
    index_parser.add_argument(
        "--max-levels", type=int, help="level bound (default: by the point count)"
    )
    add_command("compare", _compare, input_parser)
    generate_parser = add_command("generate", _generate, capacity_parser)
    generate_parser.add_argument(
        "--size", type=int, default=indexing.DEFAULT_SIZE, help="number of points"
    )
    generate_parser.add_argument("--seed", type=int, default=0)
    add_command("rebuild", _rebuild, capacity_parser)
    add_command("audit", _audit, capacity_parser)
    add_command("export", _export, store_parser).add_argument(
        "output", help="folder for tiles and manifest"
    )
    load_parser = add_command("load", _load)
    load_parser.add_argument("input", help="folder of text files")
    load_parser.add_argument("output", help="folder for the points and the quarantine")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(queries.get_queries()),
        metavar="name",
        help="%(choices)s",
    )
    query_parser.add_argument("data_dir", help="folder of Parquet tables")
    query_parser.add_argument(
        "--output", help="folder to store the whole result in, under its name"
    )
    return parser


def _get_store(spark: SparkSession, options: argparse.Namespace) -> indexing.Store:
    return indexing.Store.under(spark, options.store, options.points, options.index)


def _read_existing_table(table: Table) -> DataFrame:
    if not table.exists():
        raise FileNotFoundError(f"no table at {table.location}")
    return table.read()


def _read_raw_points(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        spark.read.schema(SCHEMAS["raw_points"])
        .format(options.format)
        .load(options.input)
    )


def _print_report(report: indexing.IndexReport) -> None:
    for name, df in report._asdict().items():
        print(name.replace("_", " "))
        df.show()
