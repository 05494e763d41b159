"""Text files with one point per line, as ``id,x,y,z``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, split, when

from octgrove.functions.coordinates import AXES, has_finite_position
from octgrove.plans.folders import Folder
from octgrove.plans.joins import lookup_join

# Spark's text reader ignores directories whose names start with an underscore.
_FILE_NAMES_TABLE = "_names/table"

# Matches a comment, a header (ASCII case-insensitive) or an empty line.
_SKIPPED_LINE_PATTERN = r"^(#|(?i:id,x,y,z)?\z)"
_PADDING_CHARS = r" \t\r"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Spark's casts accept more than plain decimals ("1d", "NaN", "0x1p3"), so fields are validated
# first. Possessive quantifiers keep matching linear-time on very long lines.
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name, line_text`` from the text files in a directory, splitting on LF only.

    Part files written by :func:`write_lines` are reported under their original file name.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
    if not Folder(spark, path).exists(_FILE_NAMES_TABLE):
        return lines.selectExpr("_metadata.file_name", "value AS line_text")
    partition_expr = (
        r"regexp_extract(_metadata.file_path, r'/parts_of=(\w+)/[^/]*$', 1) AS parts_of"
    )
    keyed_df = lines.selectExpr(
        partition_expr, "_metadata.file_name AS own_name", "value"
    )
    joined_df = lookup_join(
        keyed_df,
        spark.read.parquet(f"{path}/{_FILE_NAMES_TABLE}"),
        ["parts_of"],
        "left",
    )
    return joined_df.selectExpr(
        "coalesce(file_name, own_name) AS file_name", "value AS line_text"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``file_name, line_text`` rows as text to a new directory.

    Each file becomes a partition of part files, so a huge file is still written in parallel. The
    partition key is a hash, as not every file name is a valid directory name; a lookup table
    maps the hashes back to file names.
    """
    # The reader strips a byte order mark at the start of a part file; padding preserves it.
    text_expr = f"if(startswith(line_text, '{_BYTE_ORDER_MARK}'), ' ', '') || coalesce(line_text, '')"
    partition_expr = "sha2(file_name, 256) AS parts_of"
    output_df = lines.selectExpr(partition_expr, f"{text_expr} AS value")
    output_df.write.partitionBy("parts_of").text(path, lineSep="\n")
    lines.select("file_name").distinct().selectExpr("*", partition_expr).write.parquet(
        f"{path}/{_FILE_NAMES_TABLE}"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``status, id, x, y, z``, keeping the other columns.

    Blank lines, ``#`` comments and headers are skipped. ``status`` is ``field_count``, ``bad_id``,
    ``bad_coordinate`` or ``ok``; the four values are null unless it is ``ok``.
    """
    field_exprs = [_parse_field_sql(0, _INTEGER_PATTERN, "bigint", "id")]
    field_exprs += [
        _parse_field_sql(index, _DECIMAL_PATTERN, "double", axis)
        for index, axis in enumerate(AXES, 1)
    ]
    status = (
        when(expr("size(_fields) != 4"), "field_count")
        .when(isnull("id"), "bad_id")
        .when(~has_finite_position(), "bad_coordinate")
        .otherwise("ok")
    )
    output_exprs = [
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in ("id", *AXES)
    ]
    return (
        lines.filter(
            f"NOT btrim(line_text, '{_PADDING_CHARS}') RLIKE r'{_SKIPPED_LINE_PATTERN}'"
        )
        .withColumn("_fields", split("line_text", ",", 5))
        # The generator blocks predicate pushdown, so downstream filters don't repeat the parsing.
        .selectExpr("*", f"inline(array(struct({', '.join(field_exprs)})))")
        .withColumn("status", status)
        .selectExpr(*lines.columns, "status", *output_exprs)
    )


def _parse_field_sql(index: int, pattern: str, data_type: str, alias: str) -> str:
    field_expr = f"btrim(get(_fields, {index}), '{_PADDING_CHARS}')"
    return f"if({field_expr} RLIKE r'{pattern}', try_cast({field_expr} AS {data_type}), NULL) AS {alias}"
