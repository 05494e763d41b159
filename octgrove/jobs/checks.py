"""Jobs that validate or split a table and write the results under a given location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from octgrove.functions.cells import is_well_formed
from octgrove.functions.coordinates import stored_point_error
from octgrove.jobs.quarantine import split_valid_invalid, status_counts
from octgrove.operators import quality, reshaping
from octgrove.operators.octree import DEFAULT_CAPACITY
from octgrove.plans.concurrency import run_concurrently
from octgrove.sources.tables import overwrite_table, publish_report


def validate_raw_points(raw_df: DataFrame, location: str) -> DataFrame:
    """Validate raw points; write ``status_counts``, ``quarantine`` and the returned ``statuses``."""
    statuses_df, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: overwrite_table(
            quality.validate_points(raw_df), f"{location}/statuses"
        ),
        lambda: overwrite_table(
            split_valid_invalid(raw_df, stored_point_error()).rejected,
            f"{location}/quarantine",
        ),
    )
    publish_report(status_counts(statuses_df, "n_copies"), f"{location}/status_counts")
    return statuses_df


def validate_index(
    index_df: DataFrame, location: str, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Validate index rows; write ``status_counts`` and the returned ``statuses``."""
    statuses_df = overwrite_table(
        quality.audit_index(index_df, capacity), f"{location}/statuses"
    )
    publish_report(status_counts(statuses_df), f"{location}/status_counts")
    return statuses_df


def split_index_by_capacity(
    index_df: DataFrame, location: str, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Split rows into ``fitting`` and ``full`` tables; return all rows with their cell counts."""
    flagged_df = reshaping.mark_full_cells(index_df, capacity)
    fitting_df, full_df = reshaping.split_by_capacity(flagged_df)
    run_concurrently(
        index_df.sparkSession,
        lambda: overwrite_table(fitting_df, f"{location}/fitting"),
        lambda: overwrite_table(full_df, f"{location}/full"),
    )
    return flagged_df


def compact_index(
    index_df: DataFrame, location: str, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Add ``new_cell`` by merging sparse cells; write malformed-key rows to ``quarantine``."""
    valid_df, invalid_df = split_valid_invalid(
        index_df, when(~is_well_formed(), "bad_key")
    )
    merged_df, _ = run_concurrently(
        index_df.sparkSession,
        lambda: reshaping.merge_sparse_cells(valid_df, capacity, "new_cell"),
        lambda: overwrite_table(invalid_df, f"{location}/quarantine"),
    )
    return merged_df
