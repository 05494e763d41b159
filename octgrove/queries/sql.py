"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries."""

IN_UNIT_CUBE = "x >= 0 AND x < 1 AND y >= 0 AND y < 1 AND z >= 0 AND z < 1"
FINITE = "isfinite(x) AND isfinite(y) AND isfinite(z)"
STORABLE = " AND ".join(f"isfinite(try_cast({axis} AS FLOAT))" for axis in "xyz")
VALID_CELL_KEY = "regexp_full_match(cell, '[0-7]{0,30}')"
BOX_CONTAINS_POINT = " AND ".join(
    f"{axis}_min <= {axis} AND {axis} < {axis}_max AND NOT isnan({axis}_max)"
    for axis in "xyz"
)

CLOUD = f"(SELECT * FROM particles WHERE {IN_UNIT_CUBE})"
BODIES = f"""(
    SELECT * FROM {CLOUD} JOIN particle_traits USING (id) WHERE isfinite(mass) AND mass > 0)"""
RAW_CLOUD = f"(SELECT * FROM raw_points WHERE {IN_UNIT_CUBE})"

LATEST_REPORTS = f"""(
    SELECT id, x::FLOAT AS x, y::FLOAT AS y, z::FLOAT AS z, seq
    FROM raw_points WHERE id IS NOT NULL AND {STORABLE}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)"""

CHANGED_PARTICLES = f"""(
    WITH winners AS (
        SELECT * FROM particle_changes WHERE is_removal OR ({STORABLE})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT id, x::FLOAT AS x, y::FLOAT AS y, z::FLOAT AS z, change_id
    FROM winners WHERE NOT is_removal
    UNION ALL
    SELECT *, NULL FROM particles ANTI JOIN winners USING (id))"""


def level_bound(relation: str) -> str:
    """Return SQL for ``floor(log8 n) + 1``, computed as the octal digit count of ``count(*)``."""
    return f"(SELECT length(to_base(count(*), 8)) FROM {relation})"


def key(depth: int | str, prefix: str = "") -> str:
    """Return SQL that builds a cell key digit by digit, with coordinates clamped to [0, 1)."""
    clamped = [
        f"least(greatest({prefix}{axis}::DOUBLE, 0), 1 - 1e-12)" for axis in "xyz"
    ]
    digit = " + ".join(
        f"{2**n} * (floor({coord} * 2 ** d)::BIGINT % 2)"
        for n, coord in enumerate(clamped)
    )
    return f"array_to_string([{digit} FOR d IN range(1, {depth} + 1)], '')"


def truncate_to_bigint(value: str) -> str:
    """Return SQL that truncates a double toward zero to a BIGINT, saturating on overflow."""
    limit = f"if({value} > 0, {2**63 - 1}, {-(2**63) + 1} - 1)"
    return f"coalesce(try_cast(trunc({value}) AS BIGINT), {limit})"


def cell_lower_bound(axis: str, cell: str = "cell") -> str:
    """Return SQL for the minimum coordinate of a cell along ``axis``."""
    bit = f"(({cell}[d]::INT >> {'xyz'.index(axis)}) & 1)"
    return f"coalesce(list_sum([{bit} * 0.5e0 ** d FOR d IN range(1, length({cell}) + 1)]), 0)"


def index_points(
    points: str, depth: int = 10, capacity: int = 1000, tree: str = "0"
) -> str:
    """Return a subquery adding each point's full-depth key (``path``) and top-down leaf (``cell``)."""
    return f"""(
    WITH keyed AS (SELECT *, {key(depth)} AS path, {tree} AS tree FROM {points}),
    loads AS (
        SELECT tree, path, d, count(*) OVER (PARTITION BY tree, left(path, d)) AS n
        FROM keyed, range({depth + 1}) AS depths(d)),
    leaves AS (
        SELECT tree, path, left(path, coalesce(min(d) FILTER (n <= {capacity}), {depth})) AS cell
        FROM loads GROUP BY tree, path)
    SELECT * EXCLUDE (tree) FROM keyed JOIN leaves USING (tree, path))"""


def bottom_up_cell(levels: str) -> str:
    return f"if(least(length(cell), {levels} + 1) = 1, '', left(cell, {levels} + 1))"


def distance(left_prefix: str, right_prefix: str) -> str:
    """Return SQL for the Euclidean distance between two positions, given their column prefixes."""
    deltas = [f"({left_prefix}{axis}::DOUBLE - {right_prefix}{axis})" for axis in "xyz"]
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


def tracks(condition: str = "true") -> str:
    """Return a subquery of valid track samples, deduplicated by id and timestamp.

    Among duplicates, the sample with the lowest ``(x, y, z)`` is kept.
    """
    return f"""(
    SELECT id, sampled_at, x, y, z FROM track_samples
    WHERE sampled_at IS NOT NULL AND {IN_UNIT_CUBE} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY id, sampled_at ORDER BY x, y, z) = 1)"""


LEAF_CUBES = f"""(
    SELECT cell, n_points, 0.5e0 ** length(cell) AS side,
           {cell_lower_bound("x")} AS x, {cell_lower_bound("y")} AS y, {cell_lower_bound("z")} AS z
    FROM (SELECT cell, count(*) AS n_points FROM {index_points(CLOUD)} GROUP BY cell))"""
