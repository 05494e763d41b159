"""Column expressions for octree cell keys.

A cell of depth ``d`` is a half-open cube of side ``2**-d``. Its key has ``d`` digits, where digit
``n`` is ``X + 2Y + 4Z``, computed from the ``n``-th fractional bits of x, y and z. The root key is
therefore ``''``, a key prefix identifies an ancestor, and lexicographic order is Z-order.

A cell's *code* is its key prefixed with 1 and parsed as a hexadecimal number. Codes support depths
up to 15 and are cheaper grouping and join keys than strings. A cell's *grid position*
``(i, j, k)`` is its index along each axis of the grid at its depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from octgrove.functions.coordinates import AXES, has_finite_position, per_axis

MAX_DEPTH = 30
MAX_CODE_DEPTH = 15
GRID_AXES = ("i", "j", "k")

# (shift, mask) steps that spread 15 bits out to one bit per hexadecimal digit.
_SPREAD_STEPS = (
    (24, 0x0000007F000000FF),
    (12, 0x0007000F000F000F),
    (6, 0x0103030303030303),
    (3, 0x0111111111111111),
)

# Lookup tables from the key digits 0 to 7 to their x, y and z bits.
_DIGIT_BITS = ("01010101", "00110011", "00001111")


def validate_depth(depth: int, max_depth: int = MAX_DEPTH, name: str = "depth") -> None:
    if not 0 <= depth <= max_depth:
        raise ValueError(f"{name} must be from 0 to {max_depth}, got {depth}")


def level_bound(n_points: int) -> int:
    """Return ``floor(log8 n) + 1``, the first depth with more cells than points (0 if n is 0)."""
    return (n_points.bit_length() + 2) // 3


def cell_key(depth: int) -> Column:
    """Return the row's cell key, clamping coordinates outside [0, 1) to the nearest cell."""
    validate_depth(depth)
    return grid_key(depth, _clamped_index_exprs(depth))


def wrapped_key(depth: int) -> Column:
    """Return the row's cell key, wrapping coordinates outside [0, 1) around."""
    validate_depth(depth)
    scaled = _saturating_cast(f"{{0}} * {2**depth}D")
    return grid_key(depth, per_axis(f"{scaled} & {2**depth - 1}L"))


def grid_key(depth: int, indexes: Sequence[str] = GRID_AXES) -> Column:
    """Return the cell key of a grid position at the given depth."""
    extra_levels = depth - MAX_CODE_DEPTH
    codes = [_code(indexes, depth)]
    if extra_levels > 0:
        codes = [
            _code(
                [f"shiftright({index}, {extra_levels})" for index in indexes],
                MAX_CODE_DEPTH,
            ),
            _code(
                [f"({index}) & {2**extra_levels - 1}L" for index in indexes],
                extra_levels,
            ),
        ]
    return expr(" || ".join(f"substring(hex({code}), 2)" for code in codes))


def cell_code(depth: int, position: str = "{0}") -> Column:
    """Return the code of the cell identified by :func:`cell_key`."""
    return grid_code(depth, _clamped_index_exprs(depth, position))


def grid_code(depth: int, indexes: Sequence[str] = GRID_AXES) -> Column:
    validate_depth(depth, MAX_CODE_DEPTH)
    return expr(_code(indexes, depth))


def ancestor_code(code: str, levels_up: str) -> Column:
    return expr(f"shiftright({code}, 4 * ({levels_up}))")


def key_of_code(code: str) -> Column:
    return expr(f"substring(hex({code}), 2)")


def common_ancestor_code(left: str, right: str) -> Column:
    """Return the code of the lowest common ancestor of two cells of equal depth."""
    return ancestor_code(
        left, f"if({left} = {right}, 0, length(hex({left} ^ {right})))"
    )


def grid_position(depth: int) -> dict[str, Column]:
    """Return columns ``i``, ``j`` and ``k`` for the cell identified by :func:`cell_key`."""
    validate_depth(depth)
    return dict(zip(GRID_AXES, map(expr, _clamped_index_exprs(depth))))


def grid_position_of_key(cell: str = "cell") -> dict[str, Column]:
    return dict(zip(GRID_AXES, map(expr, _decoded_index_exprs(cell))))


def cube_of_key(cell: str = "cell") -> dict[str, Column]:
    """Return a cell's bounds as columns ``x_low``, ``x_high`` and so on."""
    return {
        f"{axis}_{side}": expr(
            f"({index} + {offset}) / double(shiftleft(1L, length({cell})))"
        )
        for axis, index in zip(AXES, _decoded_index_exprs(cell))
        for offset, side in enumerate(("low", "high"))
    }


def child_key(cell: str = "cell") -> Column:
    """Append the next level's digit for the row's position to the key.

    The key is unchanged at the maximum depth or if the position is not finite.
    Does not check that the position lies inside the cell.
    """
    index = _saturating_cast(f"{{0}} * double(shiftleft(2L, length({cell})))")
    digit = " + ".join(
        f"{2**n} * ({bits} & 1)" for n, bits in enumerate(per_axis(index))
    )
    can_descend = expr(f"length({cell}) < {MAX_DEPTH}") & has_finite_position()
    return when(can_descend, expr(f"{cell} || string({digit})")).otherwise(expr(cell))


def parent_key(cell: str = "cell") -> Column:
    """Return the key without its last character. The root key is returned unchanged."""
    return expr(f"left({cell}, length({cell}) - 1)")


def is_well_formed(cell: str = "cell") -> Column:
    """Return true for keys of 0 to 30 ASCII digits 0-7, and false otherwise, including for null."""
    only_digits = f"trim(BOTH '01234567' FROM {cell}) = ''"
    return expr(f"coalesce(length({cell}) <= {MAX_DEPTH} AND {only_digits}, false)")


def _clamped_index_exprs(depth: int, position: str = "{0}") -> list[str]:
    return per_axis(
        f"floor(least(greatest({position} * {2**depth}D, 0D), {2**depth - 1}D))"
    )


def _decoded_index_exprs(cell: str) -> list[str]:
    return [
        f"bigint(conv('0' || translate({cell}, '01234567', '{bits}'), 2, 10))"
        for bits in _DIGIT_BITS
    ]


def _saturating_cast(value: str) -> str:
    """Truncate to bigint, saturating on overflow, where a plain cast would fail in ANSI mode."""
    return f"bigint(least(greatest({value}, {-(2**63)}D), {2**63}D))"


def _code(indexes: Sequence[str], depth: int) -> str:
    """Interleave the bits of three indexes, minimizing the size of the generated code.

    The JVM does not JIT-compile methods over 8000 bytes, and interpreting them is ten times slower.
    A non-nullable expression needs no null checks, and joins do not copy it into inferred filters.
    """
    terms = [f"{16**depth}L"]
    for bit, index in enumerate(indexes):
        spread = f"coalesce({index}, 0L)"
        for shift, mask in _SPREAD_STEPS:
            if 3 * depth > shift:
                # Multiplying is equivalent to `v | v << shift` here, but references `v` only once.
                spread = f"(({spread} * {1 + 2**shift}L) & {mask}L)"
        terms.append(f"shiftleft({spread}, {bit})")
    return " | ".join(terms)
