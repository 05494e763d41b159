"""Encodings of a row's octree path from the root to a given depth; the cheapest that fits is used.

Both encodings share one interface. All methods except ``of_position`` take and return SQL strings.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr

from octgrove.functions.cells import MAX_CODE_DEPTH, MAX_DEPTH, cell_code, cell_key

# Beyond the maximum depth, a path is salted with up to this many digits of a hash of the row's
# ``id``. They have no spatial meaning, but let the tree split even coincident points.
HASH_DIGITS = 15


@dataclass(frozen=True)
class TextPaths:
    depth: int

    def of_position(self) -> Column:
        if self.depth <= MAX_DEPTH:
            return cell_key(self.depth)
        hash_digits = (
            f"conv(xxhash64(id) & {8**HASH_DIGITS - 1}L | {8**HASH_DIGITS}L, 10, 8)"
        )
        salt = f"substring(coalesce({hash_digits}, ''), 2, {self.depth - MAX_DEPTH})"
        return concat(cell_key(MAX_DEPTH), expr(salt))

    def prefix(self, path: str, length: str) -> str:
        return f"substring({path}, 1, {length})"

    def to_key(self, path: str) -> str:
        return path

    def of_key(self, key: str) -> str:
        return key


@dataclass(frozen=True)
class CodePaths:
    depth: int

    def of_position(self) -> Column:
        return cell_code(self.depth)

    def prefix(self, path: str, length: str) -> str:
        return f"shiftright({path}, 4 * greatest({self.depth} - ({length}), 0))"

    def to_key(self, path: str) -> str:
        return f"substring(hex({path}), 2)"

    def of_key(self, key: str) -> str:
        return f"bigint(conv('1' || {key}, 16, 10))"


Paths = TextPaths | CodePaths


def paths_to(depth: int) -> Paths:
    return CodePaths(depth) if depth <= MAX_CODE_DEPTH else TextPaths(depth)
