"""Small synthetic test datasets that deliberately include edge cases and malformed rows."""

import itertools
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from octgrove.sources.datasets import SCHEMAS

# One hour before the DST spring-forward transition in the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1, 0)
POINT_SCHEMA = "id long, x double, y double, z double"
HOTSPOT_POSITION = (0.3, 0.6, 0.9)
EDGE_CASE_COORDINATES = [
    *(None, nan, inf, -inf, 1e30, -9999.0),
    *(-0.0, 0.0, 1e-40, 0.49999999, 0.5, 0.99999999, 1.0, 1.25, -0.3),
]
EDGE_CASE_KEYS = [
    "",
    "7",
    "07",
    "007",
    " 07",
    "7a",
    "8",
    "０７",
    "7\n",
    "😀",
    "7" * 30,
    "7" * 31,
]
EDGE_CASE_LINES = [
    *(
        None,
        "",
        " \t",
        "# note",
        "ID,x,Y,z\r",
        " id , x,y,z",
        "\N{ZERO WIDTH NO-BREAK SPACE}1,2,3,4",
    ),
    *("1,2,3", "1,2,3,4,", "1;2;3;4", ",,,", "1.0,2,3,4", "７,1,2,3", "1,2\r3,4,5"),
    *(f"{2**63},1,2,3", f"{-(2**63)},1,2,3", "+0000000000000000000000007,.5,5.,-1e-2"),
    *(
        "1,1d,2,3",
        "1,NaN,2,3",
        "1,1e999,2,3",
        "1,0x1p3,2,3",
        '1,"2",3,4',
        "1,.,2,3",
        "1,1e,2,3",
    ),
    "1,2,3," + "4" * 20_000 + "x",
]

_ARROW_TYPES = {
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def generate_skewed_cloud(size: int, seed: int = 0) -> np.ndarray:
    """Generate a skewed point cloud in random order.

    A third of the points share one position. The rest are a narrow Gaussian cluster, a wide
    Gaussian cluster, points on cell boundaries and uniform noise.
    """
    rng = np.random.default_rng(seed)
    components = [
        np.tile(HOTSPOT_POSITION, (size // 3, 1)),
        rng.normal((0.5, 0.25, 0.7), 1e-5, (size // 6, 3)),
        rng.normal(0.45, 0.04, (size // 4, 3)),
        rng.integers(0, 8, (size // 20, 3)) / 8,
    ]
    components.append(rng.random((size - sum(map(len, components)), 3)) * 0.999)
    return rng.permutation(np.vstack(components)).astype(np.float32).astype(float)


def numbered(positions: np.ndarray) -> list[tuple]:
    return [(id_, *position) for id_, position in enumerate(positions.tolist())]


def generate_track_samples(n_tracks: int = 12, seed: int = 0) -> list[tuple]:
    """Generate samples for tracks that move in pairs.

    Track 0 has the most samples, including several within the same second.
    """
    rng, rows = random.Random(seed), []
    for track_id in range(n_tracks):
        path_rng = random.Random(track_id // 2)
        time, position = START_TIME + timedelta(minutes=50), [
            path_rng.uniform(0.2, 0.8) for _ in "xyz"
        ]
        for _ in range(400 if track_id == 0 else rng.choice([1, 2, 30, 35, 40])):
            gaps = (
                [0.000001, 0.1, 0.25, 0.5, 20]
                if track_id == 0
                else [20, 40, 60, 300, 300.000001]
            )
            time += timedelta(seconds=path_rng.choice(gaps))
            position = [value + path_rng.uniform(-0.02, 0.021) for value in position]
            delay = rng.choice([1, 1, 1, 1, 30, 599, 600, 600.000001, 4000, -5000])
            rows.append((track_id, time, *position, time + timedelta(seconds=delay)))
    for track_id, time, x, y, z, arrival in rng.sample(rows, 30):
        duplicate_arrival = arrival + timedelta(seconds=rng.choice([0, 200]))
        rows.append(
            (
                track_id,
                rng.choice([time, time, None]),
                rng.choice([x, x / 2, nan]),
                y,
                z,
                duplicate_arrival,
            )
        )
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    edge_cases = [
        tuple(value if axis == target_axis else 0.25 for axis in range(3))
        for value, target_axis in itertools.product(EDGE_CASE_COORDINATES, range(3))
    ]
    positions = [
        *map(tuple, generate_skewed_cloud(3300).tolist()),
        *edge_cases,
        (None, None, None),
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), len(positions) - 2)]
    float_overflows = [(1e300, 0.5, 0.5), (0.5, -1e300, 0.5)]
    raw_points = [
        (
            rng.choice([None, 7, 7, 7, rng.choice(ids), rng.choice(ids), 10_000 + seq]),
            *position,
            seq,
        )
        for seq, position in enumerate(positions + float_overflows)
    ]
    changes = [
        (
            change_id,
            rng.choice([7, 20_000 + change_id, *ids[:8], *rng.sample(ids, 20)]),
            rng.random() < 0.7,
        )
        + (*position, START_TIME + timedelta(minutes=rng.randrange(3)))
        for change_id, position in enumerate(
            rng.sample(positions, 1500) + edge_cases + float_overflows
        )
    ]
    keys = [*EDGE_CASE_KEYS, "6", "654", "6543", *[""] * 6, *["65"] * 12]
    intervals = [
        *(
            (-inf, inf),
            (0.0, 1.0),
            (0.25, 0.5),
            (0.2999, 0.9001),
            (0.4, 0.7),
            (0.5, 0.500001),
        ),
        *(
            (0.3, 0.3),
            (0.6, 0.4),
            (None, 0.5),
            (nan, 0.5),
            (0.2, nan),
            (1.0, 2.0),
            (-1.0, 0.0),
        ),
    ]
    times = [
        None,
        None,
        START_TIME + timedelta(minutes=55),
        START_TIME + timedelta(minutes=90),
    ]
    boxes = [[interval] * 3 for interval in intervals] + [
        rng.choices(intervals[:7], k=3) for _ in range(20)
    ]
    boxes.append([(value - 1e-7, value + 1e-7) for value in HOTSPOT_POSITION])
    query_positions = [
        *positions[:20],
        *edge_cases,
        *float_overflows,
        (0.99, 0.01, 0.01),
    ]
    radii = [None, nan, inf, -1.0, 0.0, 0.0, 0.25, 0.25, 0.05, 1e-5, 2.0]
    lines = [
        *EDGE_CASE_LINES,
        *(f"{n},{x},{y},{z}" for n, (x, y, z) in enumerate(positions[:3300])),
    ]
    lines = [
        (rng.choice(["a.csv", "", "b c/%é*.txt"]), *line)
        for line in enumerate(lines, 1)
    ]
    return {
        "particles": [(id_, *position) for id_, position in zip(ids, positions)],
        "raw_points": raw_points + raw_points[::9],
        "stored_index": [
            (rng.choice(keys), id_, *position)
            for id_, position in zip(ids[9:], positions[9:])
        ]
        + [("123", id_, *rng.choice(edge_cases)) for id_ in [*ids[-60:], 30_000]],
        "particle_changes": changes + changes[::9],
        "particle_traits": [
            (
                id_,
                rng.choice([None, nan, inf, 0.0, -1.0, 1.0, 2.5, 250.0]),
                rng.choice([None, nan, 280.0, 300.0, 320.5]),
                rng.choice([None, "", "dust", "Dust "]),
            )
            for id_ in [*ids[:-5], 30_001]
        ],
        "track_samples": generate_track_samples(),
        "point_lines": lines + lines[::9],
        "probes": [
            (probe_id, *position) for probe_id, position in enumerate(query_positions)
        ],
        "cell_requests": list(
            enumerate([None, "1", "12", "6543210", "invalid", *keys])
        ),
        "search_boxes": [
            (box_id, *itertools.chain(*box), rng.choice(times), rng.choice(times))
            for box_id, box in enumerate(boxes)
        ],
        "search_spheres": [
            (sphere_id, *position, rng.choice(radii))
            for sphere_id, position in enumerate(query_positions)
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        fields = [column.split() for column in schema.split(",")]
        columns = {
            column: pa.array(
                [row[i] for row in tables.get(name, [])], _ARROW_TYPES[data_type]
            )
            for i, (column, data_type) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)
