"""Small census tables for tests. All keys, names and counts are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

KEY = "census_block_group"
BRACKETS = [f"b19001e{number}" for number in range(2, 18)]
COUNTIES = "cbg_fips_codes"
GEOGRAPHY = "cbg_geographic_data"

# A block group in the lowest income tier with rates of 15%, 40% and 25%, which scores exactly 50.
DEFAULT_CELL_VALUES = {
    "b17": {"b17001e1": 400, "b17001e2": 50},
    "b19": {
        "b19013e1": 24_999,
        "b19013m1": 900,
        "b19001e1": 160,
        **dict.fromkeys(BRACKETS, 10),
    },
    "b23": {
        "b23025e1": 20_000,
        "b23025e2": 100,
        "b23025e5": 15,
        "b23025m2": 9,
        "b23025m5": 4,
    },
    "b25": {"b25070e1": 100, "b25070e9": 10, "b25070e10": 30}
    | {"b25070m1": 8, "b25070m9": 3, "b25070m10": 4}
    | {"b25091e1": 60, "b25091e9": 3, "b25091e10": 6},
    "b27": {"b27010e1": 200, "b27010e17": 20, "b27010e33": 30}
    | {"b27010m1": 20, "b27010m17": 6, "b27010m33": 8},
}


class Census:
    """Accumulates rows for the twelve census tables in memory and writes them as Parquet."""

    def __init__(self, years=(2019, 2020)):
        self.rows = defaultdict(list)
        self.schemas = {
            f"cbg_{subject}_{year}": {
                KEY: pa.string(),
                **dict.fromkeys(cells, pa.int64()),
            }
            for subject, cells in DEFAULT_CELL_VALUES.items()
            for year in years
        }
        self.schemas[COUNTIES] = dict.fromkeys(
            ["state", "state_fips", "county_fips", "county"], pa.string()
        )
        self.schemas[GEOGRAPHY] = {
            KEY: pa.string(),
            "latitude": pa.float64(),
            "longitude": pa.float64(),
            "urban_area": pa.string(),
        }

    def county(self, state, state_fips, county_fips, name):
        values = (state, state_fips, county_fips, name)
        self.rows[COUNTIES].append(dict(zip(self.schemas[COUNTIES], values)))

    def place(self, key, latitude=30.0, longitude=-90.0, urban_area=None):
        values = (key, latitude, longitude, urban_area)
        self.rows[GEOGRAPHY].append(dict(zip(self.schemas[GEOGRAPHY], values)))

    def block_group(self, key, year=2019, without=(), **overrides):
        """Add a default row, with `overrides` applied, to each subject table not in `without`."""
        for subject, defaults in DEFAULT_CELL_VALUES.items():
            if subject not in without:
                row = {KEY: key} | {
                    cell: overrides.get(cell, value) for cell, value in defaults.items()
                }
                self.rows[f"cbg_{subject}_{year}"].append(row)

    def table(self, name, rows=None) -> pa.Table:
        rows = self.rows[name] if rows is None else rows
        return pa.Table.from_pylist(rows, pa.schema(self.schemas[name]))

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for name in self.schemas:
            pq.write_table(self.table(name), output_dir / f"{name}.parquet")
        return str(output_dir)


def golden_census() -> Census:
    """Build eight rows covering the model's boundaries and null handling, plus eight it drops."""
    census = Census()
    census.county("AA", "1", "001", "Alpha")
    census.county("BB", "36", "061", "Beta")

    def add(key, year, median, households, labor, rent, insurance, **brackets):
        cells = ["b19013e1", "b19001e1", "b23025e2", "b23025e5"]
        cells += [
            "b25070e1",
            "b25070e9",
            "b25070e10",
            "b27010e1",
            "b27010e17",
            "b27010e33",
        ]
        values = (median, households, *labor, *rent, *insurance)
        census.block_group(key, year, **dict(zip(cells, values)), **brackets)

    one_bracket = dict.fromkeys(BRACKETS, 0) | {"b19001e2": 51}
    add("010010000001", 2019, 24_999, 160, (100, 15), (100, 10, 30), (200, 20, 30))
    add("010010000002", 2019, 25_000, 160, (160, 23), (200, 20, 30), (1000, 10, 40))
    add(
        "010010000003",
        2019,
        49_999,
        51,
        (0, 0),
        (0, 0, 0),
        (100, None, 5),
        **one_bracket,
    )
    add(
        "360610000004",
        2019,
        50_000,
        150,
        (200, None),
        (80, None, 20),
        (400, 4, 4),
        b19001e3=None,
    )
    add(
        "360610000005",
        2019,
        99_999,
        160,
        (300, 10),
        (30, None, None),
        (300, None, None),
    )
    add("360610000006", 2019, 100_000, 160, (100, 100), (10, 5, 5), (100, 50, 50))
    add("010010000001", 2020, 20_000, 160, (10_000, 4541), (100, 0, 0), (100, 0, 0))
    add("010010000002", 2020, 20_001, 160, (10_000, 4540), (100, 0, 0), (100, 0, 0))

    census.block_group("010010000009", b19013e1=None)
    census.block_group("010010000010", b19001e1=50)
    census.block_group("010010000011", b19001e1=0)
    census.block_group("010010000012", b23025e1=0)
    census.block_group("010010000013", without=["b25"])
    census.block_group("010010000014", b27010e1=0)
    census.block_group("999990000015")
    for row in census.rows["cbg_b19_2019"]:
        census.place(row[KEY])
    census.block_group("010010000016")
    return census


EDGE_CASE_NAMES = [
    "Plain",
    None,
    "",
    " spaced ",
    'Say "when", please',
    "back\\slash\\",
    "two\nlines",
    "return\r\nand\rfeed",
    "Ñandú 郡",
    "null",
    "\\N",
    '""',
]


def dirty_census(seed: int = 7, size: int = 700) -> Census:
    """Generate random rows with data quality issues: nulls, negatives, duplicates and bad keys."""
    rng = random.Random(seed)
    census = Census()
    fips_codes = ["98001"]
    for i, name in enumerate(EDGE_CASE_NAMES):
        state = i % 4 + 1
        census.county(["AA", "aa", "", None][state - 1], str(state), f"{i:03}", name)
        fips_codes.append(f"{state:02}{i:03}")
    census.county("EE", "05", "7", "Unpadded")
    fips_codes.append("05007")

    def random_count(baseline):
        edge_values = [None, None, 0, 0, -rng.randint(1, 30), baseline * 40]
        return (
            rng.choice(edge_values)
            if rng.random() < 0.08
            else rng.randint(baseline // 3, 2 * baseline)
        )

    medians = [
        None,
        -5,
        0,
        2499,
        24_999,
        25_000,
        49_999,
        50_000,
        99_999,
        100_000,
        250_001,
    ]
    base_coords = [
        (40.0, -100.0),
        (-0.1, -0.1),
        (89.7, 0.0),
        (10.0, 179.7),
        (10.0, -180.0),
    ]
    for i in range(size):
        key = f"{rng.choice(fips_codes)}{i // 60:03}{i % 60 // 10:03}{i % 10}"
        key = rng.choice([key[1:], key + " ", key + "\n", key[:11] + "٣"] + [key] * 60)
        key = {0: "", 1: "0"}.get(i, key)
        if any(
            row[KEY] == key
            for rows in census.rows.values()
            for row in rows
            if KEY in row
        ):
            continue
        coords = [base + 0.3 * rng.random() for base in rng.choice(base_coords)]
        if rng.random() < 0.06:
            coords[rng.randrange(2)] = rng.choice([None, float("nan"), 400.0])
        if rng.random() < 0.97:
            census.place(
                key, *coords, urban_area=rng.choice([None, "00101", "00102", ""])
            )
        for year in rng.choice([[2019], [2020]] + [[2019, 2020]] * 4):
            cells = {
                cell: random_count(n)
                for defaults in DEFAULT_CELL_VALUES.values()
                for cell, n in defaults.items()
            }
            cells["b19013e1"] = rng.choice(medians + [rng.randint(9000, 140_000)] * 20)
            missing_subjects = [
                subject for subject in DEFAULT_CELL_VALUES if rng.random() < 0.02
            ]
            census.block_group(key, year, without=missing_subjects, **cells)

    for name, rows in census.rows.items():
        if name != COUNTIES:
            rows += rng.choices(rows[:200], k=60)
            rng.shuffle(rows)
    census.schemas["cbg_b19_2020"] = dict(
        reversed(census.schemas["cbg_b19_2020"].items())
    )
    census.schemas["cbg_b19_2019"]["b19025e1"] = pa.int64()
    census.schemas["cbg_b25_2020"]["b25077e1"] = pa.int64()
    for row in census.rows["cbg_b19_2019"]:
        row["b19025e1"] = 5_000_000_000
    return census
