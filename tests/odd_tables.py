"""Generate small synthetic input tables with the edge cases and skew that their data contracts allow.

A third of the readings share one person and one measurement time, and a sixth are duplicates
of one row. A third of the profiles have identical feature values, and a third belong to one study.
"""

import shutil
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from flockwise.plans.tables import FEATURES
from tests.support import INF, NAN

EDGE_CASE_VALUES = [None, NAN, INF, -INF, 0.0, -1.0, 400.0, -1e6]
FILE_NAMES = ["_first.csv", "два файла+%.csv", "007", "a=b.csv"]


def write_edge_case_tables(source_dir, target_dir):
    """Copy the tables from ``source_dir`` to ``target_dir``, injecting edge cases into the main ones."""
    generator = np.random.default_rng(40)
    transforms = {
        "pco2_readings": _make_edge_case_readings,
        "person_profiles": _make_edge_case_profiles,
        "profile_csv_lines": _make_edge_case_lines,
        "point_file_lines": _make_edge_case_lines,
        "orders": lambda rows, generator: _inject_edge_case_values(
            rows, ["o_totalprice"], generator
        ),
        "lineitem": lambda rows, generator: _inject_edge_case_values(
            [row | {"l_tax": 0.07} for row in rows], ["l_quantity"], generator
        ),
    }
    for path in source_dir.glob("*.parquet"):
        shutil.copyfile(path, target_dir / path.name)
    for name, transform in transforms.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform(table.to_pylist(), generator), table.schema),
            target_dir / f"{name}.parquet",
        )


def write_empty_tables(source_dir, target_dir):
    """Write schema-only copies of the tables in ``source_dir``. Only ``centre_sets`` keeps its rows."""
    for path in source_dir.glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "centre_sets" else table.slice(0, 0),
            target_dir / path.name,
        )


def _inject_edge_case_values(rows, features, generator):
    for row in generator.choice(rows, size=len(rows) // 10, replace=False):
        row[generator.choice(features)] = EDGE_CASE_VALUES[
            generator.integers(len(EDGE_CASE_VALUES))
        ]
    return rows


def _make_edge_case_readings(rows, generator):
    year_start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    for i, row in enumerate(_inject_edge_case_values(rows, FEATURES, generator)):
        row |= {"reading_id": (i // 3 - 500) * 2**50, "revision": i % 3 + 1}
        if generator.random() < 1 / 3:
            row |= {
                "person_id": -5,
                "measured_at": year_start - timedelta(microseconds=1),
            }
        if generator.random() < 0.05:
            row["received_at"] = year_start - timedelta(
                microseconds=int(generator.integers(2))
            )
    return rows + rows[:1] * (len(rows) // 5)


def _make_edge_case_profiles(rows, generator):
    for row in rows[::3]:
        row |= dict.fromkeys(FEATURES, 38.0)
    for row in rows[: len(rows) // 3]:
        row["study_id"] = 1
    for row, response_class in zip(
        rows[1::7], ["", "Typical", "typical ", "ü", "\U0001f600", "ａ"]
    ):
        row |= {"response_class": response_class, "person_id": -row["person_id"] - 1}
    return _inject_edge_case_values(rows, FEATURES, generator)


def _make_edge_case_lines(rows, generator):
    header = next(row["line_text"] for row in rows if row["line_no"] == 1)
    lines = [row["line_text"] for row in rows] + [
        " ",
        ",,,,,",
        "-0,-0,0,0,0,0",
        "#1 2",
        '"1" 2',
        "-0 0.0",
        "0 0",
    ]
    return [
        {"file_name": name, "line_no": 1, "line_text": header} for name in FILE_NAMES
    ] + [
        {
            "file_name": FILE_NAMES[generator.integers(3)],
            "line_no": 2 + 3 * i,
            "line_text": line,
        }
        for i, line in enumerate(lines)
    ]
