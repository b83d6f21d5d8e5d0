import pytest

from flockwise import read_points, rename_key
from flockwise.errors import InvalidFeatures
from flockwise.sources import delimited
from flockwise.sources.delimited import Layout, infer_column_types
from flockwise.sources.line_files import read_lines, write_line_files
from flockwise.workflows.exports import (
    cluster_csv_folder,
    import_exports,
    import_point_files,
)
from tests.support import assert_same_rows, session_settings, write_files

# The header and all lines in this module are synthetic test data; the malformed lines are intentional.
KEY_COLUMN_HEADER = "Номер пробы (шт.)"
HEADER = f"{KEY_COLUMN_HEADER},x,y"
LINES_SCHEMA = "file_name string, line_no long, line_text string"


def test_csv_types_are_inferred_from_all_lines_with_any_delimiter(spark, tmp_path):
    keyed_df = read_points(
        spark, write_files(tmp_path / "keyed", {"a.csv": [HEADER, "1,2,3", "2,4,5.5"]})
    )
    assert rename_key(keyed_df, KEY_COLUMN_HEADER, "id").dtypes == [
        ("id", "int"),
        ("x", "int"),
        ("y", "double"),
    ]
    space_delimited_dir = write_files(tmp_path / "spaced", {"a.csv": ["x y", "1 -2.5"]})
    assert_same_rows(
        read_points(spark, space_delimited_dir, " ", "x double, y double"),
        [(1.0, -2.5)],
    )
    for old_name, new_name in (("missing", "id"), (KEY_COLUMN_HEADER, "x")):
        with pytest.raises(ValueError, match="cannot rename"):
            rename_key(keyed_df, old_name, new_name)


def test_malformed_lines_are_quarantined_with_first_matching_reason(spark, tmp_path):
    lines_by_reason = {
        "field_count": [" ", "1,2", "1,2,3,", "1;2;3", "x,2,5,3,5"],
        "bad_key": [
            ",2,3",
            "1.0,2,3",
            " 1,2,3",
            "+1,2,3",
            "1234567890123456789,2,3",
            "٣,2,3",
            "k,n/a,3",
        ],
        "bad_value": [
            "1,NaN,3",
            "1,2,Inf",
            "1,1e3,3",
            "1,2.,3",
            "1,.5,3",
            '1,"2",3',
            "1,2,3 ",
            "1,2,3 ",
            "1,,-",
        ],
        "missing_value": ["1,,3"],
    }
    lines = [
        HEADER,
        "-007,2.50,",
        "",
        HEADER,
        "8,1,1",
        "8,1,1",
        *[line for bad_lines in lines_by_reason.values() for line in bad_lines],
    ]
    input_dir = write_files(
        tmp_path / "in", {"проба +1%.csv": lines, "empty.csv": [HEADER]}
    )
    imported = import_exports(
        spark, input_dir, "id", str(tmp_path / "out"), required=["x"]
    )
    assert imported.records.dtypes == [
        ("file_name", "string"),
        ("id", "bigint"),
        ("x", "double"),
        ("y", "double"),
    ]
    assert_same_rows(
        imported.records,
        [
            ("проба +1%.csv", *row)
            for row in [(-7, 2.5, None), (8, 1.0, 1.0), (8, 1.0, 1.0)]
        ],
    )
    assert_same_rows(
        imported.quarantine.drop("file_name"),
        [
            (reason, line)
            for reason, bad_lines in lines_by_reason.items()
            for line in bad_lines
        ],
    )


def test_rejects_header_that_does_not_match_declared_features(spark, tmp_path):
    with pytest.raises(ValueError, match="header"):
        Layout.of_files(
            read_lines(spark, write_files(tmp_path, {"a.csv": [HEADER]})),
            features=["y", "x"],
        )


@pytest.mark.parametrize("listed_files", [100, 0], ids=["few files", "many files"])
def test_quarantines_entire_file_with_swapped_columns_or_missing_header(
    spark, tmp_path, monkeypatch, listed_files
):
    monkeypatch.setattr(delimited, "MAX_LISTED_FILES", listed_files)
    swapped_lines = [f"{KEY_COLUMN_HEADER},y,x", *[f"{key},9,8" for key in range(200)]]
    files = {
        "good.csv": ["", HEADER, *["1,2,3"] * 100],
        "swapped.csv": [*swapped_lines, HEADER],
        "bare.csv": ["4,5,6"],
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        imported = import_exports(
            spark,
            write_files(tmp_path / "in", files),
            "id",
            str(tmp_path / "out"),
            ["x", "y"],
        )
    assert_same_rows(imported.records, [("good.csv", 1, 2.0, 3.0)] * 100)
    expected = [
        ("bare.csv", "bad_header", "4,5,6"),
        *[("swapped.csv", "bad_header", line) for line in swapped_lines],
    ]
    assert_same_rows(imported.quarantine, expected)


def test_line_files_round_trip_with_one_ordered_file_per_name(spark, tmp_path):
    files = {
        "001": [HEADER, "", ' "a", б\t'],
        "a b=%.csv": [HEADER],
        "_c.csv": [HEADER, *map(str, range(50))],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    write_line_files(
        spark.createDataFrame(rows[::-1], LINES_SCHEMA), str(tmp_path / "files")
    )
    written = [
        path.read_text(encoding="utf-8").split("\n")[:-1]
        for path in (tmp_path / "files").glob("*/part-*")
    ]
    assert sorted(written) == sorted(files.values())
    reloaded_df = read_lines(spark, str(tmp_path / "files")).select(
        "file_name", "line_text"
    )
    assert_same_rows(reloaded_df, [(name, line) for name, _, line in rows])


def test_large_file_is_split_into_parts_with_repeated_header(spark, tmp_path):
    rows = [("long.csv", 1, HEADER)] + [
        ("long.csv", line_no, f"{line_no},1,1") for line_no in range(2, 200, 3)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_line_files(
            spark.createDataFrame(rows, LINES_SCHEMA),
            str(tmp_path / "files"),
            lines_per_part=20,
        )
    parts = [
        path.read_text(encoding="utf-8")
        for path in (tmp_path / "files").glob("*/part-*")
    ]
    assert len(parts) > 1 and all(part.startswith(HEADER) for part in parts)
    imported = import_exports(
        spark, str(tmp_path / "files"), "id", str(tmp_path / "out")
    )
    assert_same_rows(
        imported.records.select("id"), [(line_no,) for line_no in range(2, 200, 3)]
    )
    assert imported.quarantine.isEmpty()


def test_points_without_keys_get_ids_in_numeric_order(spark, tmp_path):
    files = {
        "a": [
            "x y",
            "10 1",
            "9 1",
            "9 1",
            "-3 0.5",
            "1  2",
            "1\t2",
            "1 ",
            "1 ?",
            "x y",
        ],
        "b": ["x y", "7 7"],
        "c": ["x y"],
    }
    imported = import_point_files(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    expected = [
        ("a", 1, -3.0, 0.5),
        ("a", 2, 9.0, 1.0),
        ("a", 3, 9.0, 1.0),
        ("a", 4, 10.0, 1.0),
        ("b", 1, 7.0, 7.0),
    ]
    assert_same_rows(imported.records, expected)
    assert imported.quarantine.count() == 4


def test_single_value_in_last_row_widens_inferred_column_type(spark):
    files = {
        "a": ["x y", "1 1", "-2147483648 2147483648 text"],
        "b": ["x y", "1 1", " 2", "2.0 ?"],
        "c": ["x y"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    expected = [
        ("a", "x", "int", 2, 0),
        ("a", "y", "bigint", 2, 0),
        ("b", "x", "double", 2, 0),
        ("b", "y", "string", 3, 1),
        ("c", "x", "string", 0, 0),
        ("c", "y", "string", 0, 0),
    ]
    assert_same_rows(
        infer_column_types(spark.createDataFrame(rows, LINES_SCHEMA), ["x", "y"], " "),
        expected,
    )


@pytest.mark.parametrize("method", ["own", "lib"])
def test_cluster_csv_folder_end_to_end(spark, tmp_path, method):
    input_dir = write_files(
        tmp_path / "in",
        {
            "a.csv": [HEADER, "1,0,0", "2,2,2", "9,,1"],
            "b.csv": [HEADER, "3,20,20", "4,22,22"],
        },
    )
    result = cluster_csv_folder(
        spark, input_dir, "id", ["x", "y"], 2, method, str(tmp_path / "out")
    )
    assert_same_rows(result.centres.drop("cluster"), [(1.0, 1.0), (21.0, 21.0)])
    assert (
        result.labels.select("file_name", "cluster").distinct().count() == 2
        and result.labels.count() == 4
    )
    with pytest.raises(InvalidFeatures):
        cluster_csv_folder(
            spark, input_dir, "id", ["x", "z"], 2, method, str(tmp_path / "out")
        )
