import re
from pathlib import Path

import pytest

from flockwise.cli import main
from flockwise.plans.catalogue import get_all_jobs
from flockwise.sources.stored import AppendTable, SnapshotTable
from tests.support import assert_same_rows, write_files


@pytest.fixture
def exports(tmp_path):
    return write_files(
        tmp_path / "in", {"a.csv": ["no,x,y", "1,0,0", "2,0,2", "3,9,0", "4,9,2"]}
    )


def stored(spark, path):
    return SnapshotTable(spark, str(path)).read()


def test_fit_then_score_and_watch(spark, tmp_path, exports, capsys):
    main(
        [
            "fit",
            exports,
            "--features",
            "x",
            "y",
            "-k",
            "2",
            "--output",
            str(tmp_path / "fit"),
        ]
    )
    assert "Converged after 2 passes" in capsys.readouterr().out
    assert_same_rows(
        stored(spark, tmp_path / "fit" / "centres"), [(0, 0.0, 1.0), (1, 9.0, 1.0)]
    )
    assert stored(spark, tmp_path / "fit" / "chart").count() == 6

    model_args = ["--model", str(tmp_path / "fit" / "model")]
    main(
        [
            "score",
            exports,
            "--format",
            "csv",
            *model_args,
            "--output",
            str(tmp_path / "score"),
        ]
    )
    main(
        [
            "watch",
            exports,
            "--key",
            "no",
            *model_args,
            "--output",
            str(tmp_path / "watch"),
        ]
    )
    for labels_df in (
        stored(spark, tmp_path / "score" / "labels"),
        AppendTable(spark, str(tmp_path / "watch" / "labels")).read(),
    ):
        assert_same_rows(
            labels_df.select("no", "cluster"), [(1, 0), (2, 0), (3, 1), (4, 1)]
        )


def test_sweep(spark, tmp_path, exports):
    main(
        [
            "sweep",
            exports,
            "--features",
            "x",
            "y",
            "--method",
            "own",
            "--max-k",
            "4",
            "--output",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        stored(spark, tmp_path / "sweep").select("k", "is_best"),
        [(2, True), (3, False)],
    )


def test_job_is_listed_and_runs_by_name(spark, tmp_path, data_root, capsys):
    main(["jobs"])
    assert "update_centroids: One k-means step" in capsys.readouterr().out
    main(
        [
            "job",
            "update_centroids",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    assert stored(spark, tmp_path / "result").count() == 8


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^- \*\*(\w+)\*\*", jobs_doc, re.MULTILINE) == list(
        get_all_jobs()
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "reason"),
    [
        (["-k", "5"], "from 1 to 4"),
        (["--features", "x", "z"], "lack the features"),
        (["--format", "csv"], "`id`"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    tmp_path, exports, capsys, arguments, reason
):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "fit",
                exports,
                "--features",
                "x",
                "y",
                "-k",
                "2",
                "--output",
                str(tmp_path / "fit"),
                *arguments,
            ]
        )
    assert exc_info.value.code == 2 and reason in capsys.readouterr().err
