"""Command-line interface. Run with ``python -m flockwise <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flockwise.errors import InvalidRequest
from flockwise.model import ClusterModel
from flockwise.operators.charts import chart_table
from flockwise.operators.fitting import MIN_K, SEEDING_STRATEGIES, cluster
from flockwise.operators.selection import sweep_k
from flockwise.operators.statistics import cluster_statistics
from flockwise.plans.catalogue import get_all_jobs
from flockwise.sources.delimited import Layout, read_points
from flockwise.sources.line_files import read_lines
from flockwise.sources.stored import SnapshotTable
from flockwise.streaming.labels import label_export_stream
from flockwise.workflows.exports import import_exports
from flockwise.workflows.results import score_with_saved_model, store_clustering

MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On an invalid request, path or column name, print the error and exit with status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("flockwise").setLevel(logging.INFO)
    try:
        args.run(args)
    except (InvalidRequest, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: {str(error).splitlines()[0]}\n")


def _fit(args: argparse.Namespace) -> None:
    """Fit a model, and store it with its labels, centres, statistics and chart table."""
    if args.init and args.method != "own":
        raise InvalidRequest("--init applies to the method 'own' only")
    df = _read_input(args, required=args.features)
    options = {"init": args.init} if args.init else {}
    model = cluster(
        df,
        args.key,
        args.features,
        args.k,
        args.method,
        seed=args.seed,
        skip_unusable=args.skip_unusable,
        **options,
    )
    model.save(df.sparkSession, f"{args.output}/model")
    stored = store_clustering(df, model, args.output)
    chart_df = chart_table(
        stored.labels,
        args.key,
        model,
        with_centroids=True,
        per_cluster=args.chart_sample,
    )
    _write_snapshot(chart_df, args, "chart")
    print(
        f"{'Converged' if model.converged else 'Stopped'} after {model.n_iter} passes."
    )
    _show_table(stored.centres)
    _show_table(
        _write_snapshot(
            cluster_statistics(stored.labels, args.features), args, "statistics"
        )
    )


def _sweep(args: argparse.Namespace) -> None:
    """Score a range of k by cost and silhouette."""
    df = _read_input(args, required=args.features)
    scores_df = sweep_k(
        df, args.key, args.features, args.min_k, args.max_k, args.method, seed=args.seed
    )
    _show_table(_write_snapshot(scores_df, args, "sweep").orderBy("k"))


def _score(args: argparse.Namespace) -> None:
    """Label a table with a saved model."""
    labels_df = score_with_saved_model(_read_input(args), args.model, args.output)
    _show_table(labels_df.groupBy("cluster").count().orderBy("cluster"))


def _watch(args: argparse.Namespace) -> None:
    """Label the exports that have arrived in a folder since the last call."""
    spark = _get_spark_session()
    layout = Layout.of_files(read_lines(spark, args.input), args.sep)
    model = ClusterModel.load(spark, args.model)
    labels_df = label_export_stream(
        spark, args.input, layout, args.key, model, args.output
    )
    _show_table(labels_df.groupBy("cluster").count().orderBy("cluster"))


def _job(args: argparse.Namespace) -> None:
    """Run a built-in job on a folder of Parquet tables, and store its result."""
    job = get_all_jobs()[args.name]
    options = (
        {"output": args.output} if "output" in inspect.signature(job).parameters else {}
    )
    _show_table(
        _write_snapshot(
            job(_get_spark_session(), args.data_dir, **options), args, "result"
        )
    )


def _jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("flockwise").getOrCreate()


def _read_input(args: argparse.Namespace, required: Sequence[str] = ()) -> DataFrame:
    spark = _get_spark_session()
    if args.format == "exports":
        return import_exports(
            spark, args.input, args.key, args.output, required=required, sep=args.sep
        ).records
    return (
        read_points(spark, args.input, args.sep)
        if args.format == "csv"
        else spark.read.parquet(args.input)
    )


def _write_snapshot(df: DataFrame, args: argparse.Namespace, name: str) -> DataFrame:
    return SnapshotTable(df.sparkSession, f"{args.output}/{name}").replace(df)


def _show_table(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flockwise", description="Centroid clustering of large tables on Spark."
    )
    parser.add_argument(
        "-v",
        "--verbose",
        action="store_true",
        help="log every pass and every stored table",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    fit, sweep, score, watch, job, _ = (
        _add_command(subparsers, handler)
        for handler in (_fit, _sweep, _score, _watch, _job, _jobs)
    )
    for command in (fit, sweep, score, watch):
        command.add_argument("input", help="file or folder to read")
        command.add_argument(
            "--key",
            default="id",
            help="the key column; for exports, the name to give the first",
        )
        command.add_argument("--sep", default=",", help="the delimiter of text files")
    for command in (fit, sweep, score):
        command.add_argument(
            "--format",
            choices=["exports", "csv", "parquet"],
            default="exports",
            help="exports (the default) are keyed CSV files that are checked line by line; csv infers its types",
        )
    for command, method in ((fit, "own"), (sweep, "lib")):
        command.add_argument(
            "--features", nargs="+", required=True, help="two or more numeric columns"
        )
        command.add_argument(
            "--method",
            choices=list(MIN_K),
            default=method,
            help="own: raw features; lib: scaled",
        )
        command.add_argument(
            "--seed", type=int, help="makes the start random, and repeatable"
        )
    for command in (score, watch):
        command.add_argument(
            "--model", required=True, help="the model folder that fit stored"
        )
    job.add_argument(
        "name",
        choices=list(get_all_jobs()),
        metavar="name",
        help="see the command 'jobs'",
    )
    job.add_argument("data_dir", help="the folder of Parquet tables")
    for command in (fit, sweep, score, watch, job):
        command.add_argument(
            "--output", required=True, help="the folder for the stored tables"
        )
    fit.add_argument("-k", type=int, required=True, help="the number of clusters")
    fit.add_argument(
        "--init",
        choices=list(SEEDING_STRATEGIES),
        help="how the method 'own' picks its first centres",
    )
    fit.add_argument(
        "--skip-unusable",
        action="store_true",
        help="fit without rows that lack a finite feature",
    )
    fit.add_argument(
        "--chart-sample",
        type=int,
        help="points per cluster in the chart table; all by default",
    )
    sweep.add_argument("--min-k", type=int, default=2, help="the first k")
    sweep.add_argument("--max-k", type=int, default=10, help="the k to stop before")
    return parser


def _add_command(subparsers, handler) -> argparse.ArgumentParser:
    command = subparsers.add_parser(
        handler.__name__.lstrip("_"), help=handler.__doc__, description=handler.__doc__
    )
    command.set_defaults(run=handler)
    return command
