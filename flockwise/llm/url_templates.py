"""URL filtering with a tree of path templates, learned per host from labelled pages.

Numbers and hexadecimal IDs in a path are replaced with placeholders. The tree is then built one level at a
time. Under each node, low-frequency segments are treated as variable and replaced with the wildcard ``*``. A
branch keeps its literal segment only if its bad-page rate differs significantly from the median of its
siblings; the other branches and their subtrees are merged into the wildcard. A template with a high smoothed
bad-page rate is blocked, along with all of its pages, including unlabelled ones.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asin,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    least,
    lit,
    percentile,
    posexplode,
    regexp_extract,
    regexp_replace,
    repeat,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from flockwise.functions.columns import column, columns
from flockwise.llm.steps import settled, with_group_aggregates
from flockwise.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
HEX_ID_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})\b"
)
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "template", "bad_share")
COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        """The host concatenated with the path prefix."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring templates.

    A template covers the full path, or only the first ``depth`` segments if set. A segment with fewer than
    ``min_pages`` pages is treated as variable. A branch is an outlier if it is at least ``min_deviations``
    standard errors from the sibling median. A template's bad-page rate is smoothed towards its host's rate
    with a pseudo-count of ``prior_pages``, and the host's rate is likewise smoothed towards the global rate.
    Templates with a smoothed rate of at least ``reject_from`` are blocked.
    """

    depth: int | None = None
    min_pages: int = 5
    min_deviations: float = 3.0
    prior_pages: float = 4.0
    reject_from: float = 0.6


def filter_urls(
    pages_df: DataFrame,
    label_col: str,
    url_col: str = "url",
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its smoothed ``bad_share``, and drop the label.

    ``label_col`` is true for bad pages, false for good pages and null for unlabelled pages. The longest
    matching rule overrides the tree, with ties going to the first rule listed. The host is the text from the
    first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path runs from there
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. With no labels, the tree allows
    every page.

    All rows are preserved, and duplicates are counted individually. Existing columns with the same names as
    the result columns are replaced. Pages are pre-aggregated by shape (host plus normalised path), so the cost
    of a large host depends only on its number of distinct shapes.
    """
    url = coalesce(column(url_col), lit(""))
    host = translate(
        regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    passthrough_cols = [
        name
        for name in pages_df.columns
        if name != label_col and name.lower() not in RESULT_COLUMNS
    ]
    parsed_df = pages_df.select(
        struct(*columns(passthrough_cols)).alias("row"),
        column(label_col).cast("boolean").alias("label"),
        host.alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn(
        "shape", concat_ws("/", "host", _path_segments(col("path"), settings.depth))
    )
    shape_counts_df = parsed_df.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("label").alias("labelled"),
        count_if("label").alias("bad"),
    )
    scored_df = salted_join(
        parsed_df.drop("label"),
        _score_shapes(shape_counts_df, settings),
        "shape",
        "left",
    )

    rule = _longest_matching_rule(rules, col("host"), col("path"))
    tree_verdict = when(col("bad_share") >= settings.reject_from, BLOCK).otherwise(
        ALLOW
    )
    result_df = scored_df.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], tree_verdict)}
    )
    return result_df.select("row.*", *RESULT_COLUMNS)


def _path_segments(path: Column, depth: int | None) -> Column:
    normalised_path = regexp_replace(
        regexp_replace(path, HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = array_remove(split(normalised_path, "/"), "")
    return segments if depth is None else F.slice(segments, 1, depth)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _score_shapes(shape_counts_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn templates from per-shape counts and return ``(shape, template, bad_share)``."""
    shapes_df = settled(
        shape_counts_df.withColumn("template", col("host")), "url-shapes"
    )
    max_depth, global_rate = shapes_df.select(
        F.max(size(split("shape", "/")) - 1),
        try_divide(F.sum("bad"), F.sum("labelled")),
    ).first()
    level, max_depth = 0, max_depth or 0
    while level < max_depth and (
        level := _find_next_split_level(shapes_df, level, settings)
    ):
        shapes_df = settled(
            _extend_templates(
                _pad_with_wildcards(shapes_df, level - 1), level, settings
            ),
            "url-shapes",
        )
    shapes_df = _pad_with_wildcards(shapes_df, max_depth)

    def smoothed_rate(prior: Column) -> Column:
        return (F.sum("bad") + settings.prior_pages * prior) / (
            F.sum("labelled") + settings.prior_pages
        )

    rates_df = with_group_aggregates(
        shapes_df,
        "host",
        "shape",
        {"host_share": smoothed_rate(lit(global_rate or 0.0))},
    )
    scored_df = with_group_aggregates(
        rates_df, "template", "shape", {"bad_share": smoothed_rate(F.max("host_share"))}
    )
    return scored_df.select("shape", "template", "bad_share")


def _find_next_split_level(
    shapes_df: DataFrame, last_level: int, settings: TreeSettings
) -> int | None:
    """Return the first level after ``last_level`` that has an outlier branch, or ``None`` if there is none.

    Before that level, every segment becomes a wildcard and no node splits. All levels can therefore be tested
    at once, and a path with thousands of segments needs no more iterations than a short one.
    """
    segments_df = shapes_df.select(
        "template",
        *COUNT_COLUMNS,
        posexplode(split("shape", "/")).alias("level", "segment"),
    )
    nodes_df = segments_df.filter(col("level") > last_level).withColumn(
        "template", concat_ws("/", "level", "template")
    )
    named_df = _find_named_branches(
        nodes_df.withColumn("branch", _child_template(col("segment"))), settings
    )
    return named_df.select(
        F.min(substring_index("template", "/", 1).cast("int"))
    ).first()[0]


def _pad_with_wildcards(shapes_df: DataFrame, level: int) -> DataFrame:
    """Pad each template with wildcards up to ``level`` or the end of its shape, whichever comes first."""
    n_missing = least(size(split("shape", "/")), lit(level + 1)) - size(
        split("template", "/")
    )
    return shapes_df.withColumn(
        "template", concat("template", repeat(lit(f"/{WILDCARD}"), n_missing))
    )


def _child_template(segment: Column) -> Column:
    return concat("template", lit("/"), segment)


def _extend_templates(
    shapes_df: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append the literal segment or a wildcard to the template of each shape that has a segment at ``level``."""
    literal = _child_template(get(split("shape", "/"), level))
    wildcard = _child_template(lit(WILDCARD))
    candidates_df = shapes_df.withColumn("branch", literal)
    named_df = _find_named_branches(candidates_df, settings).select(
        "branch", col("branch").alias("named")
    )
    extended = when(col("branch").isNull(), col("template")).otherwise(
        coalesce("named", wildcard)
    )
    return (
        salted_join(candidates_df, named_df, "branch", "left")
        .withColumn("template", extended)
        .select(shapes_df.columns)
    )


def _find_named_branches(candidates_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Merge low-frequency branches into the wildcard, then return the branches that keep their name."""
    sum_exprs = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    wildcard = _child_template(lit(WILDCARD))
    branches_df = (
        candidates_df.filter("branch IS NOT NULL")
        .groupBy("template", "branch")
        .agg(*sum_exprs)
        .withColumn(
            "branch",
            when(col("pages") >= settings.min_pages, col("branch")).otherwise(wildcard),
        )
        .groupBy("template", "branch")
        .agg(*sum_exprs)
    )
    return _find_outlier_branches(branches_df, settings.min_deviations)


def _find_outlier_branches(branches_df: DataFrame, min_deviations: float) -> DataFrame:
    """Return the branches whose bad-page rate differs significantly from the median under the same parent."""
    bad_rate = col("bad") / col("labelled")
    # Rounding limits the exact median to 101 distinct values, regardless of the number of siblings.
    median = percentile(F.round(bad_rate, 2), 0.5)
    with_median_df = with_group_aggregates(
        branches_df.filter("labelled > 0"), "template", "branch", {"typical": median}
    )
    # After the arcsine transform, a rate's standard error depends only on the label count, even near 0 and 1.
    # The median sibling is assumed to have the same label count as the branch.
    z_score = sqrt(2 * col("labelled")) * F.abs(
        asin(sqrt(bad_rate)) - asin(sqrt("typical"))
    )
    return with_median_df.filter(z_score >= min_deviations)
