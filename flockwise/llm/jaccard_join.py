"""Near-duplicate detection with an exact Jaccard self-join on word shingles, using grouped prefix filtering.

1. ``shingles.ordered_sets`` sorts each shingle set by rarity and computes its prefix.
2. Sets with the same size and prefix are grouped. Groups with the same minimum shingle are likely to be
   similar, so they are packed together into blocks of bounded size, and each block is self-joined.
3. Groups in different blocks are joined on their prefix shingles. If a pair passes the size and position
   filters, both blocks are sent to a task that expands the groups and verifies their members.

``similar_pairs`` returns the resulting pairs. When only the clusters are needed, step 3 runs in two passes. The
first compares each group only with the leader group of each prefix shingle, which connects a cluster of duplicates
of any size in linear time. The second checks the remaining pairs that span different clusters. This gives the same
clusters as the full join without enumerating the pairs within a cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flockwise.functions.columns import column, columns
from flockwise.llm.components import connected_components
from flockwise.llm.prefix_groups import (
    BLOCKS,
    LINKS,
    PAIRS,
    link_blocks,
    pack_blocks,
    pair_blocks,
)
from flockwise.llm.shingles import ordered_sets, with_digests
from flockwise.llm.steps import settled, with_group_aggregates
from flockwise.operators.joins import salted_join

POSTINGS_PER_SALT = 4096
BLOCK_PAIRS_PER_SALT = 1000


def near_duplicate_classes(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Cluster near duplicates as ``(id_col, n_shingles, component_id)``, labelling each cluster with its smallest id.

    A document's shingle set holds its distinct n-grams of ``width`` words, with ASCII letters lowercased. A shorter
    document forms a single shingle. Shingles are compared by 64-bit hash. Two documents match if their Jaccard
    similarity is at least ``threshold``, tested with integer arithmetic. Clusters are the connected components.

    Null and empty texts have no shingles and match nothing, and long texts are not truncated. Ids must be integers.
    Rows that share an id keep their own ``n_shingles`` and are clustered with everything that any of them matches.
    Rows with a null id are dropped, duplicate rows are preserved, other columns are ignored,
    and empty input gives an empty result.
    """
    texts = _select_texts(documents, id_col, text_col)
    duplicate_ids = _find_duplicate_ids(texts)
    shingle_sets, duplicates = _run_similarity_join(
        texts, duplicate_ids, width, threshold
    )
    clusters = _choose_node_join(duplicate_ids)(
        shingle_sets.select("node", "digest", "size"), duplicates, "node", "left"
    )
    if duplicate_ids is not None:
        version_key = struct("node", "digest").alias("version")
        row_keys = with_digests(texts).select(version_key)
        clusters = salted_join(
            row_keys,
            clusters.select(version_key, "node", "size", "component"),
            "version",
            "inner",
        )
    return clusters.select(
        col("node").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("component", "node").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicate_classes`` cluster, with all its columns.

    Rows that share an id are kept or dropped together. Rows that also share their text are deduplicated
    deterministically. Rows with a null id and documents with no words match nothing and are kept.
    """
    texts = _select_texts(documents, id_col, text_col)
    duplicate_ids = _find_duplicate_ids(texts)
    _, duplicates = _run_similarity_join(texts, duplicate_ids, width, threshold)
    rows = documents.select(
        *_node_and_text_columns(id_col, text_col),
        struct(*columns(documents.columns)).alias("row"),
    )
    retained_rows = salted_join(rows, duplicates, "node", "left_anti")
    return _deduplicate_texts(
        retained_rows,
        duplicate_ids,
        min_by("row", xxhash64(to_json("row"))).alias("row"),
    ).select("row.*")


def similar_pairs(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the matches behind ``near_duplicate_classes`` as ``(left, right, similarity)``, smaller id on the left.

    Documents with identical shingle sets are represented by their smallest id, and the others pair only with that id.
    All matches between distinct sets are returned, so a cluster of n near duplicates gives about n * n / 2 rows.
    Duplicate rows count once, and an id with several texts gets the matches of all of them.
    """
    threshold_ratio = _threshold_to_fraction(threshold)
    texts = _select_texts(documents, id_col, text_col)
    duplicate_ids = _find_duplicate_ids(texts)
    candidates = _build_shingle_sets(
        _deduplicate_texts(texts, duplicate_ids), width, threshold_ratio
    ).where("prefix IS NOT NULL")
    # A set containing a unique shingle cannot equal any other set.
    unique_set_id = when(size("prefix") + size("suffix") < col("size"), col("node"))
    hashed_sets = candidates.select(
        "node",
        "digest",
        md5(to_json(struct(unique_set_id, "prefix", "suffix"))).alias("content"),
    )
    non_canonical = with_group_aggregates(
        hashed_sets, "content", "digest", {"left": F.min("node")}
    ).where("left != node")
    exact_duplicates = settled(non_canonical.drop("content"), "copies")
    distinct_sets = candidates.join(exact_duplicates, ["node", "digest"], "left_anti")

    blocks = _build_blocks(distinct_sets, None)
    cross_block_pairs = _find_cross_class_pairs(
        _build_postings(_groups(blocks), threshold_ratio)
    )
    pairs = settled(
        cross_block_pairs.union(blocks.select("block", "block")), "block-pairs"
    )
    verified_pairs = _join_block_groups(pairs, blocks).mapInArrow(
        lambda batches: pair_blocks(batches, threshold_ratio), from_arrow_schema(PAIRS)
    )
    matches = verified_pairs.union(
        exact_duplicates.selectExpr("left", "node AS right", "1D AS similarity")
    )
    return matches if duplicate_ids is None else matches.distinct()


def _threshold_to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _node_and_text_columns(id_col: str, text_col: str) -> list[Column]:
    return [column(id_col).cast("long").alias("node"), column(text_col).alias("text")]


def _select_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(_node_and_text_columns(id_col, text_col)).where(
        "node IS NOT NULL"
    )


def _find_duplicate_ids(texts: DataFrame) -> DataFrame | None:
    """Return the node ids that occur in multiple rows, or None if there are none. Reads only the id column."""
    duplicate_ids = texts.groupBy("node").count().where("count > 1").select("node")
    return None if duplicate_ids.isEmpty() else settled(duplicate_ids, "repeated-ids")


def _choose_node_join(duplicate_ids: DataFrame | None) -> Callable[..., DataFrame]:
    """Use a salted join only if ids are duplicated. A unique id has one set and labels at most one block, so it cannot skew."""
    return DataFrame.join if duplicate_ids is None else salted_join


def _deduplicate_texts(
    rows: DataFrame, duplicate_ids: DataFrame | None, *aggregates: Column
) -> DataFrame:
    """Deduplicate on node and text, using ``aggregates`` for the other columns. Only duplicate ids are grouped."""
    if duplicate_ids is None:
        return rows
    deduplicated = (
        salted_join(rows, duplicate_ids, "node", "left_semi")
        .groupBy("node", "text")
        .agg(count("*"), *aggregates)
    )
    return salted_join(rows, duplicate_ids, "node", "left_anti").union(
        deduplicated.select(rows.columns)
    )


def _build_shingle_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    if width < 1:
        raise ValueError("the width must be positive")
    return settled(ordered_sets(texts, width, threshold), "shingle-sets")


def _run_similarity_join(
    texts: DataFrame, duplicate_ids: DataFrame | None, width: int, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle sets of all distinct rows, and ``(node, component)`` for all but each cluster's smallest node."""
    threshold = _threshold_to_fraction(min_similarity)
    shingle_sets = _build_shingle_sets(
        _deduplicate_texts(texts, duplicate_ids), width, threshold
    )
    blocks = _build_blocks(shingle_sets, threshold)
    groups = _groups(blocks)
    members = blocks.select(
        inline(arrays_zip("nodes", "labels")).alias("node", "component")
    )

    join_fn = _choose_node_join(duplicate_ids)
    label_mapping = None
    if duplicate_ids is not None:
        label_mapping = connected_components(
            join_fn(members, duplicate_ids, "node", "left_semi").toDF("left", "right")
        )
    leader_pairs = settled(
        _pairs_with_leaders(_build_postings(groups, threshold)), "block-pairs"
    )
    label_mapping = _verify_and_merge(label_mapping, leader_pairs, blocks, threshold)
    cross_cluster_pairs = _find_cross_class_pairs(
        _build_postings(_relabel_components(groups, label_mapping, join_fn), threshold)
    )
    remaining_pairs = settled(
        cross_cluster_pairs.join(leader_pairs, ["left", "right"], "left_anti"),
        "block-pairs",
    )
    label_mapping = _verify_and_merge(label_mapping, remaining_pairs, blocks, threshold)
    duplicates = _relabel_components(members, label_mapping, join_fn).where(
        "node != component"
    )
    return shingle_sets, settled(
        duplicates if duplicate_ids is None else duplicates.distinct(), "copies"
    )


def _verify_and_merge(
    label_mapping: DataFrame | None,
    pairs: DataFrame,
    blocks: DataFrame,
    threshold: Fraction,
) -> DataFrame | None:
    """Verify candidate block pairs and merge the resulting edges into the existing ``label_mapping``, if any.

    Edges refer to the original labels stored in the blocks, so earlier merges are included as edges too.
    """
    if pairs.isEmpty():
        return label_mapping
    edges = _verified_links(pairs, blocks, threshold)
    return connected_components(
        edges if label_mapping is None else edges.union(label_mapping)
    )


def _build_blocks(shingle_sets: DataFrame, threshold: Fraction | None) -> DataFrame:
    """Pack sets into blocks. The range partition key ends in ``node``, so even exact duplicates spread across tasks."""
    anchored_sets = shingle_sets.where("prefix IS NOT NULL").withColumn(
        "anchor", array_min(concat("prefix", "suffix"))
    )
    sort_keys = ["anchor", "size", xxhash64("prefix"), "node"]
    sorted_sets = anchored_sets.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks = sorted_sets.mapInArrow(
        lambda batches: pack_blocks(batches, threshold), from_arrow_schema(BLOCKS)
    )
    return settled(blocks.withColumn("block", monotonically_increasing_id()), "blocks")


def _groups(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per group and distinct cluster label, dropping the suffixes."""
    return blocks.select("block", inline("groups")).select(
        "block", "size", "prefix", explode(array_distinct("labels")).alias("component")
    )


def _build_postings(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one posting per group and prefix shingle. ``reach`` is the largest set size that can match from that position."""
    numerator, denominator = threshold.as_integer_ratio()
    max_overlap = f"size(prefix) - place + (size * {numerator} - 1) div {denominator}"
    return groups.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).selectExpr(
        "shingle",
        "block",
        "component",
        "size",
        f"({max_overlap}) * {numerator + denominator} div {numerator} - size AS reach",
    )


def _find_candidate_block_pairs(posting_pairs: DataFrame) -> DataFrame:
    """Return the distinct block pairs where a posting and its ``partner`` pass the size and position filters."""
    candidates = posting_pairs.where(
        "block != partner.block AND size <= partner.reach AND partner.size <= reach"
    )
    block_cols = ["block", "partner.block"]
    return candidates.select(
        least(*block_cols).alias("left"), greatest(*block_cols).alias("right")
    ).distinct()


def _has_multiple_values(name: str) -> Column:
    return F.min(name) != F.max(name)


def _pairs_with_leaders(postings: DataFrame) -> DataFrame:
    """Pair postings with their shingle's leader: the group with the highest ``reach / size``, usually the original document."""
    leader = F.max(
        struct((col("reach") / col("size")).alias("room"), "block", "size", "reach")
    )
    aggregates = {"partner": leader, "is_shared": _has_multiple_values("block")}
    return _find_candidate_block_pairs(
        with_group_aggregates(
            postings, "shingle", "block", aggregates, col("is_shared")
        )
    )


def _find_cross_class_pairs(postings: DataFrame) -> DataFrame:
    """Find candidate block pairs that span clusters, excluding one chosen cluster per shingle from the probe side.

    No pair is missed, since at least one side is outside the chosen cluster. That cluster comes from a random
    posting, so its chance of being chosen is proportional to its share of the shingle's postings.
    """
    aggregates = {
        "chosen": F.min(struct(xxhash64("block", "component"), "component"))[
            "component"
        ],
        "salts": ceil(count("*") / POSTINGS_PER_SALT),
        "is_open": _has_multiple_values("block") & _has_multiple_values("component"),
    }
    shared_postings = settled(
        with_group_aggregates(postings, "shingle", "block", aggregates, col("is_open"))
        .groupBy("shingle", "block", "component", "chosen", "salts")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach")),
        "postings",
    )
    salted_postings = shared_postings.withColumn(
        "salt", pmod(xxhash64("block"), "salts")
    )
    probe_postings = shared_postings.where("component != chosen").select(
        "shingle",
        explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
        struct("block", "component", "size", "reach").alias("partner"),
    )
    return _find_candidate_block_pairs(
        salted_postings.join(probe_postings, ["shingle", "salt"]).where(
            "component != partner.component"
        )
    )


def _verified_links(
    pairs: DataFrame, blocks: DataFrame, threshold: Fraction
) -> DataFrame:
    return _join_block_groups(pairs, blocks).mapInArrow(
        lambda batches: link_blocks(batches, threshold), from_arrow_schema(LINKS)
    )


def _join_block_groups(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replace the ``left`` and ``right`` block ids with the groups in those blocks."""
    joined = pairs
    for side in ("left", "right"):
        block_groups = blocks.select(
            col("block").alias(side), col("groups").alias(f"{side}_groups")
        )
        joined = salted_join(joined, block_groups, side, "inner", BLOCK_PAIRS_PER_SALT)
    return joined.select(
        col("left_groups").alias("left"), col("right_groups").alias("right")
    )


def _relabel_components(
    table: DataFrame, label_mapping: DataFrame | None, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Replace each ``component`` with the one it was merged into."""
    if label_mapping is None:
        return table
    joined = join_fn(
        table, label_mapping.toDF("component", "merged_into"), "component", "left"
    )
    return joined.withColumn("component", coalesce("merged_into", "component")).drop(
        "merged_into"
    )
