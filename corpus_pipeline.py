"""From raw documents to token ids: filter, remove near duplicates, hide personal data, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept. All but the last
return the columns of ``documents``. Other columns are ignored, whatever their names, and an empty table
passes through as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from flockwise.llm import drop_low_quality, drop_near_duplicates, encode_texts, jobs
from flockwise.llm.steps import settled

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weighted vote of the quality rules, and those with null or empty text."""
    return drop_low_quality(docs.select(DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of near duplicates, once. Rows without an id or without words stay."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values and recompute ``n_chars``. No rows are dropped."""
    pseudonymised_df = jobs.pseudonymise(docs.select(DOCUMENT_COLUMNS))
    return pseudonymised_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target mix of sources, languages and topics. Null sources and languages keep their share."""
    return (
        jobs.mix(docs.select(DOCUMENT_COLUMNS))
        .filter("sampled")
        .select(DOCUMENT_COLUMNS)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and flag whether its ``token_ids`` round-trip. Null text is treated as empty."""
    return encode_texts(
        docs.select(DOCUMENT_COLUMNS), jobs.load_piece_model(), decode=True
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("decodes_exactly"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result to shared storage."""
    docs = jobs.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name)
    return docs
