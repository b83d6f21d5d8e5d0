"""Prebuilt jobs for preparing training data. Each takes a SparkSession and a directory of Parquet tables.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
- ``labels``: ``doc_id`` and label columns including ``toxic`` (0 or 1), for a subset of the documents.
- ``pages``: ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

import logging
import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    regexp_count,
    sha2,
    size,
    when,
    xxhash64,
)

from flockwise.llm.expressions import let, split_on_whitespace
from flockwise.llm.jaccard_join import near_duplicate_classes
from flockwise.llm.language_id import fit_language_filters, identify_languages
from flockwise.llm.pieces import PieceModel, encode_texts
from flockwise.llm.quality_votes import judge_quality
from flockwise.llm.raking import Tempered, fit_mixture, sample_mixture
from flockwise.llm.severity import fit_severity, score_severity
from flockwise.llm.surrogates import replace_personal_data
from flockwise.llm.url_templates import ALLOW, BLOCK, UrlRule, filter_urls
from flockwise.plans.tables import read_table
from flockwise.sources.folders import size_in_bytes

logger = logging.getLogger(__name__)

# A Parquet file up to this size usually has a single row group, so only one task can read it.
SMALL_FILE_BYTES = 128 << 20
SURROGATE_KEY_SETTING = "spark.flockwise.surrogate.secret"
# This key is public, so it is only suitable for demos and testing.
TRIAL_SURROGATE_KEY = "flockwise-trial"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
MAX_TOXICITY_LABELS = 200_000
LANGUAGE_FOLDS = 5

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Keywords for gambling, pharmacy, adult and advertising spam.
SPAM_WORDS = (
    "casino poker jackpot bets betting pills viagra adult porn spam ads payday".split()
)
# Matches "!!" after an uppercase letter, and tripled symbols. A page with at least MIN_JUNK_MARKS matches is spam.
JUNK_MARK_PATTERN = r"!!(?<=\p{Lu}!!)|([#*$%])\1\1"
MIN_JUNK_MARKS = 10

# Common English insults, used to separate explicit from implicit abuse among texts labelled toxic.
INSULTS = "bastard dumb fool idiot imbecile jerk loser moron pathetic scum stupid worthless".split()

# Keywords for topic classification. The first matching topic takes precedence.
TOPIC_WORDS = {
    "legal": ["license", "licence", "copyright", "rights reserved"],
    "technical": ["password", "token", "software", "server"],
}
DEFAULT_TOPIC = "general"
MIX_TARGETS = {
    "source": Tempered(0.5),
    "lang": {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11},
    "topic": Tempered(0.9),
}
MIX_KEEP_FRACTION = 0.5


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is a single small file that Spark would not read in parallel."""
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) == 1
        and size_in_bytes(spark, f"{data_dir}/{table_name}.parquet") < SMALL_FILE_BYTES
    ):
        return df.repartition(parallelism)
    return df


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at Jaccard similarity >= 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII and secrets replaced by surrogates, along with the list of replacements."""
    pseudonymised_df = pseudonymise(read_corpus(spark, data_dir))
    return pseudonymised_df.select(
        "doc_id", "text", size("entities").cast("long").alias("n_entities"), "entities"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, using ``URL_RULES`` and falling back to the spam labels of its URL template."""
    pages = read_corpus(spark, data_dir, "pages")
    labelled_df = pages.select(
        "page_id", "url", looks_like_spam(col("html")).alias("is_spam")
    )
    return filter_urls(labelled_df, "is_spam", rules=URL_RULES).drop("url")


def toxicity_severity(
    spark: SparkSession, data_dir: str, max_labels: int = MAX_TOXICITY_LABELS
) -> DataFrame:
    """Score each document's expected severity (0 to 2) with a model fitted on at most ``max_labels`` labelled rows."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
    train_df = documents.join(broadcast(sampled_labels), "doc_id").withColumn(
        "grade", severity_grade(col("toxic"), col("text"))
    )
    scored_df = score_severity(documents, fit_severity(train_df, max_rows=max_labels))
    return scored_df.select("doc_id", "toxic", "toxic_probability", "severity", "grade")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability under ``MIX_TARGETS`` and whether it was sampled."""
    mixture_df = mix(read_corpus(spark, data_dir))
    return mixture_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, its posterior probability of being high quality, and whether it is kept."""
    quality_df = judge_quality(read_corpus(spark, data_dir).select("doc_id", "text"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One in five is ``held_out`` from training so that accuracy can be measured."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == 0
    documents = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    filters = fit_language_filters(documents.filter("NOT held_out"))
    return identify_languages(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    return encode_texts(documents, load_piece_model(tokenizer_dir), decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymise(documents: DataFrame) -> DataFrame:
    """Replace PII using the key in the ``SURROGATE_KEY_SETTING`` session config, falling back to the trial key."""
    key = documents.sparkSession.conf.get(SURROGATE_KEY_SETTING, None)
    if key is None:
        logger.warning(
            "%s is not set, so surrogates are drawn from a public key",
            SURROGATE_KEY_SETTING,
        )
    return replace_personal_data(documents, key or TRIAL_SURROGATE_KEY)


def mix(documents: DataFrame) -> DataFrame:
    """Add ``topic`` and ``n_tokens`` (word count), and mark a ``MIX_KEEP_FRACTION`` sample matching ``MIX_TARGETS``."""
    text = col("text")
    enriched_df = documents.withColumns(
        {
            "topic": classify_topic(text),
            "n_tokens": size(split_on_whitespace(text)).cast("long"),
        }
    )
    return sample_mixture(
        enriched_df, fit_mixture(enriched_df, MIX_TARGETS, keep=MIX_KEEP_FRACTION)
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load ``PIECE_MODEL_FILE`` from a local directory, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def classify_topic(text: Column) -> Column:
    """Return the first topic in ``TOPIC_WORDS`` with a keyword in the text, or ``DEFAULT_TOPIC`` if none matches."""

    def match_topic(lower_text: Column) -> Column:
        matches = [
            when(reduce(or_, map(lower_text.contains, keywords)), topic)
            for topic, keywords in TOPIC_WORDS.items()
        ]
        return coalesce(*matches, lit(DEFAULT_TOPIC))

    return let(lower(text), match_topic)


def looks_like_spam(html: Column) -> Column:
    """Return a heuristic spam label, or null for null HTML. The URL template tree smooths out the label noise."""
    has_spam_word = html.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
    return has_spam_word | (
        regexp_count(html, lit(JUNK_MARK_PATTERN)) >= MIN_JUNK_MARKS
    )


def severity_grade(toxic: Column, text: Column) -> Column:
    """Map a binary label to a grade: 0 is non-toxic, 1 implicit abuse, and 2 explicit abuse (matches ``INSULTS``)."""
    return (
        when(toxic == 0, 0)
        .when(text.rlike(rf"(?i)\b(?:{'|'.join(INSULTS)})"), 2)
        .otherwise(1)
    )
