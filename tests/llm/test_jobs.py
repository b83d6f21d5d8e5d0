"""Integration tests for the built-in jobs on the sample tables."""

import hashlib
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from flockwise.llm import jobs, jobs_sql
from tests.llm.support import collect_sorted_by_id
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
        (jobs.quality_verdicts, jobs_sql.QUALITY_BASE_COUNTS),
        (jobs.url_verdicts, jobs_sql.URL_PARTS_AND_RULES),
    ],
    ids=["near duplicates", "quality", "urls"],
)
def test_job_matches_reference_sql(spark, folder, job, statement):
    expected = run_sql(folder, statement)
    assert_same_rows(job(spark, folder).select(expected.column_names), expected)


def test_pseudonymisation_removes_pii_and_secrets(spark, folder, documents):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|AKIA\w+|password=\w+|token = \S+"
    )
    n_matches = 0
    for document, row in zip(
        documents,
        collect_sorted_by_id(jobs.pseudonymised_documents(spark, folder)),
        strict=True,
    ):
        pii_values = pii_pattern.findall(document["text"])
        assert not any(value in row.text for value in pii_values)
        assert (row.text == document["text"]) == (row.n_entities == 0)
        n_matches += len(pii_values)
    assert n_matches > 20


def test_language_accuracy_on_held_out_documents(spark, folder, documents):
    rows = collect_sorted_by_id(jobs.language_predictions(spark, folder))
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0 for doc in documents
    ]
    is_correct = [
        row.lang_pred == document["lang"]
        for row, document in zip(rows, documents)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_predictions_on_held_out_documents(spark, data_root, tmp_path):
    labels_df = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    labels_df.filter("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    held_out_df = labels_df.filter("doc_id % 4 = 0").select(
        "doc_id", col("toxic").alias("label")
    )
    scored_df = jobs.toxicity_severity(spark, str(tmp_path)).join(held_out_df, "doc_id")
    flag_rates = dict(
        scored_df.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_mixture_meets_language_targets(spark, folder, documents):
    mixture_df = jobs.source_mixture(spark, folder)
    token_budget = jobs.MIX_KEEP_FRACTION * sum(
        len(document["text"].split()) for document in documents
    )
    token_shares_df = mixture_df.groupBy("lang").agg(
        F.sum(col("n_tokens") * col("probability")) / token_budget
    )
    assert dict(token_shares_df.collect()) == pytest.approx(jobs.MIX_TARGETS["lang"])


def test_token_digests_match_sentencepiece(spark, folder, documents):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)
    )
    encoded = {
        document["doc_id"]: tokenizer.encode(document["text"]) for document in documents
    }
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(jobs.piece_round_trip(spark, folder), expected)
