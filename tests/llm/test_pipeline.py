"""Tests for the corpus pipeline. All documents and the email address in them are synthetic."""

import pytest

import corpus_pipeline
from flockwise.llm import jobs
from flockwise.llm.pieces import PieceDecoder
from flockwise.runtime import create_local_df
from tests.llm.support import prose
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMAIL_ADDRESS = "pat@example.org"
CLEAN_ROWS = [
    (
        i,
        f"{prose(i)} Write to {EMAIL_ADDRESS} now.",
        ["en", "de"][i % 2],
        f"s{i % 3}",
        None,
    )
    for i in range(60)
]
EDGE_CASE_ROWS = [
    (None, prose(100), None, None, None),
    (101, prose(101, 1500), "xx", "s0", 5),
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (102, CLEAN_ROWS[1][1], "en", "s0", 0),
    (103, CLEAN_ROWS[2][1] + " And more.", "en", "s0", 0),
]
UPPERCASE_SPAM_TEXT = "!! ".join(prose(106).upper().split())
LOW_QUALITY_ROWS = [
    (104, None, "en", "s0", 0),
    (105, "", "en", "s0", 0),
    (106, UPPERCASE_SPAM_TEXT, "en", "s0", 0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_local_df(
        spark, CLEAN_ROWS + EDGE_CASE_ROWS + DUPLICATE_ROWS + LOW_QUALITY_ROWS, SCHEMA
    ).write.parquet(str(path / "documents.parquet"))
    return path


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run the stages in order and return their outputs. Each input gets extra columns that collide with internal ones."""
    docs_df = spark.read.parquet(str(folder / "documents.parquet"))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df.selectExpr(
            "*", "0 AS kept", "0 AS node", "0 AS entities", "0 AS topic", "0 AS decoded"
        )
        stage(spark, input_df, str(folder)).write.parquet(str(folder / name))
        docs_df = spark.read.parquet(str(folder / name))
        stage_outputs.append(docs_df)
    return stage_outputs


def test_intermediate_stages_preserve_document_schema(spark, results):
    assert all(
        df.dtypes == create_local_df(spark, [], SCHEMA).dtypes for df in results[:-1]
    )


def test_removes_low_quality_rows_then_duplicates(results):
    assert_same_rows(results[0], CLEAN_ROWS + EDGE_CASE_ROWS + DUPLICATE_ROWS)
    assert_same_rows(results[1], CLEAN_ROWS + EDGE_CASE_ROWS)


def test_redacts_pii_and_recomputes_n_chars(results):
    rows = results[2].collect()
    assert len(rows) == len(CLEAN_ROWS + EDGE_CASE_ROWS)
    assert all(
        EMAIL_ADDRESS not in row.text and row.n_chars == len(row.text) for row in rows
    )


def test_mixing_samples_subset_and_token_ids_round_trip(results):
    sampled_rows = results[3].collect()
    decoder = PieceDecoder(jobs.load_piece_model())
    assert sampled_rows and set(sampled_rows) < set(results[2].collect())
    decoded = {
        row.doc_id: decoder.decode(row.token_ids)
        for row in results[4].filter("decodes_exactly").collect()
    }
    assert decoded == {row.doc_id: row.text for row in sampled_rows}


def test_full_run_matches_stage_by_stage_run(spark, folder, results):
    assert_same_rows(corpus_pipeline.run(spark, str(folder)), results[-1])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name", ["near_duplicates", "personal_data", "source_mixing", "piece_encoding"]
)
def test_downstream_stages_handle_null_and_empty_text(spark, folder, name):
    rows = [(doc_id, [None, ""][doc_id % 2], None, None, None) for doc_id in range(40)]
    output_rows = dict(corpus_pipeline.STAGES)[name](
        spark, create_local_df(spark, rows, SCHEMA), str(folder)
    ).collect()
    assert (
        10 < len(output_rows) < 30
        if name == "source_mixing"
        else len(output_rows) == 40
    )
