from collections import Counter

import numpy as np
import pytest

from flockwise.llm import Tempered, fit_mixture, raking, sample_mixture
from flockwise.runtime import create_local_df
from tests.llm.support import assert_no_python_udfs
from tests.support import assert_same_rows

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


def mixed(df, targets, keep):
    mixture = fit_mixture(df, targets, keep=keep)
    return mixture, sample_mixture(df, mixture)


def marginal_token_shares(rows, dimension, weight="probability"):
    token_counts = Counter()
    for row in rows:
        token_counts[row[dimension]] += row.n_tokens * (row[weight] if weight else 1)
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


@pytest.fixture(scope="module")
def documents(spark):
    """Create a corpus skewed towards one source, with language correlated with source."""
    rng, n_docs = np.random.default_rng(1), 20_000
    sources = rng.choice(["web", "books", "news"], n_docs, p=[0.7, 0.2, 0.1])
    languages = np.where(
        rng.random(n_docs) < np.where(sources == "web", 0.8, 0.4), "en", "de"
    )
    topics = rng.choice(["law", "sport"], n_docs)
    token_counts = rng.integers(1, 200, n_docs)
    columns = [column.tolist() for column in (sources, languages, topics, token_counts)]
    return create_local_df(spark, zip(range(n_docs), *columns), SCHEMA)


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(documents):
    targets = {
        "source": {"web": 0.5, "books": 0.3, "news": 0.2},
        "lang": {"en": 0.7, "de": 0.3},
    }
    targets["topic"] = {"law": 0.6, "sport": 0.4}
    mixture, result_df = mixed(documents, targets, keep=0.35)
    rows = result_df.collect()
    assert mixture.converged and max(mixture.probabilities.values()) == 1
    assert sum(
        row.n_tokens * (row.probability - 0.35) for row in rows
    ) == pytest.approx(0, abs=0.1)
    for dimension, target_shares in targets.items():
        assert marginal_token_shares(rows, dimension) == pytest.approx(target_shares)
        assert marginal_token_shares(rows, dimension, "sampled") == pytest.approx(
            target_shares, abs=0.02
        )
    assert_same_rows(sample_mixture(documents.repartition(5), mixture), rows)
    assert_no_python_udfs(result_df)


def test_raking_preserves_odds_ratio_between_dimensions(documents):
    mixture, _ = mixed(
        documents,
        {"source": {"web": 1, "books": 1}, "lang": {"en": 1, "de": 1}},
        keep=0.1,
    )
    probabilities = mixture.probabilities
    assert probabilities[1, 1] * probabilities[2, 2] == pytest.approx(
        probabilities[1, 2] * probabilities[2, 1]
    )


def test_tempering_equalises_large_sources_and_preserves_shares_below_min_share(
    documents,
):
    rows = mixed(documents, {"source": Tempered(0, min_share=0.15)}, keep=0.3)[
        1
    ].collect()
    news_share = marginal_token_shares(rows, "source", weight=None)["news"]
    assert marginal_token_shares(rows, "source") == pytest.approx(
        {"news": news_share, "web": (1 - news_share) / 2, "books": (1 - news_share) / 2}
    )


def test_tempering_upweights_long_tail_sources(spark):
    rows = [(0, "hot", "en", "law", 50_000)] + [
        (n, f"small{n}", "en", "law", 100) for n in range(1, 1001)
    ]
    mixture, result_df = mixed(
        create_local_df(spark, rows, SCHEMA), {"source": Tempered(0.5)}, keep=0.5
    )
    total_weight = sum(row[-1] ** 0.5 for row in rows)
    shares = marginal_token_shares(result_df.collect(), "source")
    assert shares["hot"] == pytest.approx(0.0219, abs=1e-4) and mixture.converged
    assert shares == pytest.approx(
        {row[1]: row[-1] ** 0.5 / total_weight for row in rows}
    )


def test_undersized_sources_are_fully_sampled_and_other_targets_are_met(spark):
    sizes = {"web": 90_000, "books": 40_000} | {f"tiny{n}": 10 for n in range(200)}
    rows = [
        (0, source, lang, "law", size)
        for source, size in sizes.items()
        for lang in ("en", "de")
    ]
    targets = {"source": Tempered(0.5), "lang": {"en": 0.6, "de": 0.4}}
    mixture, result_df = mixed(create_local_df(spark, rows, SCHEMA), targets, keep=0.5)
    result_rows = result_df.collect()
    assert {row.probability for row in result_rows if row.n_tokens == 10} == {
        1
    } and not mixture.converged
    assert sum(row.n_tokens * row.probability for row in result_rows) == pytest.approx(
        sum(sizes.values())
    )
    assert marginal_token_shares(result_rows, "lang") == pytest.approx(targets["lang"])
    assert marginal_token_shares(result_rows, "source")["web"] == pytest.approx(
        1.5 * marginal_token_shares(result_rows, "source")["books"]
    )


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    sizes = {"web": 9000, "books": 4000, "tiny": 1, "empty": 0, None: 500}
    rows = [
        (0, source, lang, "law", size)
        for source, size in sizes.items()
        for lang in ("en", "de", "xx")
    ]
    df = create_local_df(spark, [*rows, (1, "web", "en", "law", 900)], SCHEMA)
    targets = {"source": Tempered(0.5), "lang": {"en": 3, "de": 2, "absent": 1}}
    in_memory_mixture, expected_df = mixed(df, targets, keep=0.3)
    monkeypatch.setattr(raking, "MAX_LOCAL_CELLS", 2)
    monkeypatch.delattr(raking, "_rake_in_memory")
    mixture, result_df = mixed(df, targets, keep=0.3)
    assert mixture.converged == in_memory_mixture.converged
    assert_same_rows(result_df, expected_df.collect())
    assert_no_python_udfs(result_df)


def test_infeasible_target_caps_probability_and_reports_non_convergence(documents):
    mixture = fit_mixture(
        documents, {"source": {"news": 0.9, "web": 0.1, "books": 0, "absent": 5}}
    )
    assert not mixture.converged
    assert (mixture.probabilities[1,], mixture.probabilities[3,]) == (1, 0)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (1, "a", 30),
        (1, "a", 30),
        (None, "b", 20),
        (3, None, 20),
        (4, "b", None),
        (5, "b", -7),
    ]
    df = create_local_df(
        spark, rows, "doc_id long, cell string, n_tokens int"
    ).selectExpr("*", "'old' AS sampled")
    _, result_df = mixed(df, {"cell": {"a": 3, "b": 2}}, keep=0.5)
    assert result_df.columns == ["doc_id", "cell", "n_tokens", "probability", "sampled"]
    assert_same_rows(
        result_df.drop("sampled"),
        [(*row, {"a": 0.4, "b": 0.8, None: 0.5}[row[1]]) for row in rows],
    )
    assert result_df.filter("doc_id = 1").distinct().count() == 1


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert (
        mixed(empty_df, {"source": Tempered(0.5), "lang": {"en": 1}}, keep=0.5)[
            1
        ].collect()
        == []
    )
    for targets, keep in (
        ({}, 0.5),
        ({"lang": {"en": 1}}, 0),
        ({"lang": {"en": -1}}, 0.5),
    ):
        with pytest.raises(ValueError):
            fit_mixture(empty_df, targets, keep=keep)
