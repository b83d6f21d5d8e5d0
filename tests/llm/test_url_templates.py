"""Tests for URL filtering. All hosts and URLs are synthetic."""

import pytest

from flockwise.llm import TreeSettings, UrlRule, filter_urls
from flockwise.llm.jobs import URL_RULES
from flockwise.runtime import create_local_df
from tests.llm.support import assert_no_python_udfs, generate_random_words
from tests.support import assert_same_rows


def run_url_filter(spark, rows, **options):
    return filter_urls(
        create_local_df(spark, rows, "url string, is_bad boolean"), "is_bad", **options
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        (
            "HTTP://A.Example.NET/en/Page?x=/1#top",
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://a.net/", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "://Ä.example.com/de/\nx",
            "Ä.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        ("file:///de/#x", "", "/de/", None, "allow"),
    ]
    result_df = run_url_filter(
        spark, [(url, None) for url, *_ in cases], rules=URL_RULES
    )
    assert_same_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert_no_python_udfs(result_df)


def test_generalises_merges_and_blocks_templates(spark):
    rows = []
    for i, slug in enumerate(generate_random_words(1, 40)):
        rows += [
            (f"http://site.test/{lang}/news/{slug}", i == 0)
            for lang in ("en", "de", "fr")
        ]
        rows += [
            (f"http://site.test/{lang}/help/{slug}", False)
            for lang in ("en", "de", "fr")
        ]
        rows += [(f"http://site.test/shop/{i:032x}", None if i % 2 else i != 2)]
        rows += [(f"http://farm.test/page{i}.html", True if i < 12 else None)]
    # Too few tag pages per language to form their own template, but enough once languages are merged.
    rows += [
        (f"http://site.test/{lang}/tag/{i}", True)
        for lang in ("en", "de", "fr")
        for i in range(4)
    ]
    rows += [("http://lone.test/only", True), ("http://unseen.test/tag/1", None)]
    counts_df = run_url_filter(spark, rows).groupBy("template", "verdict").count()
    expected = [
        ("site.test/*/*/*", "allow", 240),
        ("site.test/*/tag/*", "block", 12),
        ("site.test/shop/*", "block", 40),
        ("farm.test/*", "block", 40),
        ("lone.test/*", "allow", 1),
        ("unseen.test/*/*", "allow", 1),
    ]
    assert_same_rows(counts_df, expected)


@pytest.mark.parametrize("shared", [6, 3000])
def test_urls_with_long_common_prefix_get_separate_verdicts(spark, shared):
    url_prefix = "http://site.test" + "/a" * shared
    rows = [
        (f"{url_prefix}/{section}/{page}", section == "casino")
        for section in ("news", "help", "casino")
        for page in range(20)
    ]
    template_prefix = "site.test" + "/*" * shared
    expected = [
        (f"{template_prefix}/*/*", "allow", 40),
        (f"{template_prefix}/casino/*", "block", 20),
    ]
    assert_same_rows(
        run_url_filter(spark, rows).groupBy("template", "verdict").count(), expected
    )


def test_bad_share_is_smoothed_towards_host_and_corpus_priors(spark):
    rows = [("x://a/1", True)] * 3 + [
        ("x://a", False),
        ("x://b/" + "deep/" * 5000, False),
        ("x://b/deep", False),
    ]
    result_df = run_url_filter(
        spark, rows, settings=TreeSettings(depth=1, prior_pages=2)
    )
    host_prior = (3 + 2 * 0.5) / 6
    expected = (
        [("a/*", (3 + 2 * host_prior) / 5)] * 3
        + [("a", 2 * host_prior / 3)]
        + [("b/*", 2 * 0.25 / 4)] * 2
    )
    assert_same_rows(result_df.select("template", "bad_share"), expected)


def test_handles_column_collisions_and_empty_input_and_rejects_invalid_rule(spark):
    df = create_local_df(
        spark, [("x://a", 1, 2, 3)], "shape string, label int, host int, row int"
    )
    result_df = filter_urls(df, "label", "shape")
    assert result_df.columns == [
        "shape",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
        "template",
        "bad_share",
    ]
    assert_same_rows(result_df, [("x://a", 3, "a", "", None, "block", "a", 1.0)])
    assert run_url_filter(spark, []).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "net")
