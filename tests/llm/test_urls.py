"""Tests for URL rules, canonicalization and blocklist matching. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, format_string

from pulsemill.llm.bloom import BlockedBloomFilter
from pulsemill.llm.urls import ALLOW, BLOCK, UrlRule, canonicalize_url, classify_urls
from tests.builders import table
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.builders import with_clashing_columns

RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "a.org", "/x"),
    UrlRule(BLOCK, "org", "/xyz"),
]


def create_urls_df(spark, urls):
    return table(spark, "url string", zip(urls))


def test_url_variants_share_canonical_url(spark):
    expected = {
        "HTTPS://user:pw@WWW.Example.com.:443/a/./b/../C//index.html#top": "example.com/a/C",
        "http://m.example.com/%61/C/?utm_source=x&ref=y": "example.com/a/C",
        "http://example.com?b=2&&a=1&refill=3": "example.com/?a=1&b=2&refill=3",
        "http://m.com:8080/../a+b/%zz": "m.com:8080/a+b/%zz",
        "example.com/a": None,
        "file:///a": None,
        None: None,
    }
    result_df = create_urls_df(spark, expected).select(
        "url", canonicalize_url(col("url"))
    )
    assert_rows_equal(result_df, expected.items())


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark, any_limits):
    long_path = "/p" * 5000
    expected = [
        (
            "http://X.Example.ORG/en/12?q#f",
            "x.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://badexample.org/en/1", "badexample.org", "/en/1", "org/", ALLOW),
        ("http://a.org/xyz", "a.org", "/xyz", "org/xyz", BLOCK),
        ("http://listed.org/", "listed.org", "/", "org/", ALLOW),
        ("http://listed.org", "listed.org", "", None, BLOCK),
        ("https://www.spam.net/a/#b", "www.spam.net", "/a/", None, BLOCK),
        ("https://www.spam.net/a/#b", "www.spam.net", "/a/", None, BLOCK),
        ("http://spam.net/ab", "spam.net", "/ab", None, ALLOW),
        ("x?to=http://É.net#a://b/", "É.net", "", None, ALLOW),
        (f"http://long.net{long_path}", "long.net", long_path, None, ALLOW),
        ("spam.net/a", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    blocklist_df = create_urls_df(
        spark, ["http://spam.net/a", "http://spam.net/a/", "ftp://listed.org", None, ""]
    )
    pages_df = with_clashing_columns(
        create_urls_df(spark, [row[0] for row in expected]), "Host", "listed"
    )
    classified_df = classify_urls(pages_df, blocklist_df, RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert classified_df.columns[:-6] == pages_df.columns[:-2]


def test_bloom_filter_false_positives_are_not_blocked(spark):
    pages_df = spark.range(60_000).select(
        "id", format_string("http://a.net/%d", "id").alias("url")
    )
    blocklist_df = pages_df.filter("id < 2000")
    keys_df = pages_df.select("id", canonicalize_url(col("url")).alias("key"))
    bloom = BlockedBloomFilter.of(keys_df.filter("id < 2000"), "key", bits_per_key=16)
    assert 2000 < bloom.probe(keys_df, "key", "maybe").filter("maybe").count() < 2300
    blocked_df = classify_urls(pages_df, blocklist_df).filter(col("verdict") == BLOCK)
    assert_rows_equal(blocked_df.select("id"), zip(range(2000)))


def test_bloom_filter_at_size_limit_has_no_false_negatives(spark):
    keys_df = spark.range(5000)
    bloom = BlockedBloomFilter.of(keys_df, "id", max_bytes=128)
    assert bloom.table.count() == 2
    assert collect_rows(
        bloom.probe(keys_df, "id", "maybe").groupBy("maybe").count()
    ) == [(True, 5000)]


@pytest.mark.parametrize(
    ("pages", "listed"), [([], ["http://a.net"]), (["http://a.net"], [])]
)
def test_empty_tables_block_nothing(spark, pages, listed):
    classified_df = classify_urls(
        create_urls_df(spark, pages), create_urls_df(spark, listed)
    )
    assert_rows_equal(classified_df.select("verdict"), [(ALLOW,)] * len(pages))
