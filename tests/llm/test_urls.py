"""All URLs in this module are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    table,
    with_conflicting_columns,
)
from trendloom.llm.bloom import MAX_BLOCKS, BloomFilter
from trendloom.llm.urls import Rule, canonical_url, classify_urls

RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "com", "/de/"),
]


def make_pages(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


def test_url_variants_share_one_canonical_url(spark):
    variants = [
        "http://example.com/a?x=1&y=2",
        "HTTPS://WWW.Example.COM:443/a/?y=2&x=1#top",
        "https://me@example.com.//a/index.html?utm_source=feed&x=1&&y=2",
    ]
    urls = make_pages(
        spark, [*variants, "http://example.com/A", "example.com", "://", None]
    )
    canonical = collect_sorted_by_id(
        urls.select("page_id", canonical_url(F.col("url")))
    )
    expected = [*["example.com/a?x=1&y=2"] * 3, "example.com/A", None, None, None]
    assert [row[1] for row in canonical] == expected


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    long_path = "/" + "x" * 200_000
    expected = [
        (
            "http://A.Example.ORG/es/1?q",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://listed.org/x", "listed.org", "/x", "org/", "allow"),
        ("http://org?/", "org", "", None, "allow"),
        ("x://É.com/de/#y://z", "É.com", "/de/", "com/de/", "block"),
        *[("https://www.listed.net/x/#a", "www.listed.net", "/x/", None, "block")] * 2,
        (f"http://listed.net{long_path}", "listed.net", long_path, None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "listed.net/x")),
    ]
    blocklist_df = make_pages(
        spark, ["http://listed.org/x", *["http://listed.net/x"] * 2, None, ""]
    )
    input_df = with_conflicting_columns(make_pages(spark, [row[0] for row in expected]))
    classified = collect_sorted_by_id(
        classify_urls(
            input_df.withColumn("is_listed", F.lit("old")), blocklist_df, RULES
        )
    )
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in classified] == expected
    for row in classified:
        assert_extra_columns_preserved(row)


@pytest.mark.parametrize("max_blocks", [1, MAX_BLOCKS])
def test_exact_join_removes_bloom_filter_false_positives(spark, max_blocks):
    urls = spark.range(3000).withColumn(
        "url", F.format_string("http://example.net/%d", "id")
    )
    classified_df = classify_urls(urls, urls.where("id % 3 = 0"), max_blocks=max_blocks)
    assert [row.is_listed for row in collect_sorted_by_id(classified_df)] == [
        n % 3 == 0 for n in range(3000)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(5_000), F.col("id"))
    candidates_df, absent_df = bloom.split(spark.range(25_000), F.col("id"))
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(5_000)) and len(candidate_ids) < 5_200
    assert absent_df.count() == 25_000 - len(candidate_ids)


def test_empty_tables(spark):
    single_page_df = make_pages(spark, ["http://example.net/"])
    empty_df = make_pages(spark, [])
    assert classify_urls(empty_df, single_page_df, RULES).collect() == []
    assert classify_urls(single_page_df, empty_df).first().verdict == "allow"
