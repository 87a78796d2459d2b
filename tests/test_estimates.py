"""Test that sketches and samples stay within their stated error bounds of the exact results."""

import math

import pytest

from tests.comparing import run_sql, sorted_rows
from tests.datasets import (
    make_edge_case_tables,
    conversion_row,
    search_row,
    write_sources,
)
from trendloom.plans.estimates.distributions import (
    approx_conversion_delays,
    approx_frequent_ngrams,
)
from trendloom.plans.estimates.reach import approx_rolling_reach, approx_trend_scores
from trendloom.plans.insights.composition import trend_review_sample


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write edge-case rows plus enough users and rare words to force every sketch into estimation mode."""

    def encode_word(number):
        return "".join(chr(ord("a") + int(digit)) for digit in f"{number:05}")

    tables = make_edge_case_tables()
    for n in range(30_000):
        text = f"wool hat {encode_word(30_000 // (n + 1))} {encode_word(n % 200)} {encode_word(n)}"
        tables["search_history"].append(
            search_row(n % 300, f"c{n % 20_000}", "i", text)
        )
        tables["click_out"].append(conversion_row(-n / 1000, f"c{n}", "i"))
    tables["search_history"].append(search_row(9, "", "only", "lone phrase"))
    tables["saved"].append(conversion_row(8, "", "only"))
    return write_sources(tmp_path_factory.mktemp("crowded"), **tables)


def assert_user_counts_close(estimates, exact_counts):
    pairs = list(zip(estimates, exact_counts, strict=True))
    assert all(
        estimate >= 1 and estimate == pytest.approx(exact, rel=0.05, abs=2)
        for estimate, exact in pairs
    )


def test_trend_scores(spark, crowded_dir):
    sql = """
        SELECT ngram, engagement_score / num_converting_users, num_converting_users
        FROM ${bigram_scores} WHERE num_converting_users > 0
    """
    exact = sorted_rows(run_sql(crowded_dir, sql))
    actual = sorted_rows(approx_trend_scores(spark, crowded_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert_user_counts_close([row[2] for row in actual], [row[2] for row in exact])
    assert all(score == weight * num_users for _, weight, num_users, score in actual)


def test_rolling_reach(spark, crowded_dir):
    sql = """
        SELECT end_date, ngram, count(DISTINCT created_at::DATE), count(DISTINCT user_id)
        FROM (SELECT *, created_at::DATE + unnest(range(7))::INT AS end_date FROM ${clean_searches})
        JOIN ${text_bigrams} USING (text)
        WHERE end_date BETWEEN '2024-01-23' AND '2024-01-30'
        GROUP BY ALL
    """
    exact = sorted_rows(run_sql(crowded_dir, sql))
    actual = sorted_rows(approx_rolling_reach(spark, crowded_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert_user_counts_close([row[3] for row in actual], [row[3] for row in exact])


def test_frequent_ngrams(spark, crowded_dir):
    sql = """
        SELECT ngram, n, count(*), sum(count(*)) OVER (PARTITION BY n)::BIGINT
        FROM ${clean_searches} JOIN ${text_phrases} USING (text) GROUP BY ngram, n
    """
    exact = {ngram: stats for ngram, *stats in sorted_rows(run_sql(crowded_dir, sql))}
    actual = sorted_rows(approx_frequent_ngrams(spark, crowded_dir))
    heavy_hitters = {
        ngram for ngram, (_, count, total) in exact.items() if count >= 0.001 * total
    }
    assert heavy_hitters and heavy_hitters <= {ngram for _, ngram, _, _ in actual}
    for n, ngram, estimate, total in actual:
        assert exact[ngram] == [n, pytest.approx(estimate, abs=0.00025 * total), total]
        assert exact[ngram][1] >= 0.0005 * total


def test_conversion_delays(spark, crowded_dir):
    sql = """
        SELECT source, is_image_area, list_sort(list(epoch(converted_at - created_at)))
        FROM ${attributed_searches}
        UNPIVOT (converted_at FOR source IN (clicked_at AS click_out, saved_at AS saved))
        GROUP BY ALL
    """
    exact = sorted_rows(run_sql(crowded_dir, sql))
    actual = sorted_rows(approx_conversion_delays(spark, crowded_dir))
    for (*key, delays), row in zip(exact, actual, strict=True):
        assert (*row[:3], row[-1]) == (*key, len(delays), pytest.approx(delays[-1]))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:6]):
            low = max(math.floor((quantile - 0.001) * len(delays)) - 1, 0)
            high = math.ceil((quantile + 0.001) * len(delays))
            assert pytest.approx(estimate, abs=1e-6) in delays[low : high + 1]


def test_review_sample_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    reversed_tables = {
        name: table[::-1] for name, table in make_edge_case_tables().items()
    }
    sample = sorted_rows(trend_review_sample(spark, awkward_dir))
    assert (
        sorted_rows(
            trend_review_sample(spark, write_sources(tmp_path, **reversed_tables))
        )
        == sample
    )
    assert sorted_rows(trend_review_sample(spark, awkward_dir, seed=1)) != sample


@pytest.mark.parametrize(
    "job",
    [
        approx_trend_scores,
        approx_rolling_reach,
        approx_frequent_ngrams,
        approx_conversion_delays,
        trend_review_sample,
    ],
)
def test_empty_logs_produce_no_rows(spark, empty_dir, job):
    assert sorted_rows(job(spark, empty_dir)) == []
