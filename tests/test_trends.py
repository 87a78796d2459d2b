"""Tests for the scoring rules, using a dataset small enough to verify by hand."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, sorted_rows
from tests.datasets import conversion_row, search_row, worked_example, write_sources
from trendloom import Logs, TrendSettings, read_logs, trending_ngrams
from trendloom.operators.attribution import collapse_searches, with_engagement_weight
from trendloom.operators.phrases import explode_distinct_bigrams, explode_ngrams
from trendloom.operators.scoring import normalize_scores
from trendloom.operators.trends import (
    build_attributed_searches,
    filter_logs_for_live_run,
)
from trendloom.period import PERIOD_END
from trendloom.sources.logs import scan_source

EXPECTED = [
    ("leather jacket", 3, 3, 3, 2, 32.0, 1.0),
    ("black leather", 1, 1, 1, 1, 8.0, 0.25),
    ("red leather", 1, 2, 1, 1, 5.0, 0.1563),
    ("blue jeans", 2, 2, 0, 1, 2.0, 0.0625),
    ("jeans blue", 1, 1, 0, 1, 1.0, 0.0313),
    ("collet top", 1, 0, 0, 0, 0.0, 0.0),
    ("silk dress", 2, 0, 0, 0, 0.0, 0.0),
]


@pytest.fixture
def tables():
    return worked_example()


@pytest.fixture
def trends(spark, tmp_path):
    def compute_trends(tables, **settings):
        logs = read_logs(spark, write_sources(tmp_path / uuid.uuid4().hex, **tables))
        trends_df = trending_ngrams(logs, PERIOD_END, TrendSettings(**settings))
        return [tuple(row) for row in trends_df.collect()]

    return compute_trends


def test_returns_trends_in_rank_order(trends, tables):
    assert trends(tables) == EXPECTED


def test_aggregates_and_weights_searches_by_search_id(spark, example_dir):
    attributed_df = build_attributed_searches(
        filter_logs_for_live_run(read_logs(spark, example_dir), PERIOD_END)
    )
    weighted_df = with_engagement_weight(collapse_searches(attributed_df)).drop(
        "search_id", "num_rows"
    )
    assert sorted_rows(weighted_df) == [
        ("u1", "red leather jacket", False, 2, 1, 5),
        ("u2", "black leather jacket", True, 1, 1, 8),
        ("u2", "leather jacket for men", False, 0, 1, 3),
        ("u3", "blue jeans blue jeans", False, 1, 0, 1),
        ("u4", "silk dress", False, 0, 0, 0),
        ("u5", "the new xl coat", False, 0, 0, 0),
        ("u5", "y2k décolleté top", False, 0, 0, 0),
        ("u6", "silk and dress", False, 0, 0, 0),
    ]


@pytest.mark.parametrize("k, expected", [(1, [0.0]), (3, [1.0, 0.1111, 0.0])])
def test_scores_are_normalized_over_top_k_rows(trends, tables, k, expected):
    assert trends(tables, top_k=k) == [
        (*row[:-1], score) for row, score in zip(EXPECTED, expected)
    ]


def test_top_k_breaks_ties_alphabetically(trends, tables):
    assert trends(tables, top_k=6) == EXPECTED[:6]


def test_trigrams(trends, tables):
    assert [(row[0], row[5]) for row in trends(tables, ngrams_n=3)] == [
        ("black leather jacket", 8),
        ("red leather jacket", 5),
        ("blue jeans blue", 1),
        ("jeans blue jeans", 1),
    ]


def test_null_excluded_user_id_filters_out_all_rows(trends, tables):
    tables["excluded_user_ids"].append((None,))
    assert trends(tables) == []


def test_empty_url_and_unicode_padding_do_not_change_search_id(trends, tables):
    text = "red leather jacket\t\N{NO-BREAK SPACE}"
    tables["search_history"][1] = search_row(9, "u1", "i1", text, url="")
    assert trends(tables) == EXPECTED


def test_search_id_in_both_logs_counts_as_image_area(trends, tables):
    tables["search_history"] += tables["search_area_history"]
    assert trends(tables)[0] == ("leather jacket", 3, 4, 4, 2, 48.0, 1.0)


def test_ignores_duplicate_conversions_and_excluded_users(trends, tables):
    tables["click_out"] *= 2
    tables["saved"] += [*tables["saved"], conversion_row(1, "ux", "i9")]
    tables["search_area_history"].append(search_row(2, "ux", "i9", "silk dress"))
    assert trends(tables) == EXPECTED


def test_fractional_weights_give_identical_scores_under_any_partitioning(
    spark, awkward_dir
):
    settings = TrendSettings(click_out_multiplier=0.1, image_area_multiplier=1.7)
    logs = read_logs(spark, awkward_dir)
    repartitioned_logs = Logs(*(df.repartition(7) for df in logs))
    assert sorted_rows(
        trending_ngrams(repartitioned_logs, PERIOD_END, settings)
    ) == sorted_rows(trending_ngrams(logs, PERIOD_END, settings))


def test_normalized_scores_round_half_up(spark):
    scores_df = spark.range(20_001).withColumn("engagement_score", F.col("id") * 1.0)
    expected_df = scores_df.withColumn(
        "normalized_score", F.ceil(F.col("id") / 2) / 10_000
    )
    assert_results_equal(normalize_scores(scores_df), expected_df)


def test_plan_scans_logs_once_with_hash_aggregation_and_no_python_udfs(
    spark, sample_dir, set_conf, capsys
):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    trends_df = trending_ngrams(read_logs(spark, sample_dir), PERIOD_END)
    trends_df.collect()
    trends_df.explain()
    plan = capsys.readouterr().out.split("\n+- == Initial Plan")[0]
    assert plan.count("GreaterThanOrEqual(created_at") == 4
    assert re.search(r"HashAggregate\(keys=\[search_id.*partial_count", plan)
    assert not re.search(r"SortAggregate.*partial_count", plan)
    for unwanted in ("arrived_at", "Python", "Cartesian", "NestedLoop"):
        assert unwanted not in plan


@pytest.mark.parametrize("explode", [explode_ngrams, explode_distinct_bigrams])
def test_each_text_is_tokenized_once(spark, example_dir, capsys, explode):
    explode(scan_source(spark, example_dir, "search_history")).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_plan_has_no_broadcast_when_auto_broadcast_is_disabled(
    spark, sample_dir, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    trending_ngrams(read_logs(spark, sample_dir), PERIOD_END).explain()
    assert "Broadcast" not in capsys.readouterr().out
