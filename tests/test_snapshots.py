import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_results_equal, sorted_rows
from tests.datasets import hours_ago, conversion_row, search_row, write_sources
from trendloom.plans.snapshots.backtest import trend_backtest
from trendloom.plans.snapshots.changes import restate_late_snapshots
from trendloom.plans.snapshots.daily import daily_snapshots, intraday_trends
from trendloom.plans.snapshots.spells import trend_rank_history
from trendloom.settings import DEFAULT_SETTINGS
from trendloom.sources.trend_tables import history_table


def january(day):
    return date(2024, 1, day)


@pytest.fixture
def long_urls_dir(tmp_path):
    """Write searches whose size is dominated by long URLs in their identity keys. One arrives late."""
    urls = [random.Random(n).randbytes(200).hex() for n in range(2000)]
    searches = [search_row(29, "u", "i", "wool hat", url) for url in urls]
    late_search = search_row(29, "u", "i", "red coat", arrived=1)
    return write_sources(tmp_path, search_history=[*searches, late_search])


def test_rerun_overwrites_only_requested_partitions(
    spark, awkward_dir, empty_dir, warehouse
):
    history = history_table(spark, warehouse, DEFAULT_SETTINGS)
    all_snapshots = daily_snapshots(spark, awkward_dir, warehouse)
    is_rerun = F.col("as_of_date").between(january(29), january(30))

    daily_snapshots(spark, empty_dir, warehouse, january(29), january(30))
    assert_results_equal(history.read(), all_snapshots.where(~is_rerun))
    daily_snapshots(spark, awkward_dir, warehouse, january(29), january(30))
    assert_results_equal(history.read(), all_snapshots)


def test_restatement_rewrites_only_partitions_with_late_rows(
    spark, tmp_path, warehouse
):
    source_dir = write_sources(
        tmp_path,
        search_history=[
            search_row(100, "u1", "i1", "red coat"),
            search_row(5, "u1", "i2", "wool hat"),
        ],
        saved=[conversion_row(99, "u1", "i1", arrived=96)],
    )
    changes = restate_late_snapshots(spark, source_dir, warehouse)
    assert sorted_rows(changes) == [
        (january(27), "red coat", "changed", 1, 1, 0.0, 3.0)
    ]

    history = history_table(spark, warehouse, DEFAULT_SETTINGS)
    assert_matches_sql(history.read(), source_dir, "daily_snapshots")
    (superseded,) = history.superseded_folders()
    assert superseded.endswith("as_of_date=2024-01-27")
    assert sorted_rows(restate_late_snapshots(spark, source_dir, warehouse)) == []

    version = history.last_version()
    assert (
        sorted_rows(
            restate_late_snapshots(
                spark, source_dir, warehouse, restated_at=hours_ago(50)
            )
        )
        == []
    )
    assert history.last_version() == version


def test_restating_wider_range_publishes_missing_snapshots_first(
    spark, tmp_path, warehouse
):
    source_dir = write_sources(
        tmp_path,
        search_history=[
            search_row(age, "u", f"i{age}", "wool hat") for age in (50, 30, 5)
        ],
        saved=[conversion_row(4, "u", "i5", arrived=-1)],
    )
    assert (
        sorted_rows(
            restate_late_snapshots(spark, source_dir, warehouse, last_date=january(29))
        )
        == []
    )
    changes = restate_late_snapshots(
        spark, source_dir, warehouse, restated_at=hours_ago(-2)
    )
    assert sorted_rows(changes) == [
        (january(31), "wool hat", "changed", 1, 1, 0.0, 3.0)
    ]
    history = history_table(spark, warehouse, DEFAULT_SETTINGS)
    assert_matches_sql(history.read(), source_dir, "daily_snapshots")


def test_backtest_evaluates_rankings_against_next_day_users(spark, tmp_path):
    current_day = [
        search_row(30, "a", "i", "red coat"),
        *(search_row(30, u, None, "wool hat") for u in "ab"),
    ]
    next_day = [
        search_row(5, "c", "i", "wool hat"),
        *(search_row(5, u, "i", "tan bag") for u in "de"),
    ]
    clicks = [
        conversion_row(29, "a", "i"),
        *(conversion_row(4, user, "i") for user in "cde"),
    ]
    source_dir = write_sources(
        tmp_path, search_history=current_day + next_day, click_out=clicks
    )
    rank2_discount = 1 / math.log2(3)
    rank1_ndcg, rank2_ndcg = (
        pytest.approx(dcg / (2 + rank2_discount)) for dcg in (1, rank2_discount)
    )
    assert sorted_rows(trend_backtest(spark, source_dir)) == [
        (january(30), "engagement_score", 2, 1, 1 / 3, rank2_ndcg),
        (january(30), "num_converting_users", 2, 1, 1 / 3, rank2_ndcg),
        (january(30), "num_search_query_events", 2, 1, 1 / 3, rank1_ndcg),
    ]


def test_rank_history_merge_is_incremental_and_idempotent(
    spark, awkward_dir, warehouse
):
    for last_date in (january(24), january(31), january(31), january(28)):
        rank_history = trend_rank_history(
            spark, awkward_dir, warehouse, last_date=last_date
        )
    assert_matches_sql(rank_history, awkward_dir, "trend_rank_history")
