"""Test that count-based ranks and percentiles match those from a full sort."""

import random
from datetime import UTC, datetime, timedelta

from tests.datasets import write_sources
from trendloom.operators.ranking import get_ngram_ranks
from trendloom.plans.audits.freshness import arrival_delays


def test_count_based_ranks_match_full_sort_with_many_ties(spark):
    rng = random.Random(0)
    scored = [
        (origin, f"phrase {i}", rng.choice([0.0, 0.0, 0.0, 1.5, float(i)]))
        for origin, size in (("plain", 300), ("area", 40))
        for i in range(size)
    ]
    target_ngrams = [f"phrase {i}" for i in (0, 7, 7, 39, 120, 299, 1000)]
    sorted_by_score = sorted(scored, key=lambda row: (-row[2], row[1]))
    expected = [
        (origin, score, ngram, rank)
        for origin in ("plain", "area")
        for rank, (_, ngram, score) in enumerate(
            (row for row in sorted_by_score if row[0] == origin), 1
        )
        if ngram in target_ngrams
    ]
    ranked = get_ngram_ranks(
        spark.createDataFrame(
            scored, "origin string, ngram string, engagement_score double"
        ),
        spark.createDataFrame([(ngram,) for ngram in target_ngrams], "ngram string"),
        ["origin"],
    )
    assert sorted(map(tuple, ranked.collect())) == sorted(expected)


def test_delay_percentiles_are_exact_within_and_across_buckets(spark, tmp_path):
    delays_by_day = {
        20: [1000 + step / 8 for step in range(40)],
        21: [-500.0, -2.5, -2.25, 0.0, 90_000.0],
        22: [5.0] * 99 + [7200.0],
        23: [5.0] * 98 + [3600.0, 7200.0],
        24: [0.0],
    }
    saves = [
        (noon, "user", "item", noon + timedelta(seconds=delay))
        for day, delays in delays_by_day.items()
        for noon in [datetime(2024, 1, day, 12, tzinfo=UTC)]
        for delay in delays
    ]
    report = arrival_delays(spark, write_sources(tmp_path, saved=saves)).collect()
    assert {
        row.event_date.day: (row.median_delay, row.p99_delay) for row in report
    } == {
        20: (1002.375, 1004.875),
        21: (-2.25, 90_000.0),
        22: (5.0, 5.0),
        23: (5.0, 3600.0),
        24: (0.0, 0.0),
    }
    assert all(
        row.max_delay == max(delays_by_day[row.event_date.day]) for row in report
    )
