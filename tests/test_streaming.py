"""Streaming results match the batch results regardless of input order, batching or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, sorted_rows
from tests.datasets import (
    hours_ago,
    make_edge_case_tables,
    conversion_row,
    search_row,
    write_sources,
)
from trendloom.operators.pairing import PairStateStore
from trendloom.sources.schemas import EVENT_LOGS
from trendloom.streaming import events, trends
from trendloom.streaming.feeds import ROCKSDB_STORE, STATE_STORE_SETTING, IngestConfig
from trendloom.streaming.sessions import stream_search_sessions

STREAMS = {
    "stream_clean_searches": events.stream_clean_searches,
    "stream_distinct_conversions": events.stream_distinct_conversions,
    "stream_search_conversions": events.stream_search_conversions,
    "stream_window_ngram_counts": trends.stream_window_ngram_counts,
    "stream_trend_alerts": trends.stream_trend_alerts,
    "stream_search_sessions": stream_search_sessions,
    "nightly_trends": trends.stream_live_trends,
}


def shuffled_deliveries(count):
    tables = make_edge_case_tables(seed=1)
    for log in EVENT_LOGS:
        random.Random(log).shuffle(tables[log])
    deliveries = [
        {log: tables[log][offset::count] for log in EVENT_LOGS}
        for offset in range(count)
    ]
    deliveries[0]["excluded_user_ids"] = tables["excluded_user_ids"]
    return deliveries


def delete_checkpoint_commit(warehouse, batch):
    """Delete a batch's commit file to simulate a crash between the write and the commit."""
    (commits_dir,) = Path(warehouse, "checkpoints").rglob("commits")
    (commits_dir / str(batch)).unlink()
    (commits_dir / f".{batch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("statement", STREAMS)
def test_restart_and_replay_do_not_lose_or_duplicate_rows(
    spark, tmp_path, warehouse, statement
):
    stream = STREAMS[statement]
    single_file_config = IngestConfig(files_per_batch=1)
    *initial_deliveries, last_delivery = shuffled_deliveries(3)
    for delivery in initial_deliveries:
        source_dir = write_sources(tmp_path, **delivery)
    assert_matches_sql(
        stream(spark, source_dir, warehouse, single_file_config), source_dir, statement
    )

    delete_checkpoint_commit(warehouse, batch=1)
    write_sources(tmp_path, **last_delivery)
    assert_matches_sql(stream(spark, source_dir, warehouse), source_dir, statement)


def test_late_search_merges_two_sessions(spark, tmp_path, warehouse, scratch_left):
    def ingest_and_get_sessions(*ages):
        searches = [search_row(age, "u", None, "hat") for age in ages]
        source_dir = write_sources(tmp_path, search_history=searches)
        return sorted_rows(stream_search_sessions(spark, source_dir, warehouse))

    assert ingest_and_get_sessions(10, 9) == [
        ("u", hours_ago(10), hours_ago(10), 1, 0),
        ("u", hours_ago(9), hours_ago(9), 1, 0),
    ]
    assert ingest_and_get_sessions(9.5, 10.5) == [
        ("u", hours_ago(10.5), hours_ago(9), 4, 0)
    ]
    assert not scratch_left()


def test_long_stream_compacts_and_cleans_up_scratch_data(
    spark, tmp_path, warehouse, scratch_left
):
    for i in range(30):
        searches = [search_row(1 + i * 7 % 30 / 2, f"u{i % 9}", None, "wool hat")]
        source_dir = write_sources(tmp_path, search_history=searches)
    alerts = trends.stream_trend_alerts(
        spark, source_dir, warehouse, IngestConfig(files_per_batch=1)
    )
    assert_matches_sql(alerts, source_dir, "stream_trend_alerts")
    assert len({Path(file).parent for file in alerts.inputFiles()}) == 6
    assert not scratch_left()


def test_skewed_join_key_is_spread_across_partitions(
    spark, tmp_path, warehouse, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    original_match = PairStateStore.match
    partition_ids = set()

    def match_spy(*args):
        matched_df = original_match(*args)
        partition_ids.update(sorted_rows(matched_df.select(F.spark_partition_id())))
        return matched_df

    monkeypatch.setattr(PairStateStore, "match", match_spy)
    source_dir = write_sources(
        tmp_path,
        search_history=[
            search_row(2 - n / 1000, "shared", "i", "hat") for n in range(200)
        ]
        * 2,
        saved=[conversion_row(1.9 - n / 100, "shared", "i") for n in range(20)],
    )
    pairs = events.stream_search_conversions(spark, source_dir, warehouse)
    assert_matches_sql(pairs, source_dir, "stream_search_conversions")
    assert len(partition_ids) > 1


def test_unmatched_join_state_is_under_twice_the_source_size(
    spark, tmp_path, warehouse
):
    def get_dir_size(folder):
        return sum(
            path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
        )

    source_dir = write_sources(
        tmp_path / "logs",
        search_history=[
            search_row(9 - n / 9000, f"u{n}", f"i{n}", "hat") for n in range(9000)
        ],
        saved=[conversion_row(5 - n / 9000, f"u{n}", f"i{n}") for n in range(9000)],
    )
    assert (
        sorted_rows(events.stream_search_conversions(spark, source_dir, warehouse))
        == []
    )
    assert get_dir_size(warehouse) < 2 * get_dir_size(source_dir)


def test_join_matches_late_events_on_either_side_across_midnight(
    spark, tmp_path, warehouse
):
    def ingest_and_get_pairs(search_user, save_user):
        source_dir = write_sources(
            tmp_path,
            search_history=[search_row(24.5, search_user, "i", "hat")],
            saved=[conversion_row(23.5, save_user, "i")],
        )
        return sorted_rows(
            events.stream_search_conversions(spark, source_dir, warehouse)
        )

    expected = [
        ("saved", f"{user}||hat", "i", hours_ago(24.5), hours_ago(23.5))
        for user in "ab"
    ]
    assert ingest_and_get_pairs("a", "b") == []
    assert ingest_and_get_pairs("b", "a") == expected
    assert ingest_and_get_pairs("a", "b") == expected


def test_alert_fires_on_fifth_user_and_is_backdated_by_late_data(
    spark, tmp_path, warehouse
):
    def ingest_and_get_alerts(**age_by_user):
        searches = [
            search_row(age, user, None, "wool hat") for user, age in age_by_user.items()
        ]
        source_dir = write_sources(tmp_path, search_history=searches)
        return sorted_rows(
            trends.stream_trend_alerts(spark, source_dir, warehouse).select(
                "reached_at"
            )
        )

    assert ingest_and_get_alerts(a=9, b=8, c=7, d=6) == []
    assert ingest_and_get_alerts(a=1, e=5, f=4) == [(hours_ago(5),)]
    assert ingest_and_get_alerts(f=20) == [(hours_ago(6),)]


def test_null_excluded_user_id_filters_out_all_rows(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        search_history=[search_row(1, "u", "i", "hat")],
        excluded_user_ids=[(None,)],
    )
    assert sorted_rows(events.stream_clean_searches(spark, source_dir)) == []


def test_uses_rocksdb_state_store_and_restores_session(spark, example_dir, warehouse):
    original_provider = spark.conf.get(STATE_STORE_SETTING)
    events.stream_distinct_conversions(spark, example_dir, warehouse)
    (offsets_file,) = Path(warehouse).rglob("offsets/0")
    assert ROCKSDB_STORE in offsets_file.read_text()
    assert spark.conf.get(STATE_STORE_SETTING) == original_provider
    assert not spark.streams.active
