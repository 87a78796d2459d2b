"""Test idempotency and failure recovery of the table maintenance jobs."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_sql,
    assert_results_equal,
    run_sql,
    sorted_rows,
)
from tests.datasets import hours_ago, conversion_row, search_row, write_sources
from trendloom.operators.incremental import PhraseStateStore
from trendloom.plans.maintenance.conversions import merge_first_conversions
from trendloom.plans.maintenance.landing import (
    event_table,
    land_event_logs,
    landed_trends,
    purge_excluded_users,
    quarantine_table,
)
from trendloom.plans.maintenance.phrase_stats import merge_arrivals, refresh_ngram_stats
from trendloom.plans.maintenance.retention import archive_expired_logs
from trendloom.plans.past_runs.reporting import publish_current_tables
from trendloom.sources.logs import read_logs
from trendloom.sources.tables import StoredTable

LANDED_ROWS_SQL = """
    SELECT source, created_at::DATE AS event_date, created_at, user_id, item_id, text,
           url AS image_url, arrived_at
    FROM ${raw_events}
"""


def read_landed_rows(spark, warehouse):
    return (
        event_table(spark, warehouse)
        .read()
        .union(quarantine_table(spark, warehouse).read())
    )


def count_rows_on_disk(folder):
    files = (path for path in Path(folder).rglob("*.parquet") if path.is_file())
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_landing_is_idempotent_and_preserves_rows(spark, awkward_dir, warehouse):
    land_event_logs(spark, awkward_dir, warehouse)
    land_event_logs(spark, awkward_dir, warehouse)
    assert_results_equal(
        read_landed_rows(spark, warehouse), run_sql(awkward_dir, LANDED_ROWS_SQL)
    )
    assert event_table(spark, warehouse).read().where("created_at IS NULL").isEmpty()


def test_landing_updates_only_selected_date_partitions(spark, tmp_path, warehouse):
    saves = [conversion_row(1, "u", "i"), conversion_row(30, "u", "i")]
    land_event_logs(spark, write_sources(tmp_path, saved=saves), warehouse)
    source_dir = write_sources(tmp_path, saved=saves)
    summary = land_event_logs(spark, source_dir, warehouse, days=[date(2024, 1, 30)])
    assert sorted_rows(summary.select(F.day("event_date"), "num_rows")) == [
        (29, 1),
        (30, 2),
    ]


def test_landed_trends_prunes_old_date_partitions(
    spark, example_dir, warehouse, capsys
):
    landed_trends(spark, example_dir, warehouse).explain("formatted")
    plan = capsys.readouterr().out
    lower_bounds = re.findall(r"PartitionFilters: .*event_date#\d+ >= ([\d-]+)", plan)
    assert set(lower_bounds) == {"2024-01-29", "2024-01-30"}
    assert len(lower_bounds) == plan.count("PartitionFilters")


def test_purge_removes_only_excluded_users_and_is_idempotent(
    spark, tmp_path, warehouse
):
    source_dir = write_sources(
        tmp_path,
        search_history=[
            search_row(1, user_id, "i", "hat")
            for user_id in ("ux", "UX", "ux ", None, "u", "u")
        ],
        click_out=[
            conversion_row(1, "ux", "i"),
            (None, "ux", "i", hours_ago(1)),
            (None, "u", "i", hours_ago(1)),
        ],
        saved=[conversion_row(1, "u", "i")],
        excluded_user_ids=[("ux",), ("ux",), (None,)],
    )
    report = purge_excluded_users(spark, source_dir, warehouse)
    assert_matches_sql(report, source_dir, "purge_excluded_users")
    expected = run_sql(
        source_dir, f"{LANDED_ROWS_SQL} WHERE user_id IS DISTINCT FROM 'ux'"
    )
    assert_results_equal(read_landed_rows(spark, warehouse), expected)
    assert count_rows_on_disk(warehouse) == expected.num_rows
    assert count_rows_on_disk(source_dir + "/click_out.parquet") == 3

    rerun_report = purge_excluded_users(spark, source_dir, warehouse)
    assert rerun_report.agg(F.sum("rows_removed"), F.sum("rows_kept")).first() == (
        0,
        expected.num_rows,
    )


def test_purge_logs_superseded_folders_from_earlier_run(
    spark, example_dir, warehouse, caplog
):
    land_event_logs(spark, example_dir, warehouse)
    purge_excluded_users(spark, example_dir, warehouse)
    assert read_landed_rows(spark, warehouse).where("user_id = 'ux'").isEmpty()
    superseded = event_table(spark, warehouse).superseded_folders()
    assert len(superseded) == 2 and all(folder in caplog.text for folder in superseded)


@pytest.fixture
def ageing_dir(tmp_path):
    """Write one search just before the 7-day retention window, one at its start, and a later save."""
    return write_sources(
        tmp_path,
        search_history=[
            search_row(169, "u", "i", "red coat"),
            search_row(168, "u", "j", "wool hat"),
        ],
        click_out=[conversion_row(200, None, "i"), (None, "u", "i", hours_ago(200))],
        saved=[conversion_row(1, "u", "i")],
    )


def test_archiving_deletes_only_expired_partitions(spark, ageing_dir, warehouse):
    for _ in range(2):
        archive = archive_expired_logs(spark, ageing_dir, warehouse)
        assert sorted_rows(archive) == [
            (date(2024, 1, 23), "red coat", 1, 0, 1, 1, 3.0)
        ]
        assert [
            count_rows_on_disk(f"{warehouse}/{name}")
            for name in ("events", "quarantine")
        ] == [2, 1]


def test_retry_drops_expired_partitions_without_archiving_twice(
    spark, ageing_dir, warehouse
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(StoredTable, "drop_partitions")
        archive_expired_logs(spark, ageing_dir, warehouse)
    assert archive_expired_logs(spark, ageing_dir, warehouse).count() == 1
    assert event_table(spark, warehouse).read().count() == 2


def test_null_excluded_user_id_prevents_archiving(spark, ageing_dir, warehouse):
    write_sources(Path(ageing_dir), excluded_user_ids=[(None,)])
    assert sorted_rows(archive_expired_logs(spark, ageing_dir, warehouse)) == []
    assert read_landed_rows(spark, warehouse).count() == 5


def test_first_conversions_include_late_arrivals_for_incomplete_day(
    spark, tmp_path, warehouse, scratch_left
):
    source_dir = write_sources(tmp_path, saved=[conversion_row(40, "a", "i")])
    merge_first_conversions(spark, source_dir, warehouse)
    write_sources(
        tmp_path, saved=[conversion_row(30, "b", "i"), conversion_row(5, "c", "i")]
    )
    merged_df = merge_first_conversions(spark, source_dir, warehouse)
    assert sorted_rows(merged_df.select("user_id", F.day("inserted_on"))) == [
        ("a", 29),
        ("b", 29),
        ("c", 30),
    ]
    assert not scratch_left()


def test_refresh_includes_rows_at_high_watermark(spark, tmp_path, warehouse):
    def append_and_refresh(**tables):
        changes = refresh_ngram_stats(
            spark, write_sources(tmp_path, **tables), warehouse
        )
        return sorted_rows(changes.select("change", "engagement_score"))

    searches = [search_row(5, "u", "i", "red coat")]
    assert append_and_refresh(search_history=searches) == [("insert", 0.0)]
    changes_at_watermark = append_and_refresh(
        search_history=searches, saved=[conversion_row(5, "u", "i")]
    )
    assert changes_at_watermark == [("update", 6.0)]


def test_state_store_matches_batch_result_across_compactions(
    spark, awkward_dir, warehouse, scratch_left
):
    logs = read_logs(spark, awkward_dir)
    store = PhraseStateStore(spark, warehouse, buckets=3, max_loads=2)
    for batch_id in range(4):
        store.merge(
            logs.where(F.pmod(F.hash("created_at", "item_id"), 4) == batch_id), batch_id
        )
    assert_matches_sql(store.scores(), awkward_dir, "bigram_scores")
    assert max(store.searches.changes.loads_per_partition().values()) == 2
    assert not scratch_left()


def test_first_conversions_resume_from_last_merged_day(spark, awkward_dir, warehouse):
    partial_df = merge_first_conversions(
        spark, awkward_dir, warehouse, through=date(2024, 1, 28)
    )
    assert partial_df.agg(F.max("changed_on")).first()[0] == date(2024, 1, 28)
    for _ in range(2):
        merged_df = merge_first_conversions(spark, awkward_dir, warehouse)
        assert_matches_sql(merged_df, awkward_dir, "merge_first_conversions")


def test_refresh_retracts_attribution_reweights_inserts_and_deletes(
    spark, tmp_path, warehouse
):
    source_dir = write_sources(
        tmp_path,
        search_history=[
            search_row(50, "u1", "i1", "red coat"),
            search_row(50, "u2", "i2", "wool hat"),
            search_row(50, "u3", "i3", "tan bag"),
            # These two rows share a deduplication key. The later text sorts first, so it replaces the earlier one.
            search_row(50, "u4", None, "zip top|cap", url="p"),
            search_row(5, "u4", None, "cap", url="p|zip top"),
            search_row(5, "u5", None, "mesh flats"),
        ],
        search_area_history=[search_row(5, "u2", None, "wool hat")],
        click_out=[
            conversion_row(49, "u1", "i1"),
            conversion_row(60, "u1", "i1", arrived=5),
            conversion_row(49, "u2", "i2"),
        ],
    )
    assert sorted_rows(refresh_ngram_stats(spark, source_dir, warehouse)) == [
        ("mesh flats", "insert", None, 1, 0, 0, 0, 0.0),
        ("red coat", "update", 1.0, 1, 0, 0, 0, 0.0),
        ("top cap", "delete", 0.0, None, None, None, None, None),
        ("wool hat", "update", 1.0, 1, 1, 0, 1, 2.0),
        ("zip top", "delete", 0.0, None, None, None, None, None),
    ]
    assert sorted_rows(refresh_ngram_stats(spark, source_dir, warehouse)) == []


def test_interrupted_merge_completes_before_processing_newer_rows(
    spark, awkward_dir, warehouse
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    logs = read_logs(spark, awkward_dir)
    store = PhraseStateStore(spark, warehouse)
    failing_store = PhraseStateStore(spark, warehouse)
    failing_store.stats.upsert = raise_interrupted
    merge_arrivals(store, logs.where(F.col("arrived_at") < hours_ago(60)))
    with pytest.raises(InterruptedError):
        merge_arrivals(failing_store, logs.where(F.col("arrived_at") < hours_ago(20)))
    merge_arrivals(store, logs)
    assert_matches_sql(store.scores(), awkward_dir, "bigram_scores")


def test_failed_run_preserves_published_rows_and_empty_successful_run_clears_them(
    spark, tmp_path, warehouse
):
    def append_run_and_publish(run_id, status, phrases):
        run_row = (run_id, hours_ago(-run_id), None, None, None, None, status)
        trend_rows = [(run_id, phrase, 1, 1, 1, 1, 4.0, 0.0) for phrase in phrases]
        source_dir = write_sources(
            tmp_path, trend_runs=[run_row], stored_trends=trend_rows
        )
        return sorted_rows(
            publish_current_tables(spark, source_dir, warehouse).select(
                "run_id", "ngram"
            )
        )

    assert append_run_and_publish(1, 10, ["red coat"]) == [(1, "red coat")]
    assert append_run_and_publish(2, 20, ["wool hat"]) == [(1, "red coat")]
    assert append_run_and_publish(3, 10, ["tan bag", "tan bag"]) == [(1, "red coat")]
    assert append_run_and_publish(4, 10, []) == []
