import re
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_results_equal
from trendloom.functions.times import utc_date
from trendloom.operators.trends import trending_ngrams
from trendloom.period import PERIOD_END
from trendloom.plans.stages.publishing import preview_trends
from trendloom.settings import DEFAULT_SETTINGS
from trendloom.sources.logs import (
    DAY_COLUMN,
    MissingColumnsError,
    read_exclusions,
    read_logs_for_runs,
    scan_source,
)
from trendloom.sources.schemas import EVENT_LOGS
from trendloom.sources.scratch import (
    checkpoint,
    release_checkpoints,
    get_checkpoint_dir,
    temporary,
)


def test_scan_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="saved.parquet"):
        scan_source(spark, str(tmp_path), "saved")


def test_scan_raises_on_missing_column(spark, example_dir, tmp_path):
    saved = scan_source(spark, example_dir, "saved")
    saved.drop("item_id").write.parquet(f"{tmp_path}/saved.parquet")
    with pytest.raises(MissingColumnsError, match="item_id"):
        scan_source(spark, str(tmp_path), "saved")


def test_scan_casts_to_schema_and_drops_undeclared_columns(spark, tmp_path):
    excluded_users = spark.sql("SELECT 'staff' AS reason, 7 AS user_id")
    excluded_users.write.parquet(f"{tmp_path}/excluded_user_ids.parquet")
    assert scan_source(spark, str(tmp_path), "excluded_user_ids").collect() == [("7",)]


def test_catalog_tables_without_arrival_timestamps_produce_same_trends(
    spark, example_dir
):
    for name in (*EVENT_LOGS, "excluded_user_ids"):
        scan_source(spark, example_dir, name).drop(
            "arrived_at"
        ).createOrReplaceGlobalTempView(name)
    assert_results_equal(
        preview_trends(spark, "catalog:global_temp"), preview_trends(spark, example_dir)
    )


def test_checkpoints_are_written_to_shared_dir(spark):
    files = checkpoint(spark.range(3)).inputFiles()
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert files and all(checkpoint_dir in file for file in files)


def test_cleanup_deletes_only_checkpoints(spark, example_dir, scratch_left):
    with pytest.raises(InterruptedError), temporary(spark.range(3)):
        assert len(scratch_left()) == 1
        raise InterruptedError
    assert not scratch_left()
    source = spark.read.parquet(f"{example_dir}/saved.parquet")
    release_checkpoints(source)
    assert source.count() == 3


def test_runs_prune_partitions_outside_lookback_windows(
    spark, example_dir, tmp_path, capsys
):
    for name in EVENT_LOGS:
        log = scan_source(spark, example_dir, name).withColumn(
            DAY_COLUMN, utc_date("created_at")
        )
        log.write.partitionBy(DAY_COLUMN).parquet(f"{tmp_path}/{name}.parquet")
    read_exclusions(spark, example_dir).write.parquet(
        f"{tmp_path}/excluded_user_ids.parquet"
    )

    logs = read_logs_for_runs(spark, str(tmp_path), DEFAULT_SETTINGS, PERIOD_END)
    trends = trending_ngrams(logs, PERIOD_END)
    trends.explain("formatted")
    lower_bounds = re.findall(
        r"PartitionFilters: .*event_date#\d+ >= ([\d-]+)", capsys.readouterr().out
    )
    assert set(lower_bounds) == {"2024-01-29", "2024-01-30"}
    assert_results_equal(trends, preview_trends(spark, example_dir))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
