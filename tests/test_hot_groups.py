"""Test that skew-aware operators match the standard window functions and joins they replace."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal
from trendloom.operators.joins import skew_join
from trendloom.operators.ordered import number_rows, previous_value, running_sum
from trendloom.operators.ranking import first_rows


def ordered_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture
def events(spark, set_conf):
    """Return skewed events where hot key 50 has half the rows and therefore spans several blocks."""
    set_conf("spark.sql.shuffle.partitions", 13)
    row_id = F.col("id")
    return spark.range(6000).select(
        F.when(row_id % 2 == 0, 50).otherwise(row_id % 101).alias("key"),
        (row_id * 37 % 6000).alias("at"),
        (row_id % 7 - 3).alias("amount"),
    )


def test_running_sum(events):
    assert_results_equal(
        running_sum(events, F.col("amount"), ["key"], ["at"], "total"),
        events.withColumn("total", F.sum("amount").over(ordered_window())),
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_number_rows(events, by):
    order_by = [F.desc("amount"), "at"]
    expected_rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    assert_results_equal(
        number_rows(events, by, order_by), events.withColumn("rank", expected_rank)
    )


@pytest.mark.parametrize("spacing", [1, 2500])
def test_previous_value_forward_fills_across_all_null_blocks(events, spacing):
    value = F.when(F.col("at") % spacing == 0, F.struct("amount", "at"))
    preceding_window = ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events.withColumn(
        "last", F.last(value, ignorenulls=True).over(preceding_window)
    )
    assert_results_equal(
        previous_value(events, value, ["key"], ["at"], "last"), expected_df
    )


@pytest.mark.parametrize("limit", ["key % 4", 3, 1500])
def test_first_rows(events, limit):
    limit = F.expr(limit) if isinstance(limit, str) else limit
    expected_df = events.withColumn(
        "rank", F.row_number().over(ordered_window())
    ).where(F.col("rank") <= limit)
    assert_results_equal(first_rows(events, limit, ["key"], ["at"]), expected_df)


def test_small_limit_is_applied_before_shuffle(events, capsys):
    first_rows(events, 3, ["key"], ["at"]).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_triggers_aqe_skew_handling_unlike_standard_join(
    events, set_conf, capsys, how
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4kb")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4kb")
    lookup_df = events.where("key < 60").groupBy("key").agg(F.min("at").alias("first"))

    def run_and_detect_skew(joined_df):
        totals_df = joined_df.groupBy("key").sum()
        result = sorted(totals_df.collect())
        totals_df.explain()
        return result, "skew=true" in capsys.readouterr().out

    expected, baseline_handles_skew = run_and_detect_skew(
        events.join(lookup_df, "key", how)
    )
    assert not baseline_handles_skew
    assert run_and_detect_skew(skew_join(events, lookup_df, ["key"], how)) == (
        expected,
        True,
    )
