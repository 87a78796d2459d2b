"""Cumulative window functions for groups that may be too large for one task.

A plain window sends a whole group to one task, a bottleneck for shared accounts or global rankings.
Here the rows are range-partitioned by group and sort order into evenly sized blocks, so a large
group spans many blocks. The window runs within each block, and the carry-over from the group's
preceding blocks is joined in from a table with at most one row per block.

Group columns must not be null, and only identical rows may tie in the sort order within a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendloom.sources.scratch import checkpoint

_BLOCK_COLUMN = "_block"
_CARRY_COLUMN = "_carried"


def running_sum(
    rows: DataFrame,
    value: Column,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    blocks = _split_into_blocks(rows, by, order)
    sum_in_block = F.sum(value).over(_cumulative_window(0, [_BLOCK_COLUMN, *by], order))
    return (
        _with_preceding_block_summaries(blocks, by, F.sum(value), F.sum)
        .withColumn(name, sum_in_block + F.coalesce(_CARRY_COLUMN, F.lit(0)))
        .drop(_BLOCK_COLUMN, _CARRY_COLUMN)
    )


def number_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group. ``by`` may be empty."""
    return running_sum(rows, F.lit(1), by, order, name)


def previous_value(
    rows: DataFrame,
    value: Column,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add the last non-null ``value`` among the group's preceding rows, in ascending ``order``."""

    def last_non_null(column: Column) -> Column:
        return F.last(column, ignorenulls=True)

    blocks = _split_into_blocks(rows, by, order)
    previous_in_block = last_non_null(value).over(
        _cumulative_window(-1, [_BLOCK_COLUMN, *by], order)
    )
    last_in_block = F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))
    return (
        _with_preceding_block_summaries(blocks, by, last_in_block, last_non_null)
        .withColumn(name, F.coalesce(previous_in_block, _CARRY_COLUMN))
        .drop(_BLOCK_COLUMN, _CARRY_COLUMN)
    )


def _cumulative_window(
    offset: int, by: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, offset)
    )


def _split_into_blocks(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give every reader the same block assignment.
    blocks = rows.repartitionByRange(*by, *order).withColumn(
        _BLOCK_COLUMN, F.spark_partition_id()
    )
    return checkpoint(blocks)


def _with_preceding_block_summaries(
    blocks: DataFrame,
    by: Sequence[str],
    summary: Column,
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Add to each row the merged summaries of its group's preceding blocks, if any."""
    keys = [_BLOCK_COLUMN, *by]
    preceding_summary = merge(F.col("summary")).over(
        _cumulative_window(-1, by, [_BLOCK_COLUMN])
    )
    carry_over = (
        _boundary_groups(blocks, by)
        .groupBy(keys)
        .agg(summary.alias("summary"))
        .select(*keys, preceding_summary.alias(_CARRY_COLUMN))
        .where(F.col(_CARRY_COLUMN).isNotNull())
    )
    # Only a block's first group can have carry-over, so this broadcasts at most one row per block.
    return blocks.join(F.broadcast(carry_over), keys, "left")


def _boundary_groups(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the rows of each block's first and last group, the only ones that can span blocks."""
    if not by:
        return blocks
    group_key = F.struct(*by)
    bounds = blocks.groupBy(_BLOCK_COLUMN).agg(
        F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
    )
    is_boundary_group = (group_key == F.col("_first")) | (group_key == F.col("_last"))
    return blocks.join(F.broadcast(bounds), _BLOCK_COLUMN).where(is_boundary_group)
