"""Top-K selection. To rank all rows of a large group, see ``ordered.number_rows``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.operators.ordered import running_sum

# Up to this limit, Spark applies a partial top-K in each task before the window shuffle.
# Matches the default of spark.sql.optimizer.windowGroupLimitThreshold.
PARTIAL_TOP_K_LIMIT = 1000
NUM_SALTS = 1024


def trend_sort_order() -> list[Column]:
    """Return the sort order for trend lists: score descending, with ties broken by phrase."""
    return [F.desc("engagement_score"), F.asc("ngram")]


def first_rows(
    rows: DataFrame,
    limit: int | Column,
    by: Sequence[str],
    order: Sequence[Column | str],
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per group, numbered from 1 in the column named by ``rank``.

    No task processes a whole group. Spark applies a small constant limit before the shuffle; any
    other limit is first applied to salted subgroups.
    """

    def limit_per_group(
        df: DataFrame, partition_keys: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return df.withColumn(rank, row_number).where(F.col(rank) <= limit)

    if isinstance(limit, Column) or limit > PARTIAL_TOP_K_LIMIT:
        rows = limit_per_group(
            rows, [*by, F.pmod(F.xxhash64(*rows.columns), F.lit(NUM_SALTS))]
        ).drop(rank)
    return limit_per_group(rows, by)


def rank_trends(top_trends: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank`` to top-K results, highest score first and unique within each group."""
    window = Window.partitionBy(*by).orderBy(*trend_sort_order())
    return top_trends.withColumn("rank", F.row_number().over(window))


def top_k(scored: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` highest-scoring phrases with their ``rank``, including zero scores."""
    if by:
        return first_rows(scored, k, by, trend_sort_order())
    return rank_trends(scored.orderBy(*trend_sort_order()).limit(k))


def get_ngram_ranks(
    scored: DataFrame, top_ngrams: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the score and ``rank`` of each of ``top_ngrams`` among all phrases in each group.

    ``top_ngrams`` is broadcast, so it must come from top-K results. Ranks are computed by counting
    rather than sorting: the number of phrases that score at least as high, minus the ties that
    sort later. Only counts are shuffled. ``scored`` is read several times, so materialise it first.
    """
    score_keys = [*by, "engagement_score"]
    histogram = scored.groupBy(score_keys).count()
    cumulative_counts = running_sum(
        histogram, F.col("count"), by, [F.desc("engagement_score")], "as_high"
    )
    top_scores = scored.select(*score_keys, "ngram").join(
        F.broadcast(top_ngrams), "ngram", "left_semi"
    )
    return (
        scored.select(*score_keys, F.col("ngram").alias("rival"))
        .join(F.broadcast(top_scores), score_keys)
        .groupBy(*score_keys, "ngram")
        .agg(F.count_if(F.col("rival") > F.col("ngram")).alias("later_ties"))
        .join(cumulative_counts, score_keys)
        .select(
            *score_keys, "ngram", (F.col("as_high") - F.col("later_ties")).alias("rank")
        )
    )
