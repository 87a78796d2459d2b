"""Mix sources to target weights using systematic sampling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.columns import record, unique_column_name
from trendloom.operators.joins import skew_join
from trendloom.operators.ordered import number_rows, running_sum
from trendloom.sources.scratch import checkpoint

# Use decimals for expected copy counts so sums are exact regardless of aggregation order.
_COPIES_TYPE = "decimal(18, 12)"
# Number of salt buckets for documents with the same source and size.
_NUM_SALTS = 1_024


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for a source mix.

    ``weights`` maps each source to its weight; unlisted sources get 0. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last. The total budget is
    ``share`` times the corpus size. Each source is capped at ``max_repeats`` times its own size,
    and any excess is redistributed by weight among the sources still below their cap.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mix needs weights and a share of at least 0, and 1 repeat or more"
            )


def plan_copies(docs: DataFrame, size: Column, config: MixConfig) -> DataFrame:
    """Add each row's number of ``copies`` and its source's ``source_size`` and ``target`` size.

    Each document's expected copy count is target / source size. Systematic sampling takes the
    cumulative sum of these counts per ``source``, adds one random offset, and samples a document
    once for each integer in its interval. Documents are ordered by size, so a source deviates
    from its target by less than the size of its largest document.

    A null source is its own group, a null size is treated as 0, and a source of size 0 gets no
    copies. Duplicate rows count as separate documents. Ties are broken by ``doc_id``, so results
    are deterministic regardless of input partitioning. Rows are shuffled once, into small salted
    buckets, so a skewed source never ends up in a single task.
    """
    bucket_col = unique_column_name(docs, "cell")
    plan_col = unique_column_name(docs, "plan")
    size = F.coalesce(size.cast("long"), F.lit(0))
    salt = F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), F.lit(_NUM_SALTS))
    salted_docs = docs.withColumn(
        bucket_col, record(source=_source_key(), size=size, salt=salt)
    )
    bucket_counts = checkpoint(
        salted_docs.select(f"{bucket_col}.*").groupBy("source", "size", "salt").count()
    )

    offset = F.pmod(F.xxhash64("source", F.lit(config.seed)), F.lit(10**9)) / 10**9
    bucket_copies = F.col("expected") * F.col("count").cast("decimal(13, 0)")
    bucket_targets = skew_join(
        bucket_counts, _source_targets(bucket_counts, config), ["source"]
    )
    bucket_plans = running_sum(
        bucket_targets, bucket_copies, ["source"], ["size", "salt"], "through"
    ).select(
        F.struct("source", "size", "salt").alias(bucket_col),
        record(
            source_size=F.col("source_size"),
            target=F.col("target"),
            expected=F.col("expected"),
            start=F.col("through").cast("decimal(30, 12)")
            - bucket_copies
            + offset.cast(_COPIES_TYPE),
        ).alias(plan_col),
    )

    expected_copies = F.col(f"{plan_col}.expected")
    running_window = (
        Window.partitionBy(bucket_col)
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    interval_end = F.col(f"{plan_col}.start") + F.sum(expected_copies).over(
        running_window
    )
    output_columns = {
        "source_size": F.col(f"{plan_col}.source_size"),
        "target": F.col(f"{plan_col}.target"),
        "copies": (
            F.floor(interval_end) - F.floor(interval_end - expected_copies)
        ).cast("int"),
    }
    return (
        salted_docs.join(bucket_plans, bucket_col)
        .withColumns(output_columns)
        .drop(bucket_col, plan_col)
    )


def mix_sources(docs: DataFrame, size: Column, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as often as ``plan_copies`` specifies."""
    packed_docs = docs.select(
        "doc_id", "source", size.alias("size"), F.struct("*").alias("row")
    )
    copy_plan = plan_copies(packed_docs, F.col("size"), config)
    return copy_plan.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("named "), "source"), F.lit("unnamed"))


def _source_targets(bucket_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and ``expected`` copies per document.

    Uses water-filling: a target is the lesser of the source's cap and its weight times a shared
    fill level. Sources saturate in order of cap / weight. Assuming that all sources before a given
    one are saturated gives a lower bound on the level, and the true level is the largest bound.
    """
    source_size = F.sum(F.col("size") * F.col("count")).alias("source_size")
    sources = checkpoint(
        _with_weights(bucket_counts.groupBy("source").agg(source_size), config.weights)
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    cap = config.max_repeats * F.col("source_size")
    weight = F.col("weight")
    order_by = [cap / weight, "source"]
    running_totals = running_sum(sources.where(weight > 0), cap, [], order_by, "limits")
    running_totals = running_sum(running_totals, weight, [], order_by, "weights")
    remaining_size = config.share * (total_size or 0) - (F.col("limits") - cap)
    remaining_weight = F.lit(total_weight or 0) - F.col("weights") + weight
    (fill_level,) = running_totals.agg(
        F.max(remaining_size / remaining_weight.cast("double"))
    ).first()

    target = F.least(cap.cast("double"), weight.cast("double") * (fill_level or 0.0))
    expected_copies = F.coalesce(
        F.try_divide(target, F.col("source_size")), F.lit(0.0)
    ).cast(_COPIES_TYPE)
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        expected_copies.alias("expected"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = ["unnamed" if name is None else f"named {name}" for name in weights]
        weight_map = F.map_from_arrays(
            F.lit(keys), F.lit([float(w) for w in weights.values()])
        )
        weight = F.coalesce(weight_map[F.col("source")], F.lit(0.0))
    else:
        sources = number_rows(sources, [], ["source"])
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        weight = F.lit([float(w) for w in weights])[weight_index]
    return sources.select(
        "source", "source_size", weight.cast("decimal(24, 12)").alias("weight")
    )
