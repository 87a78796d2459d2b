import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, table
from trendloom.llm.columns import word_count
from trendloom.llm.mixing import MixConfig, mix_sources, plan_copies

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 690, "😀": 0, None: 200}
    docs = table(
        spark, [(n, *pair) for n, pair in enumerate(sizes.items())], SIZED_DOCS_SCHEMA
    )
    plan_rows = collect_sorted_by_id(
        plan_copies(docs, F.col("size"), MixConfig([5, 2, 1]))
    )
    # The second source exceeds its cap only after the first source's excess is redistributed.
    assert [row.target for row in plan_rows] == pytest.approx(
        [30, 300, 670 / 3, 0, 1340 / 3]
    )
    assert [plan_rows[n].copies for n in (0, 1, 3)] == [3, 3, 0]


def test_source_totals_are_within_one_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    sources = rng.choices(["hot", "a", "b", None], [12, 4, 1, 3], k=6000)
    sizes = [7 if rng.random() < 0.5 else rng.randint(0, 400) for _ in sources]
    docs = table(spark, zip(range(6000), sources, sizes), SIZED_DOCS_SCHEMA)
    config = MixConfig({"hot": 1, "a": 2.5, None: 1}, share=0.8)
    plan_rows = collect_sorted_by_id(plan_copies(docs, F.col("size"), config))
    assert plan_rows == collect_sorted_by_id(
        plan_copies(docs.repartition(7), F.col("size"), config)
    )

    for source in set(sources):
        source_rows = [row for row in plan_rows if row.source == source]
        target = 0.8 * sum(sizes) * config.weights.get(source, 0) / 4.5
        sampling_rate = target / sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(target)
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) < 400


def test_handles_edge_case_rows(spark):
    input_rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z " * 100_000),
        (2, "a", None),
    ]
    docs = table(
        spark, [*input_rows, (3, None, "")], "doc_id long, source string, text string"
    )
    docs = corpora.with_conflicting_columns(docs)
    size = word_count(F.col("text"))
    mixed_df = mix_sources(docs, size, MixConfig([1], share=2))
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] for row in mixed_rows) == Counter(input_rows * 2)
    corpora.assert_extra_columns_preserved(mixed_rows[0])
    assert mix_sources(docs.limit(0), size, MixConfig([1])).collect() == []


@pytest.mark.parametrize("settings", [{"weights": []}, {"weights": {"a": -1}}])
def test_rejects_invalid_weights(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
