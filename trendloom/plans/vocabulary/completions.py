"""Build the lookup table for search autocomplete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import has_conversions
from trendloom.operators.phrases import UP_TO_TRIGRAMS, explode_ngrams
from trendloom.operators.ranking import trend_sort_order, first_rows
from trendloom.operators.scoring import engagement_score
from trendloom.plans.history.tables import search_identities
from trendloom.sources.scratch import new_scratch_path
from trendloom.sources.tables import StoredTable

COMPLETION_SCHEMA = (
    "typed string, completion_rank int, ngram string, engagement_score double"
)


def search_completions(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    num_completions: int = 5,
    min_users: int = 2,
) -> DataFrame:
    """Write and return the top phrases by engagement score for each ``typed`` prefix.

    Phrases have up to three words and need at least ``min_users`` converting users, to avoid
    exposing an individual's private queries. Each task applies the top-k limit locally, which
    bounds the rows shuffled for short prefixes.
    """
    converted_searches = search_identities(spark, source_dir).where(has_conversions())
    completions = (
        engagement_score(explode_ngrams(converted_searches, UP_TO_TRIGRAMS))
        .where(F.col("num_converting_users") >= min_users)
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("ngram"))))
        .withColumn("typed", F.left("ngram", "length"))
        .transform(
            first_rows,
            num_completions,
            ["typed"],
            trend_sort_order(),
            "completion_rank",
        )
    )
    path = f"{warehouse or new_scratch_path(spark)}/search_completions"
    table = StoredTable(spark, path, COMPLETION_SCHEMA)
    table.replace(completions)
    return table.read()
