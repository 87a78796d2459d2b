"""Incremental phrase scoring from batches of new log rows, without rereading the logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.scores import phrase_score
from trendloom.operators.attribution import (
    FIRST_CONVERSION_SCHEMA,
    USER_ITEM_KEY,
    attribute,
    collapse_searches,
    earliest_conversions,
    changed_first_conversions,
)
from trendloom.operators.joins import bloom_prefilter, skew_join
from trendloom.operators.phrases import explode_ngrams
from trendloom.operators.scoring import converting_user_id, count_increments
from trendloom.operators.searches import clean, drop_null_users
from trendloom.settings import DEFAULT_SETTINGS, TrendSettings
from trendloom.sources.logs import Logs
from trendloom.sources.schemas import SCORED_COLUMNS, SEARCH_COLUMNS, SEARCH_SCHEMA
from trendloom.sources.scratch import temporary
from trendloom.sources.tables import NUM_BUCKETS, BatchLog, KeyedTable, hash_bucket

IDENTITY_SCHEMA = (
    "search_id string, user_id string, text string, is_image_area boolean, "
    "num_click_out_events bigint, num_save_events bigint"
)
CONVERTER_SCHEMA = "ngram string, user_id string, converted_occurrences bigint"
STATS_SCHEMA = (
    "ngram string, num_search_query_events bigint, num_click_out_events bigint, "
    "num_save_events bigint, area_clicks bigint, area_saves bigint, num_converting_users bigint, "
    "engagement_score double"
)


class PhraseStateStore:
    """Persistent state for phrase scores, updated incrementally with each batch's deltas.

    New rows can lower a score as well as raise it: an earlier conversion can revoke attribution,
    and a search identity's weight or representative text can change. Each batch therefore
    recomputes the affected identities, retracts their old contributions and adds the new ones.
    Tracking converted occurrences per user and phrase keeps the distinct user count exact.

    Every table applies a batch number only once and can be read as of before that batch, so a
    merge that fails partway through can be completed by retrying it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: TrendSettings = DEFAULT_SETTINGS,
        buckets: int = NUM_BUCKETS,
        max_loads: int = 24,
    ) -> None:
        def make_table(
            name: str, schema: str, *key: str, partition: Column | None = None
        ) -> KeyedTable:
            partition = (
                hash_bucket(*key, buckets=buckets) if partition is None else partition
            )
            return KeyedTable(
                spark, f"{path}/{name}", schema, key, max_loads, partition
            )

        def bucket_by_user(column: str) -> Column:
            # search_id and user_id match up to the first pipe, so both map to the same partition.
            return hash_bucket(F.substring_index(column, "|", 1), buckets=buckets)

        self.path = path
        self.settings = settings
        user_bucket = bucket_by_user("user_id")
        identity_bucket = bucket_by_user("search_id")
        self.searches = BatchLog(
            spark, f"{path}/searches", SEARCH_SCHEMA, user_bucket, max_loads
        )
        self.earliest = make_table(
            "earliest", FIRST_CONVERSION_SCHEMA, *USER_ITEM_KEY, partition=user_bucket
        )
        self.identities = make_table(
            "identities", IDENTITY_SCHEMA, "search_id", partition=identity_bucket
        )
        self.converters = make_table("converters", CONVERTER_SCHEMA, "ngram", "user_id")
        self.stats = make_table("stats", STATS_SCHEMA, "ngram")

    def last_finished(self) -> int | None:
        """Return the number of the last batch reflected in the scores."""
        return self.stats.last_version()

    def scores(self) -> DataFrame:
        """Return a snapshot of every phrase's counts and score, unaffected by later merges."""
        return self.stats.read().select(*SCORED_COLUMNS)

    def merge(self, new_logs: Logs, batch_id: int) -> None:
        """Merge raw rows not included in any earlier batch. Batch numbers must increase."""
        if self.stats.has_reached(batch_id):
            return
        self.searches.append(clean(new_logs.searches, new_logs.excluded), batch_id)
        self._merge_conversions(new_logs.conversions, batch_id)
        self._merge_identities(batch_id)

        with (
            temporary(self._deltas(batch_id)) as count_deltas,
            temporary(self._with_user_changes(count_deltas, batch_id)) as deltas,
        ):
            self._merge_converters(deltas, batch_id)
            self._merge_stats(deltas, batch_id)

    def _merge_conversions(self, conversions: DataFrame, batch_id: int) -> None:
        incoming = earliest_conversions(conversions)
        existing = self.earliest.covering(conversions.select(*USER_ITEM_KEY))
        self.earliest.upsert(changed_first_conversions(existing, incoming), batch_id)

    def _merge_identities(self, batch_id: int) -> None:
        """Recompute identities that have a new row or a row whose first conversion changed."""

        def recompute(searches: DataFrame, first_conversions: DataFrame) -> None:
            self.identities.upsert(
                collapse_searches(attribute(searches, first_conversions)), batch_id
            )

        def lookup_old_rows(keys: DataFrame) -> DataFrame:
            return skew_join(
                bloom_prefilter(old_rows, keys), keys, keys.columns, "left_semi"
            )

        new_rows = self.searches.written_in(batch_id)
        changed_conversions = self.earliest.written_in(batch_id)
        if self.searches.changes.last_version(before=batch_id) is None:
            recompute(new_rows, changed_conversions)
            return
        users = new_rows.select("user_id").union(changed_conversions.select("user_id"))
        old_rows = self.searches.near(users, before=batch_id).select(*SEARCH_COLUMNS)
        rows_to_reattribute = lookup_old_rows(
            changed_conversions.select(*USER_ITEM_KEY)
        )
        with (
            temporary(
                new_rows.unionByName(rows_to_reattribute).select("search_id").distinct()
            ) as affected_ids,
            temporary(lookup_old_rows(affected_ids)) as earlier_rows,
        ):
            affected_rows = new_rows.unionByName(earlier_rows)
            recompute(
                affected_rows,
                self.earliest.covering(affected_rows.select(*USER_ITEM_KEY)),
            )

    def _deltas(self, batch_id: int) -> DataFrame:
        """Compute count deltas per phrase and converting user (null if there is no conversion)."""
        new = self.identities.written_in(batch_id)
        old = self.identities.lookup(new.select("search_id"), before=batch_id)
        signed = new.withColumn("sign", F.lit(1)).unionByName(
            old.withColumn("sign", F.lit(-1))
        )
        return (
            explode_ngrams(signed, [self.settings.ngrams_n], self.settings)
            .groupBy("ngram", converting_user_id().alias("user_id"))
            .agg(
                *(
                    F.sum(F.col("sign") * increment).alias(name)
                    for name, increment in count_increments().items()
                )
            )
        )

    def _with_user_changes(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Add each user's new ``converted_occurrences`` and the distinct user count delta."""
        key = self.converters.key
        existing = self.converters.covering(deltas.select(key), before=batch_id)
        old_count = F.coalesce("converted_occurrences", F.lit(0))
        new_count = F.when(
            F.col("user_id").isNotNull(), old_count + F.col("num_search_query_events")
        )
        user_delta = F.coalesce(
            (new_count > 0).cast("int") - (old_count > 0).cast("int"), F.lit(0)
        )
        return deltas.join(existing, key, "left").withColumns(
            {"converted_occurrences": new_count, "num_converting_users": user_delta}
        )

    def _merge_converters(self, deltas: DataFrame, batch_id: int) -> None:
        changed = drop_null_users(deltas).where(F.col("num_search_query_events") != 0)
        self.converters.upsert(
            changed, batch_id, delete_if=F.col("converted_occurrences") == 0
        )

    def _merge_stats(self, deltas: DataFrame, batch_id: int) -> None:
        count_columns = [*count_increments(), "num_converting_users"]
        existing = self.stats.lookup(deltas.select("ngram").distinct())
        updated = (
            existing.unionByName(deltas, allowMissingColumns=True)
            .groupBy("ngram")
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .withColumn("engagement_score", phrase_score(self.settings))
        )
        self.stats.upsert(
            updated, batch_id, delete_if=F.col("num_search_query_events") == 0
        )
