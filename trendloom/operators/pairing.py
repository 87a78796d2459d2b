"""Incremental interval join of searches to later conversions. Either may arrive in any batch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import shift_timestamp, time_bucket
from trendloom.operators.attribution import USER_ITEM_KEY
from trendloom.operators.joins import skew_join
from trendloom.period import DAY
from trendloom.sources.scratch import temporary
from trendloom.sources.tables import BatchLog

SEARCHED_SCHEMA = (
    "search_id string, user_id string, item_id string, searched_at timestamp"
)
CONVERTED_SCHEMA = (
    "source string, user_id string, item_id string, converted_at timestamp"
)
PAIRED_SCHEMA = "source string, search_id string, item_id string, searched_at timestamp, converted_at timestamp"
PAIRED_COLUMNS = ["source", "search_id", "item_id", "searched_at", "converted_at"]
# A (user, item, time slot) key is hot if it has more candidate conversions than this.
BURST = 8


class PairStateStore:
    """Persistent searches, conversions and pairs, each stored once in a table partitioned by day.

    State never expires, so late data is always matched, but a batch reads only the partitions that
    its rows can match. Writes are idempotent per batch number, so a failed merge can be retried.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta, salts: int
    ) -> None:
        self.max_delay = max_delay
        self.salts = salts
        self.searches = BatchLog(
            spark, f"{path}/searches", SEARCHED_SCHEMA, F.col("day")
        )
        self.conversions = BatchLog(
            spark, f"{path}/conversions", CONVERTED_SCHEMA, F.col("day")
        )
        self.paired = BatchLog(spark, f"{path}/pairs", PAIRED_SCHEMA, F.col("day"))

    def pairs(self) -> DataFrame:
        """Return every distinct pair found so far."""
        return self.paired.changes.read().select(PAIRED_COLUMNS)

    def merge(self, searches: DataFrame, conversions: DataFrame, batch_id: int) -> None:
        """Store a batch's rows and append the newly matched pairs. Batch numbers must increase."""
        if self.paired.has_reached(batch_id):
            return
        self.searches.append(_with_day(searches, "searched_at"), batch_id)
        self.conversions.append(
            _with_day(conversions.distinct(), "converted_at"), batch_id
        )
        searches = self.searches.written_in(batch_id)
        conversions = self.conversions.written_in(batch_id)

        lookahead_days = _days_in_range(searches, "searched_at", self.max_delay)
        lookback_days = _days_in_range(conversions, "converted_at", -self.max_delay)
        old_searches = self.searches.near(lookback_days, before=batch_id).select(
            searches.columns
        )
        old_conversions = self.conversions.near(lookahead_days, before=batch_id).select(
            conversions.columns
        )
        all_conversions = conversions.union(old_conversions)
        existing_pairs = self.paired.near(lookahead_days.union(lookback_days))
        with temporary(self._bursts(all_conversions)) as hot_keys:
            new_pairs = (
                self.match(searches, all_conversions, hot_keys)
                .union(self.match(old_searches, conversions, hot_keys))
                # Deduplicate: rows can repeat, and users whose IDs contain pipes can share a search_id.
                .distinct()
                .join(existing_pairs, PAIRED_COLUMNS, "left_anti")
            )
            self.paired.append(_with_day(new_pairs, "searched_at"), batch_id)

    def match(
        self, searches: DataFrame, conversions: DataFrame, hot_keys: DataFrame
    ) -> DataFrame:
        """Join each search to conversions of the same user and item up to ``max_delay`` later.

        The join key includes a time slot of that length, so a row is compared only with rows in
        its own and one adjacent slot. Only ``hot_keys`` are salted: each search is assigned one of
        ``salts`` values, and each conversion is replicated across all of them.
        """

        def with_salt_count(df: DataFrame) -> DataFrame:
            keyed = df.withColumn("burst", F.hash(*USER_ITEM_KEY, "slot"))
            return skew_join(keyed, hot_keys, ["burst"], "left").fillna({"salts": 1})

        searched_at = F.col("searched_at")
        salts = F.col("salts")
        searches = with_salt_count(
            searches.withColumn("slot", time_bucket(searched_at, self.max_delay))
        )
        searches = searches.withColumn(
            "salt", F.pmod(F.hash("search_id", searched_at), salts)
        )
        conversions = with_salt_count(self._in_slots(conversions))
        conversions = conversions.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), salts - 1))
        )
        return (
            searches.join(conversions, [*USER_ITEM_KEY, "slot", "salt"])
            .where(
                F.col("converted_at").between(
                    searched_at, shift_timestamp(searched_at, self.max_delay)
                )
            )
            .select(PAIRED_COLUMNS)
        )

    def _in_slots(self, conversions: DataFrame) -> DataFrame:
        slot = time_bucket("converted_at", self.max_delay)
        return conversions.withColumn("slot", F.explode(F.array(slot - 1, slot)))

    def _bursts(self, conversions: DataFrame) -> DataFrame:
        """Return the hashes of hot join keys. A hash collision only causes unnecessary salting."""
        key_counts = (
            self._in_slots(conversions)
            .groupBy(F.hash(*USER_ITEM_KEY, "slot").alias("burst"))
            .count()
        )
        return key_counts.where(F.col("count") > BURST).select(
            "burst", F.lit(self.salts).alias("salts")
        )


def _with_day(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn("day", time_bucket(time_column, DAY))


def _days_in_range(df: DataFrame, time_column: str, offset: timedelta) -> DataFrame:
    days = F.sequence(
        time_bucket(time_column, DAY),
        time_bucket(shift_timestamp(time_column, offset), DAY),
    )
    return df.select(F.explode(days).alias("day"))
