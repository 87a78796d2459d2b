"""Outbox table for digests. Delivery is handled by a separate sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendloom.sources.tables import StoredTable


class Outbox:
    """Outgoing messages for one channel, keyed by the columns of ``key_schema``."""

    def __init__(
        self, spark: SparkSession, warehouse: str, channel: str, key_schema: str
    ) -> None:
        schema = f"{key_schema}, num_entries bigint, message string"
        self.table = StoredTable(spark, f"{warehouse}/outbox/{channel}", schema)
        self.key = StructType.fromDDL(key_schema).names

    def post(self, messages: DataFrame) -> None:
        """Append only messages with a new key, so that job retries are idempotent."""
        self.table.append(messages.join(self.read(), self.key, "left_anti"))

    def read(self) -> DataFrame:
        """Return all messages posted so far."""
        return self.table.read()
