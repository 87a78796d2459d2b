"""Locate, read and write the trend tables in a warehouse directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.settings import TrendSettings
from trendloom.sources.schemas import TREND_COLUMNS, TREND_SCHEMA
from trendloom.sources.tables import Check, StoredTable


def trend_table(
    spark: SparkSession, warehouse: str, settings: TrendSettings
) -> StoredTable:
    """Return the table that a run with these settings overwrites."""
    return StoredTable(spark, f"{warehouse}/{settings.table_name}", TREND_SCHEMA)


def history_table(
    spark: SparkSession, warehouse: str, settings: TrendSettings
) -> StoredTable:
    """Return the table of ranked midnight-run results for these settings, partitioned by date."""
    path = f"{warehouse}/{settings.table_name}_history"
    schema = f"as_of_date date, rank int, {TREND_SCHEMA}"
    return StoredTable(spark, path, schema, partition_by=["as_of_date"])


def write_trends(
    trends: DataFrame,
    warehouse: str,
    settings: TrendSettings,
    check: Check | None = None,
) -> str:
    """Overwrite the trend table for these settings and return its path."""
    table = trend_table(trends.sparkSession, warehouse, settings)
    table.replace(trends, check=check)
    return table.path


def publish_view(
    spark: SparkSession, warehouse: str, settings: TrendSettings, database: str
) -> None:
    """Expose the table's current snapshot to SQL users as a catalog view of the same name."""
    table = trend_table(spark, warehouse, settings)
    (folder,) = table.folders()
    path = f"{table.data_path}/{folder}".replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{settings.table_name} AS TABLE parquet.`{path}`"
    )


def read_trends(
    spark: SparkSession, warehouse: str, settings: TrendSettings
) -> DataFrame:
    """Read a trend table. A missing, null or wrongly typed field fails the query."""
    table = trend_table(spark, warehouse, settings)
    if table.last_version() is None:
        raise FileNotFoundError(f"{table.path} has not been built")

    def require_not_null(name: str) -> Column:
        null_error = F.raise_error(f"{settings.table_name} has a row without {name}")
        return F.coalesce(name, null_error).alias(name)

    return table.read().select(*map(require_not_null, TREND_COLUMNS))
