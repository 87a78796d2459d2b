"""Durable tracking of the dates that a pipeline step has completed."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from trendloom.sources import files


class ProgressTracker:
    """Tracks progress with one marker file per completed date, containing its completion time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def pending(self, dates: Iterable[date]) -> list[date]:
        """Return the given dates that are not yet marked as completed."""
        completed_dates = set(files.list_names(self.spark, self.folder))
        return [day for day in dates if day.isoformat() not in completed_dates]

    def latest(self) -> date | None:
        """Return the latest completed date, or ``None`` if there is none."""
        return max(
            map(date.fromisoformat, files.list_names(self.spark, self.folder)),
            default=None,
        )

    def record(self, dates: Iterable[date]) -> None:
        """Mark pending dates as completed."""
        finished_at = datetime.now(UTC).isoformat()
        for day in dates:
            files.create_file_atomically(
                self.spark, self.folder, day.isoformat(), finished_at
            )
