"""Calendar helpers and the default two-week reporting period."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to UTC. Naive datetimes are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def date_range(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    return [first + offset * DAY for offset in range((last - first).days + 1)]


@dataclass(frozen=True)
class Cadence:
    """A fixed-interval schedule for a job or check, from ``first`` through ``last``."""

    first: datetime
    last: datetime
    every: timedelta

    def __post_init__(self) -> None:
        if self.first.tzinfo is None or self.last.tzinfo is None:
            raise ValueError("a cadence needs instants with a time zone")
        if self.last < self.first or self.every <= timedelta(0):
            raise ValueError(f"no run lies between {self.first} and {self.last}")

    @classmethod
    def nightly(cls, first_date: date, last_date: date) -> "Cadence":
        """Create a schedule with one run at midnight UTC on each date."""
        return cls(midnight(first_date), midnight(last_date), DAY)


# The first and last day of activity. Each nightly run covers the previous day.
FIRST_DAY = date(2024, 1, 17)
LAST_DAY = date(2024, 1, 30)
FIRST_RUN_DATE = FIRST_DAY + DAY
LAST_RUN_DATE = LAST_DAY + DAY
PERIOD_END = midnight(LAST_RUN_DATE)

# The start of the last three days, which count as recent and are held out from model training.
RECENT_START = PERIOD_END - 3 * DAY
