"""Column expressions for formatting the chat digest."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Templates for the digest header (requested row count, title, lookback window) and each entry
# (rank, phrase, percentage, searches, clicks, saves, users).
HEADER_FORMAT = "💅🏻 *Top %d %s over the last %s*\n\n"
ENTRY_FORMAT = (
    "%d. *%s*\n    • Engagement: *%s%%*\n    • 🔎 %s | 🔗 %s | 🩶 %s | 👥 %s\n\n"
)


def lookback_label(hours: Column) -> Column:
    """Format a lookback window as hours up to 24, otherwise as days rounded down."""
    days_label = F.format_string("%d days", F.floor(hours / 24))
    return F.when(hours > 24, days_label).otherwise(F.format_string("%d hours", hours))


def digest_header(top_k_display: Column, lookback_hours: Column, title: str) -> Column:
    """Format the digest header, showing the requested row count even if fewer rows exist."""
    label = lookback_label(lookback_hours)
    return F.format_string(HEADER_FORMAT, top_k_display, F.lit(title), label)


def digest_entry() -> Column:
    """Format one ranked row of a trend table as a digest entry."""
    percent = (F.col("normalized_score").cast("decimal(9, 4)") * 100).cast(
        "decimal(9, 2)"
    )
    return F.format_string(
        ENTRY_FORMAT,
        "rank",
        "ngram",
        percent.cast("string"),
        F.format_number("num_search_query_events", 0),
        F.format_number("num_click_out_events", 0),
        F.format_number("num_save_events", 0),
        F.format_number("num_converting_users", 0),
    )
