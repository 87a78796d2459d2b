"""Schema definitions for the source tables and trend tables."""

COUNT_COLUMNS = (
    "num_search_query_events",
    "num_click_out_events",
    "num_save_events",
    "num_converting_users",
)
SCORED_COLUMNS = ("ngram", *COUNT_COLUMNS, "engagement_score")
TREND_COLUMNS = (*SCORED_COLUMNS, "normalized_score")

TREND_SCHEMA = (
    "ngram string, num_search_query_events bigint, num_click_out_events bigint, "
    "num_save_events bigint, num_converting_users bigint, engagement_score double, "
    "normalized_score double"
)

SEARCH_COLUMNS = (
    "search_id",
    "user_id",
    "item_id",
    "created_at",
    "text",
    "is_image_area",
)
SEARCH_SCHEMA = (
    "search_id string, user_id string, item_id string, created_at timestamp, text string, "
    "is_image_area boolean"
)

SEARCH_LOGS = ("search_history", "search_area_history")
CONVERSION_LOGS = ("click_out", "saved")
EVENT_LOGS = (*SEARCH_LOGS, *CONVERSION_LOGS)

_BASE_EVENT_SCHEMA = "created_at timestamp, user_id string, item_id string"

SOURCE_SCHEMAS = {
    "search_history": f"{_BASE_EVENT_SCHEMA}, text string, pin_image_url string, arrived_at timestamp",
    "search_area_history": (
        f"{_BASE_EVENT_SCHEMA}, text string, original_image_url string, arrived_at timestamp"
    ),
    "click_out": f"{_BASE_EVENT_SCHEMA}, arrived_at timestamp",
    "saved": f"{_BASE_EVENT_SCHEMA}, arrived_at timestamp",
    "excluded_user_ids": "user_id string",
    "trend_runs": (
        "run_id bigint, started_at timestamp, ngrams_n int, lookback_hours int, top_k int, "
        "top_k_display int, status int"
    ),
    "stored_trends": f"run_id bigint, {TREND_SCHEMA}",
}

# Only late-data jobs use the ingestion timestamp, so logs without it are still readable.
OPTIONAL_COLUMNS = {"arrived_at"}
