SELECT * EXCLUDE (arrived_at) FROM ${stream_clean_searches}
