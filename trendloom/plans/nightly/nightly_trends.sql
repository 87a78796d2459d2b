SELECT * EXCLUDE (rank) FROM ${ranked_nightly_trends}
