SELECT * FROM ${ranked_nightly_trends} WHERE rank <= 10
