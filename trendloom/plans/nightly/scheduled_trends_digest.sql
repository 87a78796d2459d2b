SELECT 'trends_2grams_24h_top100' AS table_name, * FROM ${unposted_digest}
