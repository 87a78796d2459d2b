-- Adds the digest text to each row of a relation `shown`.
SELECT *, format(
    E'{}. *{}*\n    • Engagement: *{:.2f}%*\n    • 🔎 {:,} | 🔗 {:,} | 🩶 {:,} | 👥 {:,}\n\n',
    rank, ngram, 100 * normalized_score,
    num_search_query_events, num_click_out_events, num_save_events, num_converting_users
) AS entry
FROM shown
