SELECT * EXCLUDE (engagement_weight) FROM ${search_identities}
