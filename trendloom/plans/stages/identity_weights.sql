SELECT search_id, engagement_weight FROM ${search_identities}
