"""Historical trend snapshots replayed from the logs, and ranking changes between them."""
