"""Graph analytics over queries, words and items."""
