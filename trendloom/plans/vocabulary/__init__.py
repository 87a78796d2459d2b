"""Vocabulary analyses for tuning tokenization and phrase extraction."""
