"""Compute trending search phrases from search and conversion logs with Apache Spark."""

from trendloom.operators.trends import trending_ngrams
from trendloom.settings import TrendSettings
from trendloom.sources.logs import Logs, read_logs

__all__ = ["Logs", "TrendSettings", "read_logs", "trending_ngrams"]
