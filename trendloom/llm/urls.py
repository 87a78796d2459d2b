"""URL filtering by host and path rules, and by a blocklist of any size."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.bloom import MAX_BLOCKS, BloomFilter
from trendloom.llm.columns import record, text_or_empty, unique_column_name
from trendloom.operators.joins import skew_join
from trendloom.sources.scratch import checkpoint

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking query parameters that do not affect page content.
_TRACKING_PARAM = r"^(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)(?:=|$)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a ``path`` prefix on a lower-case host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lower-case A-Z."""
    host = F.regexp_extract(url, _HOST_PATH_QUERY, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_PATH_QUERY, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, credentials, ``www.``, a default port, trailing slashes, an index file,
    tracking parameters and the fragment, and sorts the remaining parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$", "")
    collapsed_path = F.regexp_replace(url_path(url), "//+", "/")
    path = F.regexp_replace(collapsed_path, r"/(?:index\.html?)?$", "")
    parameters = F.filter(
        F.split(F.regexp_extract(url, _HOST_PATH_QUERY, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` based on each row's ``url``.

    The longest matching rule applies, with ties going to the first. If no rule matches, a page is
    blocked when its canonical URL equals that of a ``url`` in ``blocklist``. A null URL, or one
    without ``://``, has an empty host and path and is allowed; such blocklist entries are ignored.
    Duplicate pages are each classified, and the blocklist is deduplicated.
    """
    url = text_or_empty("url")
    annotated = _mark_listed(pages, blocklist, max_blocks).withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    fallback = F.when(F.col("is_listed"), "block").otherwise("allow")
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    decision = F.coalesce(
        *map(_evaluate_rule, sorted_rules),
        record(rule=F.lit(None).cast("string"), verdict=fallback),
    )
    return annotated.withColumns(
        {"rule": decision["rule"], "verdict": decision["verdict"]}
    )


def _evaluate_rule(rule: Rule) -> Column:
    matches_host = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    matches_rule = matches_host & F.col("path").startswith(rule.path)
    return F.when(
        matches_rule, record(rule=F.lit(str(rule)), verdict=F.lit(rule.verdict))
    )


def _mark_listed(pages: DataFrame, blocklist: DataFrame, max_blocks: int) -> DataFrame:
    """Add ``is_listed``, shuffling and joining only pages that pass the blocklist's Bloom filter."""
    join_key = unique_column_name(pages, "canonical_url")
    entries = checkpoint(
        blocklist.select(canonical_url(F.col("url")).alias(join_key))
        .dropna()
        .distinct()
    )
    bloom = BloomFilter.of(entries, F.col(join_key), max_blocks=max_blocks)
    keyed_pages = pages.drop("is_listed").withColumn(
        join_key, canonical_url(F.col("url"))
    )
    candidates, unlisted = bloom.split(keyed_pages, F.col(join_key))
    lookup = entries.withColumn("is_listed", F.lit(True)).hint("shuffle_hash")
    return (
        skew_join(candidates, lookup, [join_key], "left")
        .unionByName(unlisted, allowMissingColumns=True)
        .withColumn("is_listed", F.col("is_listed").isNotNull())
        .drop(join_key)
    )
