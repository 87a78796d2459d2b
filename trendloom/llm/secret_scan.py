"""Credential scanning: a broad regex finds candidates and a random forest removes false positives."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.columns import CONTEXT_CHARS, find_matches, record, text_or_empty
from trendloom.llm.trees import TreeEnsemble, feature_array
from trendloom.sources.scratch import checkpoint

_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,32}-----)?"
_ASSIGNED_VALUE = r"""(?<=[=:]\x20?["']?)[^\s"',;@=:/][^\s"',;@]{5,}+"""
_LONG_TOKEN = r"(?<![\w+/-])(?=[\w+/-]+?[0-9A-Z])[\w+/-]{16,}+"
CANDIDATE_PATTERN = f"{_PRIVATE_KEY}|{_ASSIGNED_VALUE}|{_LONG_TOKEN}"
# Cheap prefilter: every candidate contains or follows a match for this pattern.
_PREFILTER_PATTERN = r"[0-9=:]|[\w+/-][A-Z]"

# Words that are common in identifiers and placeholders but unlikely in random keys.
DICTIONARY = """
    access account admin api app application auth base build cache change class client code config
    connection content context controller create data database default demo development dummy
    element enter environment error event example factory fake false field file format function
    handler here host index info insert instance item key list local login manager message method
    model name none null number object options page password path placeholder private production
    project provider public redacted replace request resource response sample secret server service
    session settings source string system table test text this time token true type update user
    value version with xxx your
    """.split()
_SECRET_NAME = (
    r"(?i)(?:pass(?:word|wd)?|pwd|secret|token|key|credentials?|auth\w*|bearer)\W*$"
)
_NON_SECRET_NAME = (
    r"(?i)(?:sha\d*|md5|hash|checksum|digest|commit|etag|version|id|integrity)\W*$"
)
# Match standalone words only: in a hostname like example.com they say nothing about a nearby key.
_PLACEHOLDER_CUE = r"(?i)\b(?:example|sample|dummy|fake|placeholder|replace)\b(?!\.\w)"
_PROVIDER_PREFIX = (
    r"^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk[-_]|xox[abprs]-|-----BEGIN)"
)
_SAMPLE_PATH = (
    r"(?i)(?:^|[/_.-])(?:tests?|examples?|samples?|fixtures?|docs?|mocks?)(?:$|[/_.-])"
)
_CONFIG_PATH = (
    r"(?i)\.env|config|settings|credentials|\.(?:ya?ml|ini|properties|toml|pem)$"
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: TreeEnsemble
    dictionary: Sequence[str]


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = 50_000,
    num_trees: int = 31,
    max_depth: int = 9,
) -> SecretModel:
    """Train on reviewed findings: ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    ``scan_secrets`` returns these columns, so its corrected output can be used for retraining.
    Training uses the ``max_examples`` findings with the lowest hashes. Rows with a null value or
    label are skipped, other nulls are treated as empty strings, and both classes must be present.
    """
    candidate_fields = {
        name: text_or_empty(name) for name in ("value", "before", "after")
    }
    features = _extract_features(
        record(**candidate_fields), text_or_empty("path"), dictionary
    )
    examples = checkpoint(
        findings.where(F.col("value").isNotNull() & F.col("is_secret").isNotNull())
        .orderBy(F.xxhash64(*candidate_fields, "path", "is_secret"))
        .limit(max_examples)
        .select(
            features.alias("features"),
            F.col("is_secret").cast("boolean").alias("label"),
        )
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    return SecretModel(TreeEnsemble.fit(classifier, examples), dictionary)


def scan_secrets(
    docs: DataFrame, model: SecretModel, path_col: str = "path", threshold: float = 0.5
) -> DataFrame:
    """Scan each ``text`` in full and return one row per candidate secret, without a shuffle.

    The output has ``doc_id``, ``path``, the ``start`` and exclusive ``end`` in code points, the
    ``value``, the context ``before`` and ``after`` it, ``score`` (the fraction of trees voting
    positive) and ``is_secret``. Null or empty text has no candidates, a null path is treated as
    empty, duplicate rows produce duplicate findings, and other columns are ignored.
    """
    text = F.when(F.col("text").rlike(_PREFILTER_PATTERN), F.col("text")).otherwise("")
    candidates = docs.select(
        "doc_id", text_or_empty(path_col).alias("path"), text.alias("text")
    ).select(
        "doc_id",
        "path",
        F.explode(find_matches(F.col("text"), CANDIDATE_PATTERN)).alias("candidate"),
    )
    votes = model.forest.total(
        _extract_features(F.col("candidate"), F.col("path"), model.dictionary)
    )
    score = (votes / len(model.forest.roots)).alias("score")
    scored_candidates = candidates.select("doc_id", "path", "candidate.*", score)
    return scored_candidates.withColumn("is_secret", F.col("score") >= threshold)


def _extract_features(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    value = candidate["value"]
    before = F.substring(candidate["before"], -CONTEXT_CHARS, CONTEXT_CHARS)
    after = F.substring(candidate["after"], 1, CONTEXT_CHARS)
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    return feature_array(
        length,
        # Character transition rates: letter/digit, case change, alphanumeric to symbol, and repeat.
        match_rate(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_rate(r"[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_rate(r"(.)(?=\1)"),
        match_rate(r"[0-9]"),
        match_rate(r"[A-Z]"),
        1 - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        value.rlike(_PROVIDER_PREFIX),
        path.rlike(_SAMPLE_PATH),
        path.rlike(_CONFIG_PATH),
        before.rlike(_SECRET_NAME),
        before.rlike(_NON_SECRET_NAME),
        before.rlike(r"://[^\s/]+:$") & after.startswith("@"),
        F.concat_ws(" ", before, after).rlike(_PLACEHOLDER_CUE),
    )
