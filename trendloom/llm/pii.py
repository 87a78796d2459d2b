"""Detect and redact personally identifiable information (PII).

Validated email addresses, IP addresses, card numbers and international phone numbers are always
detected. High-recall patterns generate additional candidate spans, which may overlap.
Gradient-boosted trees score each candidate on its format and context, and the calibrated score is
compared with a per-kind threshold. Detection runs within each row, so it needs no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm import pii_patterns as patterns
from trendloom.llm.columns import find_matches, let, record, scan
from trendloom.llm.trees import TreeEnsemble, feature_array
from trendloom.sources.scratch import checkpoint

_SPANS_TYPE = "array<struct<kind:string, start:int, end:int, probability:double, is_certain:boolean>>"


@dataclass(frozen=True)
class PiiModel:
    """A tree ensemble with its Platt scaling parameters and per-kind probability thresholds."""

    trees: TreeEnsemble
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def fit_pii_model(
    annotated_docs: DataFrame,
    max_examples: int = 50_000,
    min_precision: float = 0.98,
    num_trees: int = 12,
    max_depth: int = 6,
) -> PiiModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start`` and ``end``).

    A candidate is positive if it matches a span exactly. Training uses the ``max_examples``
    candidates with the lowest hashes, and both classes must be present. A quarter of the texts is
    held out to calibrate probabilities and find each kind's lowest threshold that meets
    ``min_precision``.
    """
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        has_same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return has_same_offsets & (span["kind"] == candidate["kind"])

    examples = checkpoint(
        annotated_docs.select(
            "text",
            "spans",
            F.explode(_find_candidates(F.col("text"))).alias("candidate"),
        )
        .orderBy(F.xxhash64("text", "candidate"))
        .limit(max_examples)
        .select(
            "candidate.kind",
            _extract_features(candidate).alias("features"),
            F.exists("spans", matches_candidate).eqNullSafe(True).alias("label"),
            (F.crc32("text") % 4 == 0).alias("is_set_aside"),
        )
    )
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    )
    trees = TreeEnsemble.fit(classifier, examples.where(~F.col("is_set_aside")))

    margin = trees.total(F.col("features"))
    calibration_rows = (
        examples.where("is_set_aside").select("kind", margin, "label").collect()
    )
    kinds, margins, labels = (
        np.array([row[i] for row in calibration_rows]) for i in range(3)
    )
    slope, intercept = _fit_sigmoid(margins, labels)
    probabilities = 1 / (1 + np.exp(-slope * margins - intercept))
    thresholds = {
        kind: _lowest_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in patterns.KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Scan each ``text`` in full and add its ``pii_spans``, sorted by start offset.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``
    and ``is_certain``. Deterministic matches are always kept, even if different kinds overlap. A
    predicted span is kept only if it extends past all earlier spans; for identical offsets, the
    higher probability wins. Null or empty text has no spans, and duplicate rows get the same spans.
    """
    return docs.withColumn("pii_spans", _detect_spans(F.col("text"), model))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and take the first span's tag. Null text and text without spans
    are unchanged.
    """
    text = F.col("text")
    redacted = let(
        _detect_spans(text, model),
        lambda spans: F.when(
            F.size(spans) > 0, _replace_spans_with_tags(text, spans)
        ).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def _find_candidates(text: Column) -> Column:
    def generate_candidates(generator: patterns.CandidateGenerator) -> Column:
        def annotate_match(match: Column) -> Column:
            has_cue = match["before"].rlike(_preceding_cue_pattern(generator.cues))
            return match.withField("kind", F.lit(generator.kind)).withField(
                "has_cue", has_cue
            )

        return F.transform(find_matches(text, generator.pattern), annotate_match)

    return F.concat(*map(generate_candidates, patterns.CANDIDATE_GENERATORS))


def _preceding_cue_pattern(cues: str) -> str:
    return rf"(?iU)\b(?:{cues})\b[^\n]{{0,20}}\z"


def _extract_features(candidate: Column) -> Column:
    value = candidate["value"]
    count_patterns = (
        "[0-9]",
        "[A-Za-z]",
        "[0-9]+",
        " ",
        r"\.",
        "-",
        "[:/]",
        r"[\[(]| dot ",
    )
    return feature_array(
        *(candidate["kind"] == kind for kind in patterns.KINDS),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns),
        value.startswith("+"),
        (candidate["kind"] == "card") & (patterns.luhn_remainder(value) == 0),
        candidate["has_cue"],
        candidate["before"].rlike(_preceding_cue_pattern(patterns.NON_PII_CUES)),
        candidate["after"].rlike(rf"(?i)^ ?(?:{patterns.UNITS})\b"),
    )


def _detect_spans(text: Column, model: PiiModel) -> Column:
    def build_span(
        match: Column, kind: Column, probability: Column, is_certain: bool
    ) -> Column:
        offsets = {"start": match["start"], "end": match["end"]}
        return record(
            kind=kind, **offsets, probability=probability, is_certain=F.lit(is_certain)
        )

    def find_rule_spans(rule: patterns.DeterministicPattern) -> Column:
        valid_matches = F.filter(
            find_matches(text, rule.pattern), lambda match: rule.check(match["value"])
        )
        return F.transform(
            valid_matches,
            lambda match: build_span(match, F.lit(rule.kind), F.lit(1.0), True),
        )

    def score_candidate(candidate: Column) -> Column:
        logit = (
            model.slope * model.trees.total(_extract_features(candidate))
            + model.intercept
        )
        return build_span(candidate, candidate["kind"], 1 / (1 + F.exp(-logit)), False)

    thresholds = F.create_map(
        *(F.lit(item) for pair in model.thresholds.items() for item in pair)
    )
    predicted_spans = F.filter(
        F.transform(_find_candidates(text), score_candidate),
        lambda span: span["probability"] >= thresholds[span["kind"]],
    )
    spans = _drop_covered_spans(
        F.concat(
            *map(find_rule_spans, patterns.DETERMINISTIC_PATTERNS), predicted_spans
        )
    )
    return F.when(text.rlike(patterns.PREFILTER_PATTERN), spans).otherwise(
        F.array().cast(_SPANS_TYPE)
    )


def _drop_covered_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = F.struct(
            span["start"], -span["end"], ~span["is_certain"], -span["probability"]
        )
        return record(order=sort_key, span=span)

    def drop_covered(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s["is_certain"] | (s["end"] > max_ends[i])
            ),
        )

    return let(F.sort_array(F.transform(spans, with_sort_key))["span"], drop_covered)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of each span's predecessors, then the overall maximum."""
    return scan(spans["end"], F.lit(0), F.greatest)


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    def redact(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_prefix_and_tag(span: Column, i: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            is_disjoint = span["start"] >= max_ends[i]
            return F.when(
                is_disjoint, F.concat(slice_text(max_ends[i], span["start"]), tag)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(spans, render_prefix_and_tag), ""), suffix
        )

    # An array slice costs only its own length, whereas each substring call rescans the text.
    return let(
        F.split(text, ""),
        lambda chars: let(_running_max_end(spans), lambda ends: redact(chars, ends)),
    )


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method, regularised towards the default GBT sigmoid."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([2.0, 0.0])
    weights = np.zeros(2)
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        gradient = inputs.T @ (probabilities - labels) + weights - prior
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])


def _lowest_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold in 0.50, 0.51, ... that meets ``min_precision``, or else 1.0."""
    for percent in range(50, 100):
        accepted_labels = labels[probabilities >= percent / 100]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return percent / 100
    return 1.0
