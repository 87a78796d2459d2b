"""Toxicity scoring based on clauses matched by the abuse grammar."""

import math
from collections import Counter
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trendloom.llm.abuse_grammar import (
    SEED_LEXICON,
    Lexicon,
    find_abusive_clauses,
    tokenize_clause,
)
from trendloom.llm.columns import let, record, text_or_empty
from trendloom.sources.scratch import temporary

THRESHOLD = 0.3
STEM_LENGTHS = range(3, 9)
# Number of matched insults needed to cover a toxic example during stem selection.
_INSULTS_TO_EXPLAIN = 2
_STEEPNESS = 4
# Calibration search grid, defaults first. A negated or reported insult stays below the threshold
# for every combination.
_MIDPOINTS = (2.0, 0.75, 1.0, 1.25, 1.5, 3.0, 5.0)
_DEVIATIONS = (0.0, 1.0, 2.0, 3.0, 4.0)
# (intercept, slope) pairs. A passage's allowance is the minimum of intercept + slope * expected
# false match weight. The lines are tangent to the curve eight standard deviations above that
# expectation. The margin is wide because a long text has many passages in which false matches can
# cluster by chance.
_PASSAGE_ALLOWANCES = ((2.0, 9.0), (4.0, 5.0), (8.0, 3.0), (16.0, 2.0), (32.0, 1.5))


@dataclass(frozen=True)
class ToxicityModel:
    """Grammar vocabulary and the calibration that maps a text's total clause weight to a score.

    A weight of ``midpoint`` scores 0.5. Learned stems also match ``innocent_rate`` harmless words
    per thousand characters, so that expected weight plus ``deviations`` standard deviations is
    subtracted. Lexicon matches are never discounted. The worst passage sets a lower bound on the
    score, so surrounding clean text cannot dilute it.

    The unfitted model rejects a threat, a targeted insult or two untargeted insults, but not a
    single untargeted one.
    """

    lexicon: Lexicon = field(default_factory=lambda: SEED_LEXICON)
    insult_stems: tuple[str, ...] = ()
    midpoint: float = _MIDPOINTS[0]
    innocent_rate: float = 0.0
    deviations: float = _DEVIATIONS[0]

    def clauses(self) -> Column:
        """Return the clauses of ``text`` that match the abuse grammar."""
        return find_abusive_clauses(F.col("text"), self.lexicon, self.insult_stems)

    def score(self, clauses: Column) -> Column:
        """Compute the toxicity score of ``text`` from its matched clauses."""
        lower_bound, excess, stddev = _weight_statistics(
            clauses, F.length(text_or_empty()), self.innocent_rate
        )
        adjusted_weight = F.greatest(lower_bound, excess - self.deviations * stddev)
        return _saturate(adjusted_weight / self.midpoint)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``toxic_clauses`` and ``toxicity`` (0 to 1) for each full ``text``, without a shuffle.

    Null or empty text scores 0. The score depends only on the text, so duplicates score the same.
    """
    matched = docs.withColumn("toxic_clauses", model.clauses())
    return matched.withColumn("toxicity", model.score(F.col("toxic_clauses")))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Rows without text are kept."""
    return docs.where(let(model.clauses(), model.score) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Lexicon = SEED_LEXICON,
    max_examples: int = 10_000,
    min_precision: float = 0.6,
) -> ToxicityModel:
    """Learn insult stems missing from the lexicon and calibrate the model on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Nulls are skipped, and an id with conflicting
    labels is treated as toxic. Training samples the ``max_examples`` labelled ids with the lowest
    hashes. At least ``min_precision`` of a stem's matches must be in toxic examples. Without
    labels, the model is returned unfitted.
    """
    with temporary(_build_training_examples(docs, labels, max_examples)) as examples:
        model = ToxicityModel(lexicon)
        unmatched = _unmatched_toxic_examples(examples, model, min_precision)
        return _calibrate_model(
            replace(model, insult_stems=_select_covering_stems(unmatched)), examples
        )


def _weight_statistics(
    clauses: Column, length: Column, rate: float
) -> tuple[Column, Column, Column]:
    """Return the weight's lower bound, its excess over expectation and the standard deviation.

    The lower bound applies regardless of text length.
    """
    weight, lexicon_weight = (
        F.aggregate(clauses[name], F.lit(0.0), lambda acc, x: acc + x)
        for name in ("weight", "listed_weight")
    )
    expected = rate * length / 1000
    return (
        lexicon_weight + _max_passage_excess(clauses, rate),
        weight - expected,
        F.sqrt(expected),
    )


def _max_passage_excess(clauses: Column, rate: float) -> Column:
    """Return the largest amount by which a passage's learned-stem weight exceeds its allowance.

    A clause's weight is split across its stems, so passages are also found in unpunctuated text.
    """

    def get_stem_hits(clause: Column) -> Column:
        share = (clause["weight"] - clause["listed_weight"]) / F.size(
            clause["stem_starts"]
        )
        return F.transform(
            clause["stem_starts"], lambda start: record(start=start, weight=share)
        )

    def compute_excess(allowance: Column) -> Column:
        def extend_passage(passage: Column, hit: Column) -> Column:
            discount = allowance[1] * rate * (hit["start"] - passage["end"]) / 1000
            weight = (
                F.greatest(passage["weight"] - discount, F.lit(0.0)) + hit["weight"]
            )
            return record(
                end=hit["start"],
                weight=weight,
                most=F.greatest(passage["most"], weight),
            )

        hits = F.flatten(F.transform(clauses, get_stem_hits))
        initial = record(end=F.lit(0), weight=F.lit(0.0), most=F.lit(0.0))
        return F.greatest(
            F.aggregate(hits, initial, extend_passage)["most"] - allowance[0],
            F.lit(0.0),
        )

    return F.array_max(
        F.transform(F.lit([*map(list, _PASSAGE_ALLOWANCES)]), compute_excess)
    )


def _saturate(ratio: Column | np.ndarray) -> Column | np.ndarray:
    return 1 - 1 / (1 + ratio**_STEEPNESS)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts with their distinct ``words``, one per near-duplicate ``family``.

    Duplicates would make all their words look toxic. Texts are deduplicated on the minimum hash of
    their long words, which most near duplicates share.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    long_words = F.filter("words", lambda word: F.length(word) > STEM_LENGTHS[-1])
    min_hash = F.array_min(F.transform(long_words, lambda word: F.xxhash64(word)))
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("words", F.array_distinct(tokenize_clause(F.lower("text"))))
        .groupBy("is_toxic", F.coalesce(min_hash, F.xxhash64("text")).alias("family"))
        .agg(F.max(F.struct("text", "words")).alias("example"))
        .select("is_toxic", "family", "example.*")
    )


def _unmatched_toxic_examples(
    examples: DataFrame, model: ToxicityModel, min_precision: float
) -> list[Row]:
    """Collect the predictive ``stems`` and ``length`` of toxic examples with no matched clauses."""

    def with_stems(df: DataFrame) -> DataFrame:
        return (
            df.select("is_toxic", "family", F.size("words").alias("length"), "words")
            .withColumn("word", F.explode("words"))
            .withColumn("letters", F.explode(F.lit(list(STEM_LENGTHS))))
            .where(F.col("letters") <= F.length("word"))
            .withColumn("stem", F.left("word", "letters"))
        )

    predictive_stems = (
        with_stems(examples)
        .groupBy("stem")
        .agg((F.count_if("is_toxic") / (F.count("*") + 1)).alias("precision"))
        .where(F.col("precision") >= min_precision)
    )
    return (
        with_stems(examples.where(F.col("is_toxic") & (F.size(model.clauses()) == 0)))
        .groupBy("family", "length", "stem")
        .agg(F.count("*").alias("forms"))
        .join(predictive_stems, "stem")
        .groupBy("family", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("stem", "forms", "precision"))).alias(
                "stems"
            )
        )
        .collect()
    )


def _select_covering_stems(examples: list[Row]) -> tuple[str, ...]:
    """Select a small set of stems by greedy set cover over the examples.

    A stem must have multiple word forms in multiple examples. Words that merely co-occur with
    insults add no coverage, so they are not selected. Long texts contain rare stems by chance, so
    denser usage scores higher. Ties go to the longest stem, which is least likely to match a
    harmless word.
    """
    inflected_counts = Counter(
        s.stem for row in examples for s in row.stems if s.forms > 1
    )
    candidates = {stem for stem, count in inflected_counts.items() if count > 1}
    uncovered = [(example, _INSULTS_TO_EXPLAIN) for example in sorted(examples)]
    selected = []
    while True:
        scores, coverage = Counter(), Counter()
        for example, needed in uncovered:
            for stem, forms, precision in example.stems:
                coverage[stem] += min(forms, needed)
                scores[stem] += (
                    min(forms, needed) * precision * math.sqrt(forms / example.length)
                )
        if not (
            eligible := [
                stem for stem in candidates if coverage[stem] >= _INSULTS_TO_EXPLAIN
            ]
        ):
            return tuple(sorted(selected))
        best = max(eligible, key=lambda stem: (scores[stem], len(stem), stem))
        selected.append(best)
        candidates = {
            s for s in candidates if not s.startswith(best) and not best.startswith(s)
        }
        uncovered = [
            (example, remaining)
            for example, needed in uncovered
            if (
                remaining := needed
                - sum(s.forms for s in example.stems if s.stem == best)
            )
            > 0
        ]


def _estimate_false_match_rate(clean_examples: DataFrame) -> float:
    """Estimate false stem matches per thousand characters from the gaps before matches.

    Texts in other languages inflate the gap before the first match, so the gap between the first
    and second is measured too. A mislabelled text contributes at most one match to each estimate,
    however toxic it is.
    """
    starts = F.flatten(F.col("clauses.stem_starts"))
    first, second = F.get(starts, 0), F.get(starts, 1)
    rates = (
        F.try_divide(
            1000 * (F.count(end) - 1), F.sum(F.coalesce(end, "length") - start)
        )
        for start, end in ((0, first), (first, second))
    )
    return clean_examples.select(F.greatest(*rates, F.lit(0.0))).first()[0]


def _calibrate_model(
    model: ToxicityModel, examples: DataFrame, label_noise: float = 0.02
) -> ToxicityModel:
    """Calibrate the model by maximum-likelihood grid search, allowing for label noise."""
    columns = F.length("text").alias("length"), model.clauses().alias("clauses")
    with temporary(examples.select("is_toxic", *columns)) as matched:
        rate = _estimate_false_match_rate(matched.where(~F.col("is_toxic")))
        weight_stats = _weight_statistics(F.col("clauses"), F.col("length"), rate)
        rows = matched.select("is_toxic", *weight_stats).collect()
    is_toxic, lower_bound, excess, stddev = (
        np.array(sorted(rows), float).reshape(-1, 4).T
    )

    def log_likelihood(calibration: tuple[float, float]) -> float:
        midpoint, deviations = calibration
        score = _saturate(
            np.maximum(lower_bound, excess - deviations * stddev) / midpoint
        )
        return np.log(label_noise + np.where(is_toxic, score, 1 - score)).sum()

    midpoint, deviations = max(product(_MIDPOINTS, _DEVIATIONS), key=log_likelihood)
    return replace(model, midpoint=midpoint, innocent_rate=rate, deviations=deviations)
