"""Synthetic training data to bootstrap the PII model when no annotated text is available.

Values are generated from templates and inserted into sentences. Similar values in non-PII contexts
serve as hard negatives, so the model must use both format and context. No value comes from a real
person.
"""

import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.columns import array_literal, record
from trendloom.llm.pii_patterns import (
    CANDIDATE_GENERATORS,
    NON_PII_CUES,
    UNITS,
    luhn_remainder,
)


class _TemplateFamily(NamedTuple):
    """Value templates: ``#`` is a digit, ``%`` a hex digit, ``?`` a letter, ``!`` a check digit."""

    kind: str
    evident: Sequence[str]
    ambiguous: Sequence[str] = ()


_ALPHABETS = {"#": string.digits, "%": "0123456789abcdef", "?": string.ascii_lowercase}
# ``evident`` templates are PII unless the context says otherwise; ``ambiguous`` ones are PII only
# after a cue word.
_TEMPLATE_FAMILIES = (
    _TemplateFamily(
        "email",
        [
            "????? [at] ?????? [dot] com",
            "???.?????(at)????.org",
            "?????## at ????? dot net",
        ],
        ["?????? at ???????.com", "???? at ????.??"],
    ),
    _TemplateFamily(
        "ip",
        [
            "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
            "2001:db8::%%%%:%%%",
            "1##[.]##[.]1##[.]#",
        ],
    ),
    _TemplateFamily(
        "card",
        [
            "4##############!",
            "37############!",
            "37## ###### ####!",
            "5###.####.####.###!",
        ],
        ["4###########!", "#### #### #### ####"],
    ),
    _TemplateFamily(
        "phone",
        ["(###) ###-####", "###-###-####", "+# (###) ###-####", "+## ## #### ####"],
        ["##########", "0## #######", "###-####", "0# ## ## ## ##", "###.###.####"],
    ),
    _TemplateFamily("national_id", ["###-##-####"], ["#########", "### ## ####"]),
    _TemplateFamily(
        "bank_account", ["DE## #### #### #### #### ##", "FR#########################"]
    ),
    _TemplateFamily("birth_date", [], ["1#/0#/19##", "2#.0#.19##", "19##-0#-1#"]),
    _TemplateFamily(
        "address", ["### M???? Street", "## O?? H??? Road", "#### P?????? Ave"]
    ),
)
_NON_PII_TEMPLATES = (
    "1#:3#:4#",
    "###.###.###.###",
    "#.#######",
    "19##-20##",
    "978-#-####-####-#",
)
_NEUTRAL_CONTEXTS = (
    "{}",
    "and then {} as before",
    "It was {}.",
    "see {} for more",
    "voir {} et la suite",
)


def random_choice(options: Column, *seed: Column) -> Column:
    """Select an array element deterministically by hashing ``seed``."""
    return options[F.pmod(F.xxhash64(*seed), F.size(options)).cast("int")]


def fill_template(
    template: Column, alphabets: Mapping[str, str], seed: Column
) -> Column:
    """Replace each placeholder in ``template`` with a character sampled from its alphabet."""

    def fill_placeholder(char: Column, position: Column) -> Column:
        replacements = (
            F.when(
                char == placeholder,
                random_choice(array_literal(list(alphabet), "string"), seed, position),
            )
            for placeholder, alphabet in alphabets.items()
        )
        return F.coalesce(*replacements, char)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def generate_synthetic_examples(
    spark: SparkSession, size: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and PII ``spans`` in the schema that ``fit_pii_model`` expects."""
    cases = array_literal(
        _build_template_cases(),
        "struct<kind:string, shapes:array<string>, sentences:array<string>>",
    )
    row_seed = F.xxhash64("id", F.lit(seed))
    case = F.col("case")
    samples = (
        spark.range(size, numPartitions=1)
        .withColumn("case", random_choice(cases, row_seed))
        .select(
            "case.kind",
            fill_template(
                random_choice(case["shapes"], row_seed, F.lit("shape")),
                _ALPHABETS,
                row_seed,
            ).alias("value"),
            random_choice(case["sentences"], row_seed, F.lit("sentence")).alias(
                "sentence"
            ),
        )
    )
    check_digit = (10 - luhn_remainder(F.translate("value", "!", "0"))) % 10
    value = F.replace(F.col("value"), F.lit("!"), check_digit.cast("string"))
    start = F.instr("sentence", "{}") - 1
    span = record(kind=F.col("kind"), start=start, end=start + F.length("value"))
    return samples.select(
        F.replace(F.col("sentence"), F.lit("{}"), value).alias("text"),
        F.filter(F.array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )


def _build_template_cases() -> list[dict]:
    """Pair value templates with context sentences and their PII kind (``None`` for negatives)."""

    def build_cue_contexts(cues: str) -> list[str]:
        words = cues.replace("?", "").split("|")
        sentence_formats = (
            "{}: {{}}",
            "My {} is {{}}, thanks.",
            "the {} {{}} was noted",
        )
        return [fmt.format(word) for word in words for fmt in sentence_formats]

    pii_contexts = {
        generator.kind: build_cue_contexts(generator.cues)
        for generator in CANDIDATE_GENERATORS
    }
    non_pii_contexts = build_cue_contexts(NON_PII_CUES) + [
        f"about {{}} {unit}" for unit in UNITS.split("|")
    ]
    cases = [
        (None, _NON_PII_TEMPLATES, _NEUTRAL_CONTEXTS),
        (None, _NON_PII_TEMPLATES, non_pii_contexts),
    ]
    for kind, unambiguous, ambiguous in _TEMPLATE_FAMILIES:
        numeric_templates = [
            template for template in (*unambiguous, *ambiguous) if "?" not in template
        ]
        cases += [
            (kind, [*unambiguous, *ambiguous], pii_contexts[kind]),
            (kind, unambiguous, _NEUTRAL_CONTEXTS),
            (None, ambiguous, _NEUTRAL_CONTEXTS),
            (None, numeric_templates, non_pii_contexts),
        ]
    return [
        dict(zip(("kind", "shapes", "sentences"), case)) for case in cases if case[1]
    ]
