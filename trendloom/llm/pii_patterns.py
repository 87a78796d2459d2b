"""PII regexes: deterministic rules and high-recall candidate patterns scored by a model."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DeterministicPattern:
    """A pattern whose matches are PII if they pass ``check``, regardless of context."""

    kind: str
    pattern: str
    check: Callable[[Column], Column]


@dataclass(frozen=True)
class CandidateGenerator:
    """A pattern for possible PII. ``cues`` matches words that commonly precede this kind."""

    kind: str
    pattern: str
    cues: str


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of a string's digits modulo 10, which is 0 for a valid card number."""
    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        reversed_digits, lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10)


def _digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(extract_digits(value)).between(min_digits, max_digits)


_IPV4_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid deep recursion on very long runs of letters or digits.
DETERMINISTIC_PATTERNS = (
    DeterministicPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    DeterministicPattern(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}$"),
    ),
    DeterministicPattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: _digit_count_between(value, 16, 19)
        & (luhn_remainder(value) == 0),
    ),
    DeterministicPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _digit_count_between(value, 8, 15),
    ),
)


def _with_alnum_boundaries(pattern: str) -> str:
    return rf"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_STREET = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z]{{2,}}+)++",
        "e?-?mail|contact|write|reach",
    ),
    CandidateGenerator(
        "ip",
        _with_alnum_boundaries(
            r"(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}|\d{1,3}(?:\[\.\]\d{1,3}){3}"
        ),
        "ip|ipv6|host|client|address",
    ),
    CandidateGenerator(
        "card",
        _with_alnum_boundaries(r"\d{13,19}|\d{4}(?:[ .-]\d{4,6}){2,3}"),
        "card|visa|amex|mastercard|karte|carte|tarjeta",
    ),
    CandidateGenerator(
        "phone",
        _with_alnum_boundaries(r"[+(]?\d(?:[ ().-]{0,2}\d){6,14}"),
        "call|phone|tel|mobile|fax|telefon|téléphone|teléfono",
    ),
    CandidateGenerator(
        "national_id",
        _with_alnum_boundaries(r"\d{3}[ -]?\d{2}[ -]?\d{4}"),
        "ssn|social security|passport|taxpayer",
    ),
    CandidateGenerator(
        "bank_account",
        _with_alnum_boundaries(r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
        "iban|account|transfer|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "birth_date",
        _with_alnum_boundaries(r"\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}-\d{2}-\d{2}"),
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    CandidateGenerator(
        "address",
        _with_alnum_boundaries(rf"\d{{1,5}}(?: [A-Z][a-z]++){{1,3}} {_STREET}"),
        "lives|address|ship|deliver|home",
    ),
)

KINDS = tuple(generator.kind for generator in CANDIDATE_GENERATORS)
# Cheap prefilter: every match of the patterns above also contains a match for this one.
PREFILTER_PATTERN = rf"[0-9@\[(]| at [A-Za-z-]++(?: dot |\.)[A-Za-z]"
# Negative context: words that precede non-personal identifiers, and units that follow quantities.
NON_PII_CUES = (
    "order|invoice|isbn|serial|sku|part|tracking|version|build|ticket|total|released"
)
UNITS = "bytes|km|kg|ms|usd|eur|dollars|euros|people|views|units"
