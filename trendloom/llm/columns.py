"""Column expressions shared by the corpus operators."""

import json
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CONTEXT_CHARS = 40
_SCAN_CHUNK = 256


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(col_name, F.lit(""))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length, passing its values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def record(**fields: Column) -> Column:
    """Build a struct from the named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan: ``initial``, followed by the running aggregate after each value.

    Values are processed in chunks because appending to an array copies it.
    """

    def append(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(step(F.element_at(acc, -1), value)))

    def scan_chunks(items: Column) -> Column:
        def append_chunk(acc: Column, start: Column) -> Column:
            chunk = F.aggregate(
                F.slice(items, start, _SCAN_CHUNK), F.slice(acc, -1, 1), append
            )
            return F.concat(acc, F.slice(chunk, 2, _SCAN_CHUNK))

        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_CHUNK)
        )
        return F.aggregate(chunk_starts, F.array(initial), append_chunk)

    return let(values, scan_chunks)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches. ``pattern`` must not match an empty string.

    Each match has a zero-based ``start`` and exclusive ``end`` in code points, its ``value``, and
    ``before`` and ``after`` context that stops at adjacent matches. Offsets are derived from the
    lengths of the gaps between matches to avoid rescanning the text for each one.
    """

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            scan(strides, F.lit(0), operator.add),
            lambda ends: F.transform(
                matches,
                lambda value, i: record(
                    start=ends[i + 1] - F.length(value),
                    end=ends[i + 1],
                    value=value,
                    before=F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS),
                    after=F.substring(gaps[i + 1], 1, CONTEXT_CHARS),
                ),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(matches, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
