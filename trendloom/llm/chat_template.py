"""Render canonical turns as training text with a loss mask, and parse both back."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.chat_layouts import LAYOUTS, Layout, with_canonical_turns
from trendloom.llm.columns import let, record, scan, unique_column_name


@dataclass(frozen=True)
class Template:
    """Chat template that renders each turn as ``start``, role, ``body``, text and ``end``.

    Backslashes and markers in roles and texts are escaped as a backslash followed by a digit. This
    prevents content from injecting a turn and is fully reversible.
    """

    start: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = {self.start, self.body, self.end}
        # Markers of this form cannot overlap or appear across the boundary of a text and a marker.
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError("the three markers must differ and have the form <name>")

    def escape(self, text: Column) -> Column:
        """Replace backslashes and markers with escape sequences."""
        for reserved, escaped in self._codes():
            text = F.replace(text, F.lit(reserved), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the backslashes and markers replaced by ``escape``."""
        for reserved, escaped in reversed(self._codes()):
            text = F.replace(text, F.lit(escaped), F.lit(reserved))
        return text

    def render(self, turns: Column) -> Column:
        """Return a struct of ``formatted`` text and ``loss_spans`` for the trained roles' texts."""

        def build_segment(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), self.escape(turn["role"]), F.lit(self.body)
            )
            is_trained = turn["role"].isin(*self.trained_roles)
            return record(
                head=header, text=self.escape(turn["text"]), is_trained=is_trained
            )

        def render_segment(segment: Column) -> Column:
            return F.concat(segment["head"], segment["text"], F.lit(self.end))

        def get_loss_span(segment: Column, offset: Column) -> Column:
            start = offset + F.length(segment["head"])
            span = record(start=start, end=start + F.length(segment["text"]))
            return F.when(segment["is_trained"], span)

        def assemble(segments: Column) -> Column:
            lengths = F.transform(
                segments, lambda segment: F.length(render_segment(segment))
            )
            spans = F.zip_with(
                segments, scan(lengths, F.lit(0), operator.add), get_loss_span
            )
            formatted = F.array_join(F.transform(segments, render_segment), "")
            return record(formatted=formatted, loss_spans=F.array_compact(spans))

        return let(F.transform(turns, build_segment), assemble)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(rendered: Column) -> Column:
            header = F.substring_index(rendered, self.body, 1)
            role = F.substring_index(header, self.start, -1)
            text = F.substring_index(rendered, self.body, -1)
            return record(role=self.unescape(role), text=self.unescape(text))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, concatenated in order and unescaped."""

        def extract_spans(chars: Column) -> Column:
            slices = F.transform(
                loss_spans,
                lambda s: F.slice(chars, s["start"] + 1, s["end"] - s["start"]),
            )
            return F.array_join(F.flatten(slices), "")

        return self.unescape(let(F.split(formatted, ""), extract_spans))

    def _codes(self) -> list[tuple[str, str]]:
        reserved_strings = ("\\", self.start, self.body, self.end)
        return [
            (reserved, f"\\{digit}") for digit, reserved in enumerate(reserved_strings)
        ]


def format_chats(
    records: DataFrame,
    template: Template = Template(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add ``formatted`` text and ``loss_spans`` to the output of ``with_canonical_turns``.

    Each span has a ``start`` and an exclusive ``end`` in code points; empty text has an empty span.
    Both columns are null for unparseable records, including those over Spark's 128 MiB variant
    limit; ``Template.render`` accepts turns directly, without parsing. Text is never truncated,
    and duplicate rows are preserved.
    """
    rendered_col = unique_column_name(records, "rendered")
    return (
        with_canonical_turns(records, layouts)
        .withColumn(rendered_col, template.render(F.col("turns")))
        .withColumns(
            {name: F.col(rendered_col)[name] for name in ("formatted", "loss_spans")}
        )
        .drop(rendered_col)
    )
