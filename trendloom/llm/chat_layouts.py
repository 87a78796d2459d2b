"""Normalize chat records of different layouts into canonical ``role`` and ``text`` turns.

A record's schema fingerprint is the hash of its nested field paths. It selects the layout whose
declarative mapping parses the record, so one table may mix any number of layouts.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.columns import let, record, text_or_empty, unique_column_name

# Maximum string length for ``try_parse_json``. Only ``from_json`` allows a higher limit.
_DEFAULT_MAX_STRING = 20_000_000


@dataclass(frozen=True)
class Turn:
    """Maps the non-empty fields at ``paths``, joined by blank lines, to one turn with a fixed role.

    The turn is omitted if all of the fields are missing or null.
    """

    role: str
    paths: Sequence[str]

    def read(self, parsed: Column) -> Column:
        """Return a single-turn array, or an empty array if the turn is omitted."""
        parts = F.array_compact(
            F.array(*(_get_string(parsed, path) for path in self.paths))
        )
        turn = record(
            role=F.lit(self.role), text=F.array_join(F.array_remove(parts, ""), "\n\n")
        )
        return F.slice(F.array(turn), 1, F.size(parts))


@dataclass(frozen=True)
class Messages:
    """Maps each element of the array at ``path`` to a turn, normalizing roles with ``aliases``.

    If ``part`` is set, ``text`` names an array of objects whose ``part`` fields are concatenated.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> Sequence[str]:
        """The field paths that this mapping reads."""
        text_path = f"{self.text}[].{self.part}" if self.part else self.text
        return f"{self.path}[].{self.role}", f"{self.path}[].{text_path}"

    def read(self, parsed: Column) -> Column:
        """Return the turns in order. A missing role or text defaults to an empty string."""

        def parse_message(message: Column) -> Column:
            raw_role = _get_string(message, self.role)
            text = _get_string(message, self.text)
            if self.part:
                parts = F.transform(
                    _get_array(message, self.text), lambda p: _get_string(p, self.part)
                )
                text = F.coalesce(F.array_join(parts, ""), text)
            alias_cases = (
                F.when(raw_role == alias, role) for alias, role in self.aliases.items()
            )
            role = F.coalesce(*alias_cases, raw_role, F.lit(""))
            return record(role=role, text=F.coalesce(text, F.lit("")))

        return F.transform(_get_array(parsed, self.path), parse_message)


@dataclass(frozen=True)
class Layout:
    """A chat record format, defined by its ordered mappings and optional field paths."""

    name: str
    mappings: Sequence[Turn | Messages]
    optional: Sequence[str] = ("system",)

    def path_sets(self) -> Iterator[list[str]]:
        """Yield each valid combination of field paths for this layout as a sorted list."""
        required = {path for mapping in self.mappings for path in mapping.paths} - {
            *self.optional
        }
        for count in range(len(self.optional) + 1):
            for present in combinations(self.optional, count):
                yield sorted({*required, *present})


_SYSTEM = Turn("system", ["system"])
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout("messages", [_SYSTEM, Messages("messages", "role", "content")]),
    Layout(
        "message_parts",
        [_SYSTEM, Messages("messages", "role", "content", part="text")],
        optional=["system", "messages[].content"],
    ),
    Layout(
        "speakers",
        [_SYSTEM, Messages("conversations", "from", "value", aliases=_ROLE_ALIASES)],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
        optional=["system", "input"],
    ),
    Layout(
        "prompt", [_SYSTEM, Turn("user", ["prompt"]), Turn("assistant", ["completion"])]
    ),
    Layout(
        "question",
        [_SYSTEM, Turn("user", ["question.text"]), Turn("assistant", ["answer.text"])],
    ),
)


def with_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``record`` and add ``schema_fingerprint``, ``layout`` and ``turns``.

    The fingerprint only covers paths declared by a layout, so metadata and field order are ignored.
    If several layouts match, the first is used. Null, malformed and unrecognized records are kept
    with a null layout and null turns. No shuffle is required.
    """
    known_paths = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )
    depth = 1 + max(path.count(".") for path in known_paths)
    parsed_col = unique_column_name(records, "parsed")
    paths = F.array_intersect(field_paths(F.col(parsed_col), depth), F.lit(known_paths))

    def match_layout(layout: Layout) -> Column:
        fingerprints = [
            _schema_fingerprint(F.lit(paths)) for paths in layout.path_sets()
        ]
        return F.when(F.col("schema_fingerprint").isin(*fingerprints), layout.name)

    def read_turns_if_matched(layout: Layout) -> Column:
        turns = F.concat(
            *(mapping.read(F.col(parsed_col)) for mapping in layout.mappings)
        )
        return F.when(F.col("layout") == layout.name, turns)

    return (
        records.withColumn(parsed_col, _parse_json(F.col("record")))
        .withColumn("schema_fingerprint", _schema_fingerprint(paths))
        .withColumn("layout", F.coalesce(*map(match_layout, layouts)))
        .withColumn("turns", F.coalesce(*map(read_turns_if_matched, layouts)))
        .drop(parsed_col)
    )


def field_paths(parsed: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return a variant's distinct paths, like ``messages[].role``, up to ``depth`` objects deep."""
    prefix = F.lit(None).cast("string") if prefix is None else prefix
    if depth == 0:
        return F.array(prefix)

    def expand_fields(item: Column, path: Column) -> Column:
        fields = F.map_entries(F.try_variant_get(item, "$", "map<string, variant>"))
        nested_paths = F.transform(
            fields,
            lambda f: field_paths(
                f["value"], depth - 1, F.concat_ws(".", path, f["key"])
            ),
        )
        return F.coalesce(F.flatten(nested_paths), F.array(path))

    def collect_paths(items: Column) -> Column:
        path = F.when(items.isNull(), prefix).otherwise(
            F.concat_ws("", prefix, F.lit("[]"))
        )
        paths = F.transform(
            F.coalesce(items, F.array(parsed)), lambda x: expand_fields(x, path)
        )
        return F.array_distinct(F.flatten(paths))

    return let(F.try_variant_get(parsed, "$", "array<variant>"), collect_paths)


def group_turns(df: DataFrame, turns_per_part: int | None = 1_024) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into ``turns`` per ``conv_id`` and ``part``.

    Each part covers ``turns_per_part`` turn numbers, which spreads very long conversations across
    tasks; None disables splitting. Rows with a null turn number sort last, in a null part when
    splitting. Ties are broken by role and text, duplicates are preserved, and a null role or text
    becomes an empty string.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    content = record(role=text_or_empty("role"), text=text_or_empty())
    sortable_turn = record(
        is_last=F.col("turn").isNull(), turn=F.col("turn"), content=content
    )
    turns = F.sort_array(F.collect_list(sortable_turn))["content"]
    return df.groupBy("conv_id", part.alias("part")).agg(turns.alias("turns"))


def _parse_json(json: Column) -> Column:
    parsed_without_limit = F.from_json(
        json, "variant", {"maxStringLen": str(2**31 - 1)}
    )
    exceeds_limit = F.octet_length(json) > _DEFAULT_MAX_STRING
    return F.when(exceeds_limit, parsed_without_limit).otherwise(F.try_parse_json(json))


def _schema_fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.sort_array(paths), "\n"))


def _get_string(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, f"$.{path}", "string")


def _get_array(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, f"$.{path}", "array<variant>")
