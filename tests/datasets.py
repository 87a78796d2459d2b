"""Builders for test source tables. All data is synthetic."""

import math
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trendloom.period import HOUR, PERIOD_END
from trendloom.sources.schemas import SOURCE_SCHEMAS

Tables = dict[str, list[tuple]]

ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def hours_ago(hours: float) -> datetime:
    """Return the timestamp the given number of hours before the default run time."""
    return PERIOD_END - hours * HOUR


def search_row(age, user_id, item_id, query, url=None, arrived=None) -> tuple:
    """Build a search log row; ``age`` and ``arrived`` are hours before the default run time."""
    return (
        hours_ago(age),
        user_id,
        item_id,
        query,
        url,
        hours_ago(age if arrived is None else arrived),
    )


def conversion_row(age, user_id, item_id, arrived=None) -> tuple:
    """Build a conversion log row; ``age`` and ``arrived`` are hours before the default run time."""
    return (
        hours_ago(age),
        user_id,
        item_id,
        hours_ago(age if arrived is None else arrived),
    )


def write_sources(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each source table; tables not provided get an empty file."""
    for name, ddl in SOURCE_SCHEMAS.items():
        fields = (field.split() for field in ddl.split(","))
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"part-{uuid.uuid4().hex}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), file)
    return str(source_dir)


def worked_example() -> Tables:
    """Return a small dataset whose expected results can be computed by hand."""
    return {
        "search_history": [
            search_row(10, "u1", "i1", "Red Leather Jacket"),
            search_row(9, "u1", "i1", "  red leather jacket "),
            search_row(8, "u2", "i2", "leather jacket for men", "p"),
            search_row(24, "u3", "i3", "blue jeans blue jeans"),
            search_row(25, "u3", "i3", "wool scarf"),
            search_row(5, "ux", "i1", "red leather"),
            search_row(5, None, "i1", "red leather"),
            search_row(5, "u4", "i4", "silk dress"),
            search_row(5, "u4", "i4", "   "),
            search_row(5, "u4", "i4", None),
            search_row(4, "u5", "i5", "the new XL coat"),
            search_row(3, "u5", None, "y2k décolleté top"),
            search_row(-1, "u6", "i6", "silk and dress"),
        ],
        "search_area_history": [search_row(6, "u2", "i7", "black leather jacket", "q")],
        "click_out": [
            conversion_row(7, "u1", "i1"),
            conversion_row(2, "u1", "i1"),
            conversion_row(24, "u3", "i3"),
            conversion_row(30, "u4", "i4"),
            conversion_row(1, "u4", "i4"),
            conversion_row(49, "u2", "i7"),
            conversion_row(5, "u2", "i7"),
            conversion_row(1, "ux", "i1"),
            conversion_row(1, "u5", None),
        ],
        "saved": [
            conversion_row(9.5, "u1", "i1"),
            conversion_row(7, "u2", "i2"),
            conversion_row(4, "u2", "i7"),
        ],
        "excluded_user_ids": [("ux",)],
    }


def make_edge_case_tables(seed: int = 0) -> Tables:
    """Build random tables with many nulls, duplicates, ties, boundary times and key collisions."""
    rng = random.Random(seed)
    return {**_make_edge_case_logs(rng), **_make_edge_case_runs(rng)}


def _make_edge_case_logs(rng: random.Random) -> Tables:
    user_ids = [f"u{n}" for n in range(40)] + [
        "",
        "U1",
        "u2 ",
        "Staff",
        "staff",
        "ü",
        "😀",
        "～",
        None,
    ]
    item_ids = [f"i{n}" for n in range(7)] + ["", "red dress", None]
    words = "red blue silk wool dress coat boots scarf the for xl y2k test décolleté".split()
    # Synthetic misspellings.
    typos = "dres drses dresss bress coats oat boot scraf".split()
    padding = ["", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}\n"]
    jitter = [timedelta(microseconds=n) for n in (0, 0, 0, 1, -1, 60_000_000)]

    def random_user_id() -> str | None:
        return "shared" if rng.random() < 1 / 3 else rng.choice(user_ids)

    def random_timestamps() -> tuple[datetime | None, datetime]:
        ages = [
            rng.randint(-8, 110) / 2,
            rng.randint(-1, 62) * 6,
            rng.randint(0, 16) * 24,
        ]
        age = rng.choice(ages)
        created_at = hours_ago(age) + rng.choice(jitter)
        arrived_at = hours_ago(min(age, 100) - rng.choice([0, 0, 0, 0.5, -2, 6, 24]))
        return (None if rng.random() < 0.03 else created_at), arrived_at

    def random_query() -> str | None:
        terms = rng.choices(words, k=rng.choice([0, 1, 2, 2, 2, 3, 3, 6]))
        terms += [rng.choice(typos)] * (rng.random() < 0.015)
        query = rng.choice([" ", " ", " ", "  ", "-", "|"]).join(
            terms * rng.choice([1, 1, 1, 2])
        )
        case_variants = [query, query, query.upper()]
        query = rng.choice(padding) + rng.choice(case_variants) + rng.choice(padding)
        return None if rng.random() < 0.03 else query

    def random_search() -> tuple:
        (created_at, arrived_at), item_id = random_timestamps(), rng.choice(item_ids)
        user_id = random_user_id()
        url = rng.choice([None, None, "", "p"])
        query = random_query()
        if rng.random() < 0.06:
            parts = ["u3", *rng.choices(["red", "silk coat", "wool"], k=3), "dress"]
            start, end = sorted(rng.sample(range(1, 5), 2))
            user_id, url, query = map(
                "|".join, (parts[:start], parts[start:end], parts[end:])
            )
        return created_at, user_id, item_id, query, url, arrived_at

    def random_conversion() -> tuple:
        created_at, arrived_at = random_timestamps()
        user_id = (
            rng.choice(["u3", "u3|red", "u3|wool"])
            if rng.random() < 0.1
            else random_user_id()
        )
        return created_at, user_id, rng.choice(item_ids), arrived_at

    def with_duplicates(log: list[tuple]) -> list[tuple]:
        redelivered = [
            (*row[:-1], row[-1] + 30 * HOUR) for row in rng.sample(log, len(log) // 20)
        ]
        return log + rng.sample(log, len(log) // 20) + redelivered

    special_cases = [
        *(search_row(30 + n / 2, f"u{n}", None, "mesh flats") for n in range(5, 20)),
        *(search_row(40 + n / 1800, "paced", None, f"query {n}") for n in range(45)),
        *(search_row(40 + n / 1700, "slower", None, "red coat") for n in range(45)),
        *(search_row(49 + n, "staff", "i1", "test boots") for n in range(20)),
        search_row(
            3, "u9", "i1", " ".join(rng.choices(words, k=1500)) + " final words"
        ),
        search_row(3, "u9", "i2", "x" * 3000),
        search_row(600_000, "u9", "i2", "old clock", arrived=3),
    ]
    return {
        "search_history": with_duplicates([random_search() for _ in range(1200)])
        + special_cases,
        "search_area_history": with_duplicates([random_search() for _ in range(500)]),
        "click_out": with_duplicates([random_conversion() for _ in range(400)]),
        "saved": with_duplicates([random_conversion() for _ in range(250)]),
        "excluded_user_ids": [
            ("u1",),
            ("u1",),
            ("u2",),
            ("staff",),
            (" U4",),
            ("nobody",),
        ],
    }


def _make_edge_case_runs(rng: random.Random) -> Tables:
    def maybe_inject(edge_values: list, default: object) -> object:
        return rng.choice(edge_values) if rng.random() < 0.03 else default

    def make_run_row(run_id: int) -> tuple:
        setting_options = (
            [None, 1, 2],
            [None, 1, 24, 25, 47, 168],
            [None, 100],
            [None, 1, 3, 2000],
        )
        settings = (
            maybe_inject([0, -5], rng.choice(options)) for options in setting_options
        )
        return (
            run_id,
            hours_ago(rng.randint(0, 3)),
            *settings,
            rng.choice([10, 10, 10, 10, 20, 3, None]),
        )

    def make_trend_row(run_id: int, index: int) -> tuple:
        ngram = maybe_inject(
            [None, "phrase 0", "Phrase 0", "phrase 0 ", "100% {x}"], f"phrase {index}"
        )
        counts = [
            maybe_inject([None], rng.randint(0, 2_000_000)),
            *rng.choices(range(2000), k=3),
        ]
        score = maybe_inject([None, math.nan, math.inf], float(rng.randint(0, 4)))
        scaled_score = maybe_inject(
            [None, math.nan, -0.1, 1.5, 0.0, 1.0], rng.randint(0, 10_000) / 10_000
        )
        return run_id, ngram, *counts, score, scaled_score

    run_sizes = {run_id: rng.choice([0, 1, 4, 4, 13]) for run_id in range(160)}
    return {
        "trend_runs": [make_run_row(run_id) for run_id in range(150)],
        "stored_trends": [
            make_trend_row(run_id, n)
            for run_id, size in run_sizes.items()
            for n in range(size)
        ],
    }
