"""Test DataFrame helpers and brute-force reference implementations. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Temporary column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "block words cell plan row row_key kept kernel_argument parsed rendered a.b".split()
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(row) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def assert_no_python_or_shuffle(df: DataFrame, capsys) -> None:
    """Assert that the physical plan contains no Python UDFs or exchanges."""
    df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random out-of-vocabulary words."""
    return [
        "".join(rng.choices("qwxzvj", k=rng.randint(3, 9))) for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    indices = set(rng.sample(range(len(words)), num_edits))
    return [
        random_words(rng, 1)[0] if i in indices else word
        for i, word in enumerate(words)
    ]


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    """Return the text's shingles as unhashed word tuples."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(texts: Sequence[str | None]) -> list[int]:
    """Label each text with the smallest index in its connected component (Jaccard >= 0.75)."""
    shingle_sets, labels = [shingle_set(text) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 75 * (len(a) + len(b) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
