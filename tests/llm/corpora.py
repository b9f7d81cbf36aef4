"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tunelode.session import create_small_dataframe

SYLLABLES = {
    "ka": ["ka", "ki", "to", "ru", "mi", "so", "na", "yu", "shi", "ken", "wa", "ze"],
    "or": ["or", "und", "geh", "sch", "ei", "bl", "üh", "ach", "ver", "tz", "pf", "eu"],
    "жи": ["жи", "ло", "ва", "ст", "ое", "пр", "ны", "де", "ча", "ку", "зо", "ем"],
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "variant",
        "digest",
        "row",
        "key",
        "order",
        "place",
        "word",
        "bits",
        "length",
        "start",
    ),
    *("node", "lot", "leaks", "score", "offset", "count", "serial", "document", "a.b"),
)


def generate_text(seed: object, num_words: int, language: str = "ka") -> str:
    """Generate words in a synthetic language, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    words = text.split(" ")
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, ties, duplicate rows and ids, unusual characters and long texts."""
    common_text = generate_text("common", 120)
    long_text = generate_text("long", 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, common_text),
        (None, generate_text("anonymous", 70)),
        (5, common_text),
        (5, common_text),
        (5, generate_text("same id", 60)),
        (4, common_text.replace(" ", "  \n", 3)),
        (-(2**63), replace_words(common_text, 100)),
        (2**63 - 1, common_text),
        (6, "12 + 34 = 46"),
        (7, "naïve café \U0001f3b5 \x00 漢字かな\u2003İ ß <|endoftext|>"),
        (8, "x" * 100_000),
        (9, "la " * 3000),
        (10, long_text),
        (11, f"{generate_text('lead', 9)} {replace_words(long_text, 7, 20_000)}"),
        (12, "two words"),
        (13, "Two  words"),
        (13, "Two  words"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, plus extra columns with conflicting names."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    """Return a key that sorts ids in ascending order, nulls last."""
    return doc_id is None, doc_id or 0


def component_labels(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the lowest node id in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def run_sql_on_documents(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(query).to_arrow_table()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs entirely in the JVM."""
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))
