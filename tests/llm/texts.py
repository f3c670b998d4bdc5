"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "rank",
        "count",
        "size",
        "slice",
        "copies",
        "target",
        "weight",
        "score",
        "lang_pred",
    ),
    *(
        "kept",
        "component_id",
        "bucket",
        "piece",
        "ids",
        "measures",
        "found",
        "_0",
        "_key_hash",
    ),
    "a.b",
)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_TABLE) if lower else text
    )


def generate_random_text(
    seed: int, num_words: int = 80, letters: str = "aeioulnrst"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "Ärger im ΟΔΟΣ 漢字 😀 é ́ nul\x00 \x1c \x85",
    "x" * 50_000,
    "again " * 3000,
    generate_random_text(1, 30_000),
]


def documents(
    spark: SparkSession, texts, lang: str = "xx", source: str = "web"
) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return create_df(
        spark,
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by repr so that the ordering is null-safe."""
    return sorted(map(tuple, df.collect()), key=repr)
