"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "Ünï ÇÖDE É é é İ ΑΣ ß nbsp　wide\u0085next\x1cfile",
    "日本語のテキスト 😀😀 \x00 nul",
    "it's  IT'S <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>  <|endoftext|> </s> [INST]",
    "12345 ... !!! a×b é÷, é, x.y-z ́mark \r\n\r\n",
    "x" * 3000,
    "same line\nsame line\n\n\nsame line \nsame line",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """id row key n rows count size digest document piece length offset group label cell share weight
copies target words lot place aside score kept sketch partial detections n_tokens n_bytes turn a.b""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ra ne su lo pe di fu ba go"
) -> str:
    """Generate reproducible text from random syllables, with twelve words per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[Any, ...]], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples, filling omitted trailing columns with nulls."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids to the given and edge-case texts, then append a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def assert_same_rows(
    actual: Iterable[Iterable[Any]], expected: Iterable[Iterable[Any]]
) -> None:
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
