"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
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
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ÄB äb ab ab \x1c\x85 \x00",
    "値段 🙂 é",
    "a\n\nb\r\n",
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "block",
    "position",
    "word",
    "count",
    "range_no",
    "component",
    "value",
    "a.b",
)

SYLLABLES = {
    "aa": "ka ki ku ma mi mu",
    "bb": "the ing er ed sh on",
    "cc": "zé où ça ré eux lle",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, n_words: int, language: str = "bb") -> str:
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples. Omitted trailing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def with_conflicting_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns with conflict-prone names, plus output columns that the operator should overwrite."""
    return docs.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *output_cols), lit("mine"))
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    rows = result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    assert {value for row in rows for value in row} == {"mine"}


def table(data_dir: Path, name: str = "documents") -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def read_texts(data_dir: Path) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in table(data_dir)]
