"""Synthetic text and edge-case rows for the corpus tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.sources.tables import inline_table

_SYLLABLES = "ka lo mi ren tu vé sha no pri dal ö wex".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "score start end digest bucket rank count kept words ids hash pivot offset".split()
)


def prose(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return inline_table(spark, list(enumerate(texts)), "doc_id long, text string")


# Expected texts of `make_edge_case_documents` after the package's null and duplicate id handling.
EDGE_CASE_TEXTS = [
    "",
    "",
    " \n ",
    "?!",
    prose("twice", 120),
    prose("twice", 120),
    "b",
    prose(0, 60_000),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build rows with null, empty and huge texts, null and duplicate ids, and clashing columns."""
    rows = [(0, None), *list(enumerate(EDGE_CASE_TEXTS))[1:]]
    rows += [(4, EDGE_CASE_TEXTS[4]), (6, "a"), (6, None), (None, EDGE_CASE_TEXTS[4])]
    extra_cols = {
        name: F.lit(None).cast("string") for name in _CONFLICTING_COLUMN_NAMES
    }
    return inline_table(spark, rows, "doc_id long, text string").withColumns(extra_cols)


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def read_sample_texts(sample_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_sample_rows(sample_dir, "documents")
    }
