"""Synthetic documents for testing the corpus operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for output and intermediate columns.
_CONFLICTING_COLUMNS = "score spans notices shard slot offset count member part kept item_id _key _section _accepted".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "word"),
    (5, "WORD"),
    (6, "Twice the same row"),
    (6, "Twice the same row"),
    (None, "A row without an id"),
    (-7, "É é 𠮷\u3000東京 \x00 a\u00a0b \u0301 İ <|endoftext|> ΟΔΟΣ."),
    (8, "123 ... !!!"),
    (9, "x" * 30_000),
    (2**62, random_text(0, 60_000)),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build the edge case documents, with extra columns whose names collide with the operators' columns."""
    return (
        make_documents(spark, EDGE_CASE_ROWS)
        .coalesce(2)
        .withColumns({name: F.lit("own") for name in _CONFLICTING_COLUMNS})
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")
