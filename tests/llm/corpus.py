"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.queries import SCHEMAS
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345 !!!",
    "It's  two  spaces,\r\nand  a wide one.  ",
    "ΟΔΟΣ İstanbul café naïve <|endoftext|> 'tis snake_case",
    "日本語のテキスト 😀 and\x1c \x85 more",
    "y" * 5_000,
]


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioustrnl", k=rng.randint(1, 7)))
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, texts: list[str | None], first_id: int = 0
) -> DataFrame:
    rows = [
        (first_id + index, text, "en", "web", None) for index, text in enumerate(texts)
    ]
    return make_df(spark, rows, SCHEMAS["documents"])


def with_extra_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add dummy columns to test for name collisions with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{col_name}`" for col_name in col_names))


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
