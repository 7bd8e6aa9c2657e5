"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.sources.tables import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  \t\n\x0b\x0c\r ",
    "a",
    " lead",
    "trail ",
    "two  spaces   three \n mixed\r\nends  ",
    "a b ",
    "▁marked▁ ▁ space ▁",
    "no   break   em　 wide\x85  next \x1c sep",
    "<s> special </s> <unk> <|endoftext|> x<|startoftext|>y",
    "It's İstanbul, ΟΔΟΣ, Straße, é ́ and 🙂 👩‍👩‍👧 12,345.6",
    "日本語のテキスト、空白なし。" * 20,
    "nul\x00byte",
    "x" * 5_000,
    "long text " * 60_000,
]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with three partitions."""
    return create_literal_df(spark, list(rows), schema).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add unrelated columns to test for name collisions with an operator's internal columns."""
    return df.withColumns({name: F.lit("theirs") for name in names})


def random_words(seed: int, count: int) -> list[str]:
    """Generate random lowercase words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
