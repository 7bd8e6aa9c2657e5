"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.plans.joins import broadcast_if_small
from lotwise.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def clean_text_column(name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and malformed UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so other columns are pruned and cannot cause name collisions."""
    return docs.select(F.col("doc_id").cast("long"), clean_text_column("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_docs``, using a null-safe anti join."""
    join_key = unique_column_name(docs, "unwanted_id")
    excluded_ids = broadcast_if_small(
        materialize(excluded_docs.select(F.col("doc_id").alias(join_key)))
    )
    return docs.join(
        excluded_ids, F.col("doc_id").eqNullSafe(F.col(join_key)), "left_anti"
    )


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action. Intended for loops that materialize every iteration."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
