"""Ingest the raw call log into validated, date-partitioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import codes
from lotwise.operators.calls import validate_calls
from lotwise.plans.concurrency import run_concurrently
from lotwise.plans.joins import union_by_name
from lotwise.sources import files
from lotwise.sources.scratch import materialize, scratch_scope
from lotwise.sources.snapshots import create_partitioned_writer


@scratch_scope()
def ingest_commands(commands: DataFrame, output: str) -> DataFrame:
    """Append each call to ``output/clean`` or ``output/quarantine``, partitioned by ``call_day``.

    The job is idempotent: existing calls are skipped, so a rerun adds no duplicates and completes a failed run.
    Returns the union of both outputs, read back from storage.
    """
    validated_df = materialize(validate_calls(commands))
    is_valid = F.col("verdict") == codes.VALID
    output_dfs = run_concurrently(
        commands.sparkSession,
        lambda: _append_new_commands(validated_df.where(is_valid), f"{output}/clean"),
        lambda: _append_new_commands(
            validated_df.where(~is_valid), f"{output}/quarantine"
        ),
    )
    return union_by_name(output_dfs)


def _append_new_commands(validated_df: DataFrame, path: str) -> DataFrame:
    """Append the calls not yet in ``path``, checking only the partitions within the input's date range."""
    spark = validated_df.sparkSession

    def read_output() -> DataFrame:
        return (
            spark.read.schema(validated_df.schema)
            .parquet(path)
            .select(*validated_df.columns)
        )

    new_df = validated_df
    if files.exists(spark, path):
        first_day, last_day = validated_df.agg(
            F.min("call_day"), F.max("call_day")
        ).first()
        existing_df = read_output().where(
            F.col("call_day").between(F.lit(first_day), F.lit(last_day))
        )
        new_df = validated_df.join(existing_df, "seq", "left_anti")
    create_partitioned_writer(new_df, "call_day").mode("append").parquet(path)
    return read_output()
