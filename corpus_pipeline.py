"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Every
stage except the last preserves the input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from lotwise.llm import mixing
from lotwise.llm.decontamination import drop_contaminated
from lotwise.llm.frames import read_table
from lotwise.llm.near_duplicates import drop_near_duplicates
from lotwise.llm.quality import drop_low_quality
from lotwise.llm.queries import (
    SHARD_DIMENSIONS,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    fit_review_model,
)
from lotwise.llm.sharding import assign_hilbert_shards, write_shards
from lotwise.session import build_session
from lotwise.sources.scratch import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely junk or toxic documents. Null text is treated as empty; without labels, nothing is dropped."""
    return drop_low_quality(docs, fit_review_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Documents with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled rows keep their id; sources with no words are dropped."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), mixing.word_count()
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a shard and slot by source, language and length. Nulls sort first."""
    return assign_hilbert_shards(docs, SHARD_DIMENSIONS, NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the shards."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sources",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards and their bounds")
    args = parser.parse_args()
    write_shards(
        run(build_session("corpus-pipeline"), args.sources),
        SHARD_DIMENSIONS,
        args.output,
    )


if __name__ == "__main__":
    main()
