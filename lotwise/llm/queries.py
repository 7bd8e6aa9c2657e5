"""Queries that run each corpus operator on full tables with production settings. Each takes ``(spark, sf_dir)``.

``sf_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic), each as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import mixing, neighbours, quality, token_files
from lotwise.llm.decontamination import flag_contaminated
from lotwise.llm.frames import read_table
from lotwise.llm.near_duplicates import find_near_duplicate_groups
from lotwise.llm.page_templates import extract_main_text
from lotwise.llm.sharding import assign_hilbert_shards
from lotwise.llm.token_counts import count_tokens
from lotwise.llm.vocabularies import resolve_tokenizer_path
from lotwise.sources.scratch import materialize, create_scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
NUM_SHARDS = 40

_CONTEXT_TOKENS = 4096
_EOS_TOKEN_ID = 1
_RECORD_OVERHEAD = 16


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the ten nearest neighbours, excluding itself, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.where(F.col("vec_id") % 100 == 0),
        k=10,
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > _CONTEXT_TOKENS)


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids, then read back each document's start offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), folder, _EOS_TOKEN_ID
    )
    tokenized_docs = token_files.read_documents(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample a corpus-sized mix and report the words sampled from each document alongside its source's target."""
    docs = read_table(spark, sf_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    rates = mixing.compute_sampling_rates(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        F.col("size"),
    )
    rates = mixing.with_redraws(doc_sizes, rates, F.col("size"))
    sampled = mixing.resample_documents(doc_sizes, rates).groupBy("doc_id")
    sampled = sampled.agg(F.sum("size").alias("taken"), F.count("*").alias("copies"))
    report = (
        mixing.with_source_rates(doc_sizes, rates, "plan")
        .join(sampled, "doc_id", "left")
        .fillna(0, ["taken", "copies"])
    )
    return report.select(
        "doc_id", "size", "plan.source_size", "plan.target", "taken", "source", "copies"
    )


def leaked_benchmarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum. Shards are balanced by row count."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _RECORD_OVERHEAD
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, sf_dir, "documents")
    records = docs.select(
        "doc_id", *SHARD_DIMENSIONS, size.alias("size"), checksum.alias("text_crc32")
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_hilbert_shards(materialize(records), SHARD_DIMENSIONS, NUM_SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict each document's expected grade and whether it is clean."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.score_quality(docs, fit_review_model(docs, sf_dir))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def fit_review_model(docs: DataFrame, sf_dir: str) -> quality.QualityModel:
    """Fit a quality model on the ``docs`` that have labels in ``sf_dir``."""
    ratings = quality.labels_to_grades(read_table(docs.sparkSession, sf_dir, "labels"))
    return quality.fit_quality_model(docs, ratings, quality.NUM_REVIEW_GRADES)
