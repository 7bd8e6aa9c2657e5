"""Per-document token counts, computed from the piece count of each distinct pre-token without encoding full documents.

A document's token count is the sum of frequency times piece count over its distinct pre-tokens. Frequencies are joined
to piece counts in two stages to avoid skew. The most common pre-tokens, which would be hot keys, are encoded first and
their piece counts broadcast. The rest are shuffled by pre-token, so that each is encoded in a single partition.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrays import Batches, split_batches_by_bytes
from lotwise.llm.frames import select_id_and_text
from lotwise.llm.vocabularies import Encoder, Vocabulary

# Longer pre-tokens, such as URLs or unspaced sentences, are encoded locally per batch, not broadcast or shuffled.
_MAX_SHARED_BYTES = 64
_BATCH_BYTES = 4 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    common_words: int = 200_000,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, matching the tokenizer's count for each full text.

    No BOS, EOS or other special tokens are added. About ``sample_rows`` documents are sampled to select up to
    ``common_words`` pre-tokens to broadcast. This affects only the join strategy, never the counts.

    Null text is treated as empty, with 0 bytes and 0 tokens. Rows with the same id, including null, are summed as
    one document. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = select_id_and_text(docs)
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_path)
    common = spark.sparkContext.broadcast(
        _build_common_piece_table(texts, vocabulary, common_words, sample_rows)
    )

    count_common = partial(_count_common_tokens, vocabulary=vocabulary, common=common)
    term_counts = texts.mapInArrow(
        count_common, "doc_id long, pre_token string, times long, n_bytes int"
    )
    shuffled = term_counts.repartition(
        F.coalesce("pre_token", F.col("doc_id").cast("string"))
    ).sortWithinPartitions("pre_token")
    partial_counts = shuffled.mapInArrow(
        partial(_count_rare_tokens, vocabulary=vocabulary),
        "doc_id long, n_bytes int, n_tokens long",
    )
    return partial_counts.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens")
    )


def _build_common_piece_table(
    texts: DataFrame, vocabulary: Vocabulary, common_words: int, sample_rows: int
) -> pa.Table:
    """Build a lookup table from ``pre_token`` to ``pieces`` for the most frequent pre-tokens in a sample."""

    def count_frequencies(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, max_bytes=_BATCH_BYTES):
            pre_tokens, frequencies = pc.value_counts(
                vocabulary.pre_tokens(batch["text"])[0]
            ).flatten()
            yield pa.record_batch(
                {"pre_token": pre_tokens.cast(pa.string()), "times": frequencies}
            )

    def count_pieces(batches: Batches) -> Batches:
        encoder = vocabulary.encoder()
        for batch in batches:
            yield batch.append_column(
                "pieces", pa.array(_pieces(batch["pre_token"], vocabulary, encoder))
            )

    sample = texts.sample(
        fraction=min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    )
    term_counts = sample.mapInArrow(count_frequencies, "pre_token string, times long")
    short_terms = term_counts.where(F.octet_length("pre_token") <= _MAX_SHARED_BYTES)
    repeated_terms = (
        short_terms.groupBy("pre_token")
        .agg(F.sum("times").alias("times"))
        .where(F.col("times") > 1)
    )
    top_terms = (
        repeated_terms.orderBy(F.desc("times"), "pre_token")
        .limit(common_words)
        .select("pre_token")
    )
    return (
        top_terms.mapInArrow(count_pieces, "pre_token string, pieces long")
        .toArrow()
        .combine_chunks()
    )


def _count_common_tokens(
    batches: Batches, vocabulary: Vocabulary, common: Broadcast
) -> Batches:
    """Yield each document's rare pre-token frequencies, plus a null ``pre_token`` row with its token subtotal."""
    encoder = vocabulary.encoder()
    for batch in split_batches_by_bytes(batches, max_bytes=_BATCH_BYTES):
        pre_tokens, counts = vocabulary.pre_tokens(batch["text"])
        dict_encoded = pre_tokens.cast(pa.string()).dictionary_encode()
        distinct_terms = dict_encoded.dictionary
        row_term_keys = (
            np.repeat(np.arange(len(batch)) << 32, counts)
            | dict_encoded.indices.to_numpy()
        )
        row_term_keys, frequencies = np.unique(row_term_keys, return_counts=True)
        row_idx = row_term_keys >> 32
        term_idx = row_term_keys & 0xFFFFFFFF

        lookup_idx = pc.index_in(distinct_terms, common.value["pre_token"])
        piece_counts = (
            common.value["pieces"].take(lookup_idx).fill_null(-1).to_numpy().copy()
        )
        is_too_long = pc.binary_length(distinct_terms).to_numpy() > _MAX_SHARED_BYTES
        piece_counts[is_too_long] = _pieces(
            distinct_terms.filter(is_too_long), vocabulary, encoder
        )
        is_rare = piece_counts[term_idx] < 0

        subtotals = np.bincount(
            row_idx,
            np.where(is_rare, 0, frequencies * piece_counts[term_idx]),
            len(batch),
        ).astype(np.int64)
        names = ["doc_id", "pre_token", "times", "n_bytes"]
        subtotal_columns = [
            batch["doc_id"],
            pa.nulls(len(batch), pa.string()),
            subtotals,
            pc.binary_length(batch["text"]),
        ]
        rare_columns = [
            batch["doc_id"].take(row_idx[is_rare]),
            distinct_terms.take(term_idx[is_rare]),
            frequencies[is_rare],
        ]
        yield pa.record_batch(subtotal_columns, names=names)
        yield pa.record_batch(
            [*rare_columns, np.zeros(is_rare.sum(), np.int32)], names=names
        )


def _count_rare_tokens(batches: Batches, vocabulary: Vocabulary) -> Batches:
    """Multiply each rare pre-token's frequency by its piece count. The input is sorted by pre-token."""
    encoder = vocabulary.encoder()
    for batch in batches:
        token_counts = batch["times"].to_numpy().copy()
        is_rare = batch["pre_token"].is_valid().to_numpy(zero_copy_only=False)
        token_counts[is_rare] *= _pieces(
            batch["pre_token"].drop_null(), vocabulary, encoder
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": batch["n_bytes"],
                "n_tokens": token_counts,
            }
        )


def _pieces(
    pre_tokens: pa.Array, vocabulary: Vocabulary, encoder: Encoder
) -> np.ndarray:
    """Return the piece count of each pre-token, encoding each distinct value only once."""
    dict_encoded = pre_tokens.dictionary_encode()
    return np.fromiter(
        map(len, vocabulary.encode(encoder, dict_encoded.dictionary)), np.int64
    )[dict_encoded.indices.to_numpy()]
