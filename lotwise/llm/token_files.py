"""Read and write a corpus as a single stream of token ids, stored in patched frame-of-reference blocks.

The blocks go through Spark's Parquet writer, so the files are committed together, tolerate task retries and can be
written to any storage backend. A token folder contains two tables:

``segments``
    One row per run of consecutive documents, in stream order within and across files. ``data`` holds the blocks
    (see :mod:`lotwise.llm.patched_blocks`) and ``block_starts`` their byte offsets. ``doc_ids`` and ``lengths`` map
    the token ids to documents, and ``offset`` is the segment's token offset within its ``part`` (file).
``parts``
    The ``part_start`` of each ``part``: the total number of token ids in all earlier parts. It is written last.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    counts_to_offsets,
    group_sums,
    to_list_array,
    chunk_ranges,
)
from lotwise.llm.frames import select_id_and_text
from lotwise.llm.patched_blocks import pack, unpack
from lotwise.llm.vocabularies import Vocabulary

_SEGMENT_SCHEMA = "offset long, n_ids long, doc_ids array<long>, lengths array<long>, block_starts array<long>, data binary"
_STORED_SEGMENT_SCHEMA = f"{_SEGMENT_SCHEMA}, part int"
_IDS_PER_SEGMENT = 1 << 16
_ROW_GROUP_BYTES = 16 << 20
# Each distinct pre-token is encoded once per batch of this size.
_BATCH_BYTES = 24 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    No other special tokens are added. Each block is packed at the bit width needed for ``percentile`` percent of its
    ids. Null text is treated as empty and produces only ``end_id``. Rows with the same id are all stored, adjacent
    and ordered by text hash, and null ids sort first. Other columns are ignored, and empty input produces an
    empty stream.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_path)
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = partial(
        _encode_segments, vocabulary=vocabulary, end_id=end_id, percentile=percentile
    )
    segments = sorted_df.mapInArrow(encode, _SEGMENT_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    segments.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        f"{folder}/segments"
    )

    # The global window covers only one row per file.
    part_sizes = (
        _read_segments(spark, folder).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``doc_id`` with its ``start`` offset in the stream, ``n_tokens``, and ``ids`` as little-endian uint32."""
    return _read_segments_with_offsets(spark, folder).mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as chunks, each with its own ``start`` offset and an ``ids`` array.

    Only the segments that overlap the range are decoded, and within them only the overlapping blocks.
    """
    slice_start = F.greatest(F.lit(start) - F.col("start"), F.lit(0))
    slice_end = F.least(F.lit(stop) - F.col("start"), "n_ids")
    slices = _read_segments_with_offsets(spark, folder).select(
        "start",
        "data",
        "block_starts",
        slice_start.alias("first"),
        slice_end.alias("end"),
    )
    return slices.where(F.col("first") < F.col("end")).mapInArrow(
        _decode_ranges, "start long, ids array<long>"
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STORED_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _read_segments_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segments with their ``start`` offset in the stream. The broadcast table has one small row per file."""
    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))
    return (
        _read_segments(spark, folder)
        .join(parts, "part")
        .withColumn("start", F.col("part_start") + F.col("offset"))
    )


def _encode_segments(
    batches: Batches, vocabulary: Vocabulary, end_id: int, percentile: float
) -> Batches:
    encoder, offset = vocabulary.encoder(), 0
    for batch in split_batches_by_bytes(batches, max_bytes=_BATCH_BYTES):
        pre_tokens, counts = vocabulary.pre_tokens(batch["text"])
        dict_encoded = pre_tokens.dictionary_encode()
        token_id_lists = vocabulary.encode(encoder, dict_encoded.dictionary)
        ids_by_pre_token = pa.array(
            token_id_lists, pa.list_(pa.uint32()), size=len(dict_encoded.dictionary)
        )
        lengths = group_sums(
            ids_by_pre_token.value_lengths().take(dict_encoded.indices).to_numpy(),
            counts,
        )
        doc_offsets = counts_to_offsets(counts)
        for start, end in chunk_ranges(lengths + 1, _IDS_PER_SEGMENT):
            ids = (
                ids_by_pre_token.take(
                    dict_encoded.indices[doc_offsets[start] : doc_offsets[end]]
                )
                .flatten()
                .to_numpy()
            )
            ids = np.insert(ids, np.cumsum(lengths[start:end]), end_id)
            data, block_starts = pack(ids, percentile)
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "doc_ids": to_list_array(batch["doc_id"][start:end], [end - start]),
                    "lengths": [lengths[start:end] + 1],
                    "block_starts": [block_starts],
                    "data": [data],
                }
            )
            offset += len(ids)


def _decode_documents(batches: Batches) -> Batches:
    for batch in batches:
        for row_idx in range(len(batch)):
            lengths = batch["lengths"][row_idx].values
            offsets = counts_to_offsets(lengths.to_numpy())
            ids = _unpack_token_ids(batch, row_idx, 0, offsets[-1]).astype(
                "<u4", copy=False
            )
            buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][row_idx].values,
                    "start": batch["start"][row_idx].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                }
            )


def _decode_ranges(batches: Batches) -> Batches:
    for batch in batches:
        for row_idx, bounds in enumerate(
            batch.select(["start", "first", "end"]).to_pylist()
        ):
            ids = _unpack_token_ids(
                batch, row_idx, bounds["first"], bounds["end"]
            ).astype(np.int64)
            yield pa.record_batch(
                {"start": [bounds["start"] + bounds["first"]], "ids": [ids]}
            )


def _unpack_token_ids(
    segments: pa.RecordBatch, row_idx: int, start: int, stop: int
) -> np.ndarray:
    return unpack(
        segments["data"][row_idx].as_buffer(),
        segments["block_starts"][row_idx].values.to_numpy(),
        start,
        stop,
    )
