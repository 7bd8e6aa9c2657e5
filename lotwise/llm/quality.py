"""Document quality classifier: ordinal regression on hashed text features.

All grades share one weight per hashed feature and differ only by ordered thresholds. A single score per document
therefore gives both its expected grade and the probability of reaching any given grade, which is used for filtering.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    hash_windows,
    to_list_array,
    mix64,
)
from lotwise.llm.frames import select_id_and_text, exclude_documents
from lotwise.llm.ordinal import SparseRows, fit_calibrated
from lotwise.llm.words import WordBatch, WordSplitter

NUM_REVIEW_GRADES = 3

_NUM_FOLDS = 5
_STEM_LENGTHS = (3, 4, 5, 6)
_MAX_SHAPE_LENGTH = 15
_DIVERSITY_BUCKETS = 10
_DOC_FEATURE_VALUE = 0.25
# Training processes the sample in blocks of this many rows to keep intermediate arrays small.
_ROWS_PER_BLOCK = 1024


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression parameters: one weight per hashed feature and ascending thresholds for grades 1 and up."""

    weights: np.ndarray
    thresholds: tuple[float, ...]


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a ``grade``: 0 is low quality, 1 well-formed but toxic, and 2 clean.

    The grade is null if a flag needed to determine it is null.
    """
    quality = F.col("quality").cast("boolean")
    toxic = F.col("toxic").cast("boolean")
    grade = F.when(~quality, 0).when(quality & toxic, 1).when(quality & ~toxic, 2)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_rated: int = 20_000,
    feature_bits: int = 18,
    penalty: float = 0.05,
    steps: int = 40,
) -> QualityModel:
    """Train on the full text of the documents that have a ``grade``, from 0 to ``grades`` - 1, in ``ratings``.

    At most ``max_rated`` ratings are sampled, by a hash of ``doc_id``. Features are extracted in parallel, and the
    model is fitted in a single task. Thresholds are calibrated on held-out folds, and identical texts are assigned
    to the same fold.

    Ratings with a null or out-of-range grade, or with no matching document, are dropped. Each distinct grade of a
    document yields one training example per document row. Null text is treated as empty, and other columns are
    ignored. With no ratings there is no basis for rejecting a document, so the model always predicts the top grade.
    """
    if grades < 2:
        raise ValueError("needs at least two grades")
    texts = select_id_and_text(docs)
    valid_ratings = ratings.select(
        F.col("doc_id").cast("long"), F.col("grade").cast("int")
    )
    valid_ratings = (
        valid_ratings.where(F.col("grade").between(0, grades - 1))
        .distinct()
        .join(texts, "doc_id", "left_semi")
    )
    sample = F.broadcast(
        valid_ratings.orderBy(F.xxhash64("doc_id"), "grade").limit(max_rated)
    )

    schema = (
        "doc_id long, grade int, fold long, features array<int>, values array<float>"
    )
    train_df = texts.join(sample, "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
    )
    train_df = train_df.mapInArrow(
        partial(_featurize_batches, bits=feature_bits), schema
    )
    fit = partial(
        _fit_batches,
        size=1 << feature_bits,
        grades=grades,
        penalty=penalty,
        steps=steps,
    )
    single_partition_df = train_df.repartition(1).sortWithinPartitions(
        "fold", "doc_id", "grade"
    )
    fitted = single_partition_df.mapInArrow(
        fit, "weights array<double>, thresholds array<double>"
    ).toArrow()
    if not len(fitted):
        return QualityModel(np.zeros(1 << feature_bits), (-np.inf,) * (grades - 1))
    return QualityModel(
        fitted["weights"][0].values.to_numpy(), tuple(fitted["thresholds"][0].as_py())
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row of ``docs``.

    ``tail_probability`` is the probability of ``min_grade`` (default: the top grade) or higher. ``kept`` is true if
    it is at least ``min_probability``. Each row is scored independently on its full text, regardless of id, so
    identical texts get the same score. Null text is treated as empty. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    scores = select_id_and_text(docs).mapInArrow(
        partial(_score_batches, weights=weights), "doc_id long, score double"
    )
    tail_probs = [
        F.lit(1.0),
        *(
            1 / (1 + F.exp(threshold - F.col("score")))
            for threshold in model.thresholds
        ),
    ]
    min_grade_prob = tail_probs[-1 if min_grade is None else min_grade]
    return scores.select(
        "doc_id",
        sum(tail_probs[1:]).alias("expected_grade"),
        min_grade_prob.alias("tail_probability"),
        (min_grade_prob >= min_probability).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is rejected by :func:`score_quality`, preserving all columns."""
    return exclude_documents(
        docs,
        score_quality(docs, model, min_grade, min_probability).where(~F.col("kept")),
    )


def _featurize_batches(batches: Batches, bits: int) -> Batches:
    splitter = WordSplitter(symbols=True)
    for batch in split_batches_by_bytes(batches):
        sparse_rows = _extract_features(
            splitter.split(batch["text"].to_pylist()), len(batch), bits
        )
        feature_columns = [
            to_list_array(sparse_rows.features, sparse_rows.counts),
            to_list_array(sparse_rows.values, sparse_rows.counts),
        ]
        names = ["doc_id", "grade", "fold", "features", "values"]
        yield pa.record_batch(
            [batch["doc_id"], batch["grade"], batch["fold"], *feature_columns],
            names=names,
        )


def _fit_batches(
    batches: Batches, size: int, grades: int, penalty: float, steps: int
) -> Batches:
    folds = defaultdict(list)
    for batch in batches:
        fold_ids = batch["fold"].to_numpy()
        block_starts = np.flatnonzero(
            (np.diff(fold_ids, prepend=-1) != 0)
            | (np.arange(len(batch)) % _ROWS_PER_BLOCK == 0)
        )
        for start, stop in pairwise([*block_starts.tolist(), len(batch)]):
            block = batch.slice(start, stop - start)
            feature_columns = (
                block["features"].value_lengths(),
                block["features"].flatten(),
                block["values"].flatten(),
            )
            sparse_rows = SparseRows(*(column.to_numpy() for column in feature_columns))
            folds[fold_ids[start]].append((sparse_rows, block["grade"].to_numpy()))
    if folds:
        weights, thresholds = fit_calibrated(
            list(folds.values()), size, grades, penalty, steps
        )
        yield pa.record_batch({"weights": [weights], "thresholds": [thresholds]})


def _score_batches(batches: Batches, weights: Broadcast) -> Batches:
    splitter = WordSplitter(symbols=True)
    bits = len(weights.value).bit_length() - 1
    for batch in split_batches_by_bytes(batches):
        sparse_rows = _extract_features(
            splitter.split(batch["text"].to_pylist()), len(batch), bits
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": sparse_rows.times(weights.value)}
        )


def _extract_features(words: WordBatch, num_docs: int, bits: int) -> SparseRows:
    """Build hashed word, stem and shape features (square root of term frequency), plus length and diversity features.

    Stems are word prefixes, which let the model generalize to other forms of a word.
    A shape encodes character class, capitalization, length, and whether the word repeats one of the previous two.
    Diversity is the fraction of the document's word trigrams that are distinct.
    """

    def pack_keys(
        row: np.ndarray, hashes: np.ndarray, hash_bits: int = bits
    ) -> np.ndarray:
        return row << hash_bits | (hashes >> (64 - hash_bits)).view(np.int64)

    doc_lengths = np.bincount(words.row, minlength=num_docs)
    is_repeat = np.zeros(len(words.row), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (words.hash[lag:] == words.hash[:-lag]) & (
            words.row[lag:] == words.row[:-lag]
        )
    shape = np.where(
        is_repeat, 0, np.minimum(words.end - words.start, _MAX_SHAPE_LENGTH)
    )
    shape = 32 * shape + 4 * words.kind + 2 * words.starts_upper + words.ends_upper
    stem_keys = [
        pack_keys(row, mix64(hashes)) for row, hashes in map(words.stems, _STEM_LENGTHS)
    ]
    term_keys = np.concatenate(
        [
            pack_keys(words.row, words.hash),
            pack_keys(words.row, mix64(shape)),
            *stem_keys,
        ]
    )
    term_keys, term_counts = np.unique(term_keys, return_counts=True)

    trigram_starts = np.flatnonzero(words.row[2:] == words.row[:-2])
    trigram_keys = np.sort(
        pack_keys(
            words.row[trigram_starts], hash_windows(words.hash, 3)[trigram_starts], 40
        )
    )
    duplicate_counts = np.bincount(
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40,
        minlength=num_docs,
    )
    doc_features = [
        np.frexp(doc_lengths)[1],
        _DIVERSITY_BUCKETS * duplicate_counts // np.maximum(doc_lengths, 1),
    ]
    doc_feature_keys = [
        pack_keys(np.arange(num_docs), mix64((i << 16) + buckets))
        for i, buckets in enumerate(doc_features, 1)
    ]
    doc_feature_keys = np.sort(np.concatenate(doc_feature_keys))

    insert_idx = np.searchsorted(term_keys, doc_feature_keys)
    values = np.insert(
        np.sqrt(term_counts / doc_lengths[term_keys >> bits]),
        insert_idx,
        _DOC_FEATURE_VALUE,
    ).astype(np.float32)
    all_keys = np.insert(term_keys, insert_idx, doc_feature_keys)
    return SparseRows(
        np.bincount(all_keys >> bits),
        (all_keys & ((1 << bits) - 1)).astype(np.int32),
        values,
    )
