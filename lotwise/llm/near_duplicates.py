"""Find near-duplicate groups with bottom-k MinHash sketches, verified against the full shingle sets.

A sketch is the k smallest values of one hash function over a document's shingles (Broder, "On the resemblance and
containment of documents", 1997). Candidate pairs come from an inverted index on those values. Each candidate must
pass a similarity estimate based on the sketch of its union, and then the exact Jaccard test.

Posting lists are never truncated or expanded into all pairs:

1. Documents with identical shingle sets are deduplicated up front.
2. Similar sketches share many values, so each document can be omitted from its longest posting lists and still share
   a list with every match. This stops common lines and passages from generating candidates.
3. Each member of a posting list is compared with two leaders of that list, which connects a group of duplicates in
   linear time.
4. Documents in posting lists that still span several components are resolved exactly, by applying the prefix and
   positional filters of Xiao, Wang, Lin and Yu ("Efficient similarity joins for near duplicate detection", 2008) to
   the shingles they share with other components. The most likely candidates are checked first, then all that remain.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    counts_to_offsets,
    group_sums,
    hash_spans,
    hash_windows,
    to_list_array,
    indices_within_groups,
    mix64,
    to_utf8_buffer,
)
from lotwise.llm.frames import select_id_and_text, exclude_documents
from lotwise.plans.graphs import connected_components
from lotwise.plans.joins import broadcast_if_small, skew_aware_join, top_n_per_group
from lotwise.sources.scratch import materialize, materialize_result

_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest_1 long, digest_2 long, hashes array<long>"
)
_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_MEMBER_COLUMNS = ["doc_id", "label", "size", "reach"]
_INITIAL_CANDIDATES = 16
_MEMBERS_PER_TILE = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    sketch_size: int = 64,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two documents are linked
    if their Jaccard similarity is at least ``percent``; shingles are compared by 64-bit hash. ``component_id`` is the
    smallest id in the connected component, and that document is the one ``kept``. The false negative rate of the
    sketches is below ``miss_rate`` for a pair exactly at the threshold, and far lower for more similar pairs.

    Null, empty or blank text has no shingles and no links, and a row with a null id has no links; both are kept.
    Rows that share an id each get an output row and are linked as one document. Text is never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    similarity_filter = _SimilarityFilter(percent, sketch_size, miss_rate)
    compute_shingles = partial(_compute_shingle_sets, width=shingle_words)

    def compute_groups() -> DataFrame:
        sketches = materialize(
            texts.mapInArrow(
                partial(compute_shingles, keep=sketch_size), _SHINGLE_SET_SCHEMA
            )
        )
        members = materialize(_with_canonical_id(sketches))
        duplicate_ids = materialize(
            members.where(F.col("doc_id") != F.col("original")).select("doc_id")
        )
        sketches = sketches.where(F.col("doc_id").isNotNull()).join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
        )
        postings = materialize(_build_sketch_index(sketches, similarity_filter))

        indexed_ids = broadcast_if_small(
            materialize(postings.select("doc_id").distinct())
        )
        shingle_sets = texts.join(indexed_ids, "doc_id", "left_semi").mapInArrow(
            compute_shingles, _SHINGLE_SET_SCHEMA
        )
        shingle_sets = materialize(
            shingle_sets.select(
                "doc_id", "hashes", F.slice("hashes", 1, sketch_size).alias("sketch")
            )
        )
        labels = connected_components(
            similarity_filter.links(_generate_leader_pairs(postings), shingle_sets)
        )

        unresolved_docs = materialize(
            _filter_cross_component_values(_with_component_labels(postings, labels))
            .select("doc_id", "label")
            .distinct()
        )
        candidates = materialize(
            _build_prefix_index(
                shingle_sets.join(broadcast_if_small(unresolved_docs), "doc_id"),
                percent,
            )
        )
        for generate_pairs in (
            _generate_top_candidate_pairs,
            _generate_remaining_pairs,
        ):
            candidates = materialize(
                _filter_unresolved_members(_with_component_labels(candidates, labels))
            )
            if candidates.isEmpty():
                break
            labels = connected_components(
                similarity_filter.links(generate_pairs(candidates), shingle_sets).union(
                    labels.select("node", "label")
                )
            )
        return _assign_component_ids(members, labels)

    return materialize_result(docs.sparkSession, compute_groups)


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicate_groups` marks as ``kept``, with all their columns."""
    return exclude_documents(
        docs,
        find_near_duplicate_groups(docs, percent, shingle_words).where(~F.col("kept")),
    )


class _SimilarityFilter:
    """Two-stage filter for candidate pairs: a sketch-based estimate followed by the exact Jaccard test."""

    def __init__(self, percent: int, sketch_size: int, miss_rate: float) -> None:
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        threshold, k = percent / 100, sketch_size
        binomial_cdf = accumulate(
            comb(k, n) * threshold**n * (1 - threshold) ** (k - n) for n in range(k)
        )
        self._percent = percent
        self._sketch_size = sketch_size
        self._needed = max(
            1, sum(probability <= miss_rate for probability in binomial_cdf)
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of sketch values a set of this size must share with another to pass the estimate."""
        return F.least(F.lit(self._needed), F.ceil(size * self._percent / 100))

    def links(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the ``(a, b)`` pairs that meet the similarity threshold. A ``b`` may appear in any number of pairs."""
        union_sketch = F.slice(
            F.sort_array(F.array_union("of_a", "of_b")), 1, self._sketch_size
        )
        sketch_overlap = F.size(
            F.array_intersect(F.array_intersect("of_a", "of_b"), union_sketch)
        )
        likely_pairs = _join_pair_sets(pairs, shingle_sets, "sketch").where(
            sketch_overlap >= self.least_overlap(F.size(union_sketch))
        )

        intersection_size = F.size(F.array_intersect("of_a", "of_b")).cast("long")
        total_size = F.size("of_a").cast("long") + F.size("of_b")
        pairs_with_sets = _join_pair_sets(
            likely_pairs.select("a", "b"), shingle_sets, "hashes"
        )
        return pairs_with_sets.where(
            (100 + self._percent) * intersection_size >= self._percent * total_size
        ).select("a", "b")


def _join_pair_sets(
    pairs: DataFrame, shingle_sets: DataFrame, column: str
) -> DataFrame:
    for side in ("a", "b"):
        pairs = skew_aware_join(
            pairs,
            shingle_sets.select(
                F.col("doc_id").alias(side), F.col(column).alias(f"of_{side}")
            ),
            side,
        )
    return pairs


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Map each document to the smallest id among documents with the same non-empty shingle set."""
    canonical_ids = (
        sketches.where(F.col("size") > 0)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("doc_id").alias("original"))
    )
    canonical_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("original", "doc_id"))
    joined = skew_aware_join(
        sketches.drop("hashes"), canonical_ids, _DIGEST_COLUMNS, "left"
    )
    return joined.select("doc_id", "size", canonical_id.alias("original"))


def _build_sketch_index(
    sketches: DataFrame, similarity_filter: _SimilarityFilter
) -> DataFrame:
    """Build an inverted index on each shared sketch ``value``, omitting documents from their longest posting lists.

    A pair that shares n values still co-occurs under the rarest one if both documents omit their n - 1 most frequent.
    """
    postings = sketches.select("doc_id", "size", F.explode("hashes").alias("value"))
    list_lengths = (
        postings.groupBy("value")
        .agg(F.count("*").alias("length"))
        .where(F.col("length") > 1)
    )
    doc_window = Window.partitionBy("doc_id")
    ranked = skew_aware_join(postings, list_lengths, "value").withColumns(
        {
            "nth_longest": F.row_number().over(
                doc_window.orderBy(F.desc("length"), "value")
            ),
            "company": F.sum("length").over(doc_window),
        }
    )
    return ranked.where(
        F.col("nth_longest") >= similarity_filter.least_overlap(F.col("size"))
    ).drop("length", "nth_longest")


def _generate_leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each document with its posting list's leaders: the shortest document and the one that overlaps others most."""
    leaders = postings.groupBy("value").agg(
        F.min(F.struct("size", "doc_id"))["doc_id"].alias("shortest"),
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("most_typical"),
    )
    with_leaders = skew_aware_join(
        postings.select("value", F.col("doc_id").alias("a")), leaders, "value"
    )
    pairs = with_leaders.select(
        "a", F.explode(F.array("shortest", "most_typical")).alias("b")
    )
    return pairs.where(F.col("a") != F.col("b")).distinct()


def _with_component_labels(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Set ``label`` to each document's current connected component, defaulting to its own id."""
    joined = postings.drop("label").join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("label", F.coalesce("label", "doc_id"))


def _filter_cross_component_values(postings: DataFrame) -> DataFrame:
    """Keep rows whose ``value`` occurs under more than one ``label``, and add that value's ``frequency``."""
    spans_components = (F.min("label") < F.max("label")).alias("mixed")
    value_stats = postings.groupBy("value").agg(
        F.count("*").alias("frequency"), spans_components
    )
    return skew_aware_join(postings, value_stats.where("mixed").drop("mixed"), "value")


def _build_prefix_index(labelled_sets: DataFrame, percent: int) -> DataFrame:
    """Index each document under every shingle that could be the rarest it shares with a match in another component.

    The overlap is then limited to that shingle and the more frequent ones. ``reach`` is the largest candidate set
    size for which that overlap still meets the threshold.
    """
    size = F.size("hashes").cast("long").alias("size")
    shingles = labelled_sets.select("doc_id", "label", size, "hashes").withColumn(
        "value", F.explode("hashes")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), "value"
    )
    ranked = _filter_cross_component_values(shingles).withColumn(
        "left", F.row_number().over(frequency_window).cast("long")
    )
    max_candidate_size = F.floor(F.col("left") * (100 + percent) / percent) - F.col(
        "size"
    )
    prefix_shingles = ranked.where(100 * F.col("left") >= percent * F.col("size"))
    return prefix_shingles.select(
        "value", "doc_id", "size", max_candidate_size.alias("reach")
    )


def _filter_unresolved_members(postings: DataFrame) -> DataFrame:
    """Keep the posting list members that could still link two components.

    Members outside their list's largest component are flagged as ``seeking`` and form the probe side of the pair joins.
    """
    component_stats = postings.groupBy("value", "label").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    list_stats = component_stats.groupBy("value").agg(
        F.max(F.struct("members", "label"))["label"].alias("largest_group"),
        F.ceil(F.sum("members") / _MEMBERS_PER_TILE).alias("tiles"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("groups"),
    )
    size_filters = [
        F.col("reach") >= F.col("least_size"),
        F.col("size") <= F.col("most_reach"),
    ]
    members = skew_aware_join(
        postings.select("value", *_MEMBER_COLUMNS),
        list_stats.where(F.col("groups") > 1),
        "value",
        where=size_filters,
    )
    return members.select(
        "value",
        *_MEMBER_COLUMNS,
        "tiles",
        (F.col("label") != F.col("largest_group")).alias("seeking"),
    )


def _generate_top_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``seeking`` member with the top members of its posting list, ranked by slack (``reach - size``)."""
    slack_order = [F.col("size") - F.col("reach"), F.xxhash64("value", "doc_id")]
    return _join_feasible_pairs(
        members.where("seeking"),
        top_n_per_group(members, ["value"], slack_order, _INITIAL_CANDIDATES),
        ["value"],
    )


def _generate_remaining_pairs(members: DataFrame) -> DataFrame:
    """Pair each remaining ``seeking`` member with its entire posting list, salting long lists across tiles."""
    probes = members.where("seeking").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    return _join_feasible_pairs(
        probes,
        members.withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles")),
        ["value", "tile"],
    )


def _join_feasible_pairs(
    probes: DataFrame, members: DataFrame, join_keys: list[str]
) -> DataFrame:
    sides = (
        df.select(*join_keys, F.struct(*_MEMBER_COLUMNS).alias(side))
        for df, side in ((probes, "a"), (members, "b"))
    )
    pairs = skew_aware_join(
        *sides,
        join_keys,
        where=[
            F.expr("a.label != b.label AND a.size <= b.reach AND b.size <= a.reach")
        ],
    )
    return pairs.select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")
    ).distinct()


def _assign_component_ids(members: DataFrame, labels: DataFrame) -> DataFrame:
    min_ids = skew_aware_join(
        labels, labels.groupBy("label").agg(F.min("node").alias("smallest")), "label"
    )
    joined = skew_aware_join(
        members,
        min_ids.select(F.col("node").alias("original"), "smallest"),
        "original",
        "left",
    )
    component_id = F.coalesce("smallest", "original")
    return joined.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_shingle_sets(
    batches: Batches, width: int, keep: int | None = None
) -> Batches:
    """Yield each text's shingle set size, a 128-bit digest of the set, and its hashes in ascending order.

    If ``keep`` is set, only the ``keep`` smallest hashes are included.
    """
    for batch in split_batches_by_bytes(batches):
        hashes, counts = _hash_shingles(batch["text"], width)
        for start, stop in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = (hashes != np.roll(hashes, 1)) | (
            indices_within_groups(counts) == 0
        )
        hashes, sizes = hashes[is_first_occurrence], group_sums(
            is_first_occurrence.astype(np.int64), counts
        )
        digests = [
            group_sums(values, sizes).view(np.int64)
            for values in (hashes, mix64(hashes))
        ]
        output_sizes = sizes if keep is None else np.minimum(sizes, keep)
        smallest_hashes = hashes[
            np.repeat(counts_to_offsets(sizes)[:-1], output_sizes)
            + indices_within_groups(output_sizes)
        ]
        columns = [
            batch["doc_id"],
            sizes,
            *digests,
            to_list_array(smallest_hashes, output_sizes),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "size", *_DIGEST_COLUMNS, "hashes"]
        )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle in document order, and the shingle count of each text."""
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    data = np.insert(data, offsets, ord(" "))
    offsets = offsets + np.arange(len(offsets))
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)

    # Zero-pad each text so that windows never cross into the next text and short texts still fill one window.
    padded_hashes = np.insert(
        hash_spans(data, starts, ends), np.repeat(word_offsets[1:], width), 0
    )
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    padded_offsets = word_offsets[:-1] + width * np.arange(len(word_counts))
    return (
        hash_windows(padded_hashes, width)[
            np.repeat(padded_offsets, counts) + indices_within_groups(counts)
        ].view(np.int64),
        counts,
    )
