"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Matching ignores case and punctuation. Each text yields two token sequences: a verbatim one, and a template in which
numbers, names, units and personal pronouns are typed placeholders (slots). Sliding windows of words (n-grams) are
hashed and joined to those of the benchmark. A template match counts only if the substitution is consistent: each
value in the item maps to a single value in the document, and distinct names map to distinct names.

A bounded-size Bloom filter drops nearly all corpus windows map-side, before any shuffle. It has no false negatives,
so it never drops a window that occurs in the benchmark.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    counts_to_offsets,
    hash_windows,
    to_list_array,
)
from lotwise.llm.frames import clean_text_column, select_id_and_text, exclude_documents
from lotwise.llm.words import DIGIT, WordBatch, WordSplitter
from lotwise.plans.joins import broadcast_if_small, skew_aware_join
from lotwise.sources.scratch import materialize

_LITERAL, _NUMBER, _NAME, _UNIT, _PRONOUN = range(5)

# English vocabulary per slot type. Digits also count as numbers, and any other capitalised word counts as a name.
_SLOT_WORDS = {
    _NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
        billion dozen""",
    _UNIT: """mm cm m km meter meters metre metres centimeters centimetres kilometer kilometers kilometre kilometres
        inch inches ft foot feet yard yards mile miles acres hectares mg g kg gram grams kilogram kilograms oz ounce
        ounces lb lbs pound pounds ton tons tonnes ml liter liters litre litres cup cups pints gallon gallons second
        seconds minute minutes hour hours day days week weeks month months year years mph degrees percent cent cents
        dollar dollars euro euros yen rupees""",
    _PRONOUN: "he she him her his hers himself herself",
}

_WINDOW_SCHEMA = "doc_id long, verbatim boolean, hash long, position long, length long, slots array<tinyint>, fillers array<long>"
# The Bloom filter has 2 ** 15 to 2 ** 22 blocks of 64 bits. Each window sets three bits in a single block.
_BLOOM_FILTER_LOG2_SIZES = (15, 22)
_BLOOM_FILTER_SHIFTS = (0, 6, 12)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.8,
    min_item_words: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``matched_words`` and ``verbatim`` for each benchmark item found in a document.

    A document contains an item if matching windows of ``window_size`` words cover ``min_words`` of the item's words,
    or a ``min_coverage`` fraction of a shorter item. At least half of a window must be literal words. A span of
    template windows counts if at least ``min_consistency`` of its slots agree with a single substitution of values.

    An item shorter than a window must match in full. Items with fewer than ``min_item_words`` words never match, nor
    do null or empty texts. Items are deduplicated by text, keeping the smallest id. Rows that share an id, including
    null, count as one document or item. Texts are searched without truncation, other columns are ignored, and the
    result is empty if either input is empty.
    """
    items = benchmark.groupBy(clean_text_column("text")).agg(
        F.min(F.col("item_id").cast("long")).alias("doc_id")
    )
    all_widths = range(min(min_item_words, window_size), window_size + 1)
    item_windows = items.mapInArrow(
        partial(_generate_windows, widths=all_widths), _WINDOW_SCHEMA
    )
    item_windows = materialize(
        item_windows.where(F.size("slots") == F.least(F.lit(window_size), "length"))
    )

    widths, num_windows = item_windows.agg(
        F.collect_set(F.size("slots")), F.count("*")
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, num_windows)
    )
    doc_windows = select_id_and_text(docs).mapInArrow(
        partial(_generate_windows, widths=widths, sieve=bloom_filter), _WINDOW_SCHEMA
    )

    item = F.struct(
        F.col("doc_id").alias("id"), "verbatim", "position", "length", "fillers"
    ).alias("item")
    item_lookup = broadcast_if_small(
        item_windows.select("hash", item), F.lit(window_size + 8)
    )
    matches = skew_aware_join(
        doc_windows,
        item_lookup,
        "hash",
        where=[F.col("verbatim") == F.col("item.verbatim")],
    )
    spans = _aggregate_aligned_spans(matches).where(
        F.col("consistency") >= min_consistency
    )

    covered = spans.withColumn("place", F.explode("places")).groupBy(
        "doc_id", "item_id", "verbatim", "item_words"
    )
    meets_threshold = F.col("matched_words") >= F.least(
        F.lit(min_words), min_coverage * F.col("item_words")
    )
    contaminated = covered.agg(
        F.size(F.collect_set("place")).cast("long").alias("matched_words")
    ).where(meets_threshold)
    return contaminated.groupBy("doc_id", "item_id").agg(
        F.max("matched_words").alias("matched_words"),
        F.bool_or("verbatim").alias("verbatim"),
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and total ``matched_words`` for every row of ``docs``."""
    totals = find_contamination(docs, benchmark).groupBy(
        F.col("doc_id").alias("leaky_id")
    )
    totals = totals.agg(
        F.count("*").alias("n_items"), F.sum("matched_words").alias("matched_words")
    )
    ids = select_id_and_text(docs).select("doc_id")
    flagged = ids.join(totals, F.col("doc_id").eqNullSafe(F.col("leaky_id")), "left")
    flagged = flagged.fillna(0, ["n_items", "matched_words"])
    return flagged.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "matched_words",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_contamination` finds an item. All columns are preserved."""
    return exclude_documents(docs, find_contamination(docs, benchmark))


def _build_bloom_filter(item_windows: DataFrame, num_windows: int) -> np.ndarray:
    log2_size = int(np.clip((2 * num_windows).bit_length(), *_BLOOM_FILTER_LOG2_SIZES))
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.expr(f"shiftleft(1L, int(hash >> {shift} & 63))")
            for shift in _BLOOM_FILTER_SHIFTS
        ),
    )
    nonzero_blocks = (
        item_windows.groupBy(F.shiftrightunsigned("hash", 64 - log2_size))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    blocks = np.zeros(1 << log2_size, np.int64)
    blocks[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""
    blocks = bloom_filter[
        (hashes >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    indices = np.flatnonzero(blocks != 0)
    for shift in _BLOOM_FILTER_SHIFTS:
        indices = indices[blocks[indices] >> (hashes[indices] >> shift & 63) & 1 == 1]
    return indices


def _aggregate_aligned_spans(matches: DataFrame) -> DataFrame:
    """Group matching windows by the item's offset in the document. Group size is bounded by the item's length.

    ``places`` holds the item word positions that the windows cover. ``consistency`` is 1 minus the fraction of
    conflicting slots. A conflict is each extra document value mapped to the same item value, and each extra item name
    mapped to the same document name.
    """

    def align_word(slot: Column, index: Column) -> Column:
        values = F.struct(
            F.col("item.fillers")[index].alias("asked"),
            F.col("fillers")[index].alias("found"),
        )
        return F.struct(
            (F.col("item.position") + index).alias("place"),
            slot.alias("slot"),
            values.alias("values"),
        )

    def count_conflicts(slots: Column, side: str) -> Column:
        return F.size(F.array_distinct(slots["values"])) - F.size(
            F.array_distinct(slots["values"][side])
        )

    words = matches.select(
        "doc_id",
        F.col("item.id").alias("item_id"),
        "verbatim",
        F.col("item.length").alias("item_words"),
        (F.col("position") - F.col("item.position")).alias("shift"),
        F.explode(F.transform("slots", align_word)).alias("word"),
    )
    spans = words.groupBy(*words.columns[:-1]).agg(F.collect_set("word").alias("words"))
    slots = F.filter("words", lambda word: word["slot"].isin(_NUMBER, _NAME, _UNIT))
    names = F.filter("words", lambda word: word["slot"] == _NAME)
    conflicts = count_conflicts(slots, "asked") + count_conflicts(names, "found")
    return spans.withColumns(
        {
            "places": F.col("words.place"),
            "consistency": 1 - conflicts / F.greatest(F.size(slots), F.lit(1)),
        }
    )


class _TokenSequence(NamedTuple):
    """Per-token arrays for a batch: the source ``row`` index, the ``slot`` type and the word hash (``filler``)."""

    verbatim: bool
    row: np.ndarray
    slot: np.ndarray
    filler: np.ndarray


def _generate_windows(
    batches: Batches, widths: Sequence[int], sieve: Broadcast | None = None
) -> Batches:
    """Yield the verbatim and template windows of each text, prefiltered by the Bloom filter ``sieve`` if given."""
    splitter = WordSplitter(symbols=False)
    slot_vocab = splitter.split(list(_SLOT_WORDS.values()))
    for batch in split_batches_by_bytes(batches):
        words = splitter.split(batch["text"].to_pylist())
        verbatim_tokens = _TokenSequence(
            True, words.row, np.zeros(len(words.row), np.int8), words.hash
        )
        for tokens in (verbatim_tokens, _build_template_sequence(words, slot_vocab)):
            for width in widths:
                window_batch = _build_window_batch(
                    tokens, batch["doc_id"], width, sieve
                )
                if len(window_batch):
                    yield window_batch


def _build_template_sequence(words: WordBatch, slot_vocab: WordBatch) -> _TokenSequence:
    """Assign slot types. Adjacent slots of one type ("3.5", "Mary Ann") are merged, keeping the last word's hash."""
    vocab_slots = np.append(
        np.array(list(_SLOT_WORDS))[slot_vocab.row], _LITERAL
    ).astype(np.int8)
    slot = vocab_slots[
        pc.index_in(words.hash, pa.array(slot_vocab.hash)).fill_null(-1).to_numpy()
    ]
    slot[(slot == _LITERAL) & words.starts_upper & ~words.ends_upper] = _NAME
    slot[words.kind == DIGIT] = _NUMBER
    merges_with_next = (
        (slot[:-1] != _LITERAL)
        & (slot[:-1] == slot[1:])
        & (words.start[1:] - words.end[:-1] <= 1)
    )
    merged_indices = np.flatnonzero(
        merges_with_next & (words.row[:-1] == words.row[1:])
    )
    return _TokenSequence(
        False,
        *(
            np.delete(values, merged_indices)
            for values in (words.row, slot, words.hash)
        ),
    )


def _build_window_batch(
    tokens: _TokenSequence, ids: pa.Array, width: int, sieve: Broadcast | None
) -> pa.RecordBatch:
    hashes = hash_windows(
        np.where(tokens.slot == _LITERAL, tokens.filler, tokens.slot.view(np.uint8)),
        width,
    )
    row_offsets = counts_to_offsets(np.bincount(tokens.row, minlength=len(ids)))
    starts = (
        np.arange(len(hashes))
        if sieve is None
        else _probe_bloom_filter(hashes, sieve.value)
    )
    starts = starts[starts + width <= row_offsets[tokens.row[starts] + 1]]
    spans = starts[:, None] + np.arange(width)
    spans = spans[2 * (tokens.slot[spans] == _LITERAL).sum(axis=1) >= width]
    starts = spans[:, 0]
    rows = tokens.row[spans[:, 0]]
    widths = np.full(len(spans), width)
    return pa.record_batch(
        {
            "doc_id": ids.take(rows),
            "verbatim": np.full(len(rows), tokens.verbatim),
            "hash": hashes[starts].view(np.int64),
            "position": starts - row_offsets[rows],
            "length": np.diff(row_offsets)[rows],
            "slots": to_list_array(tokens.slot[spans].ravel(), widths),
            "fillers": to_list_array(
                tokens.filler[spans].ravel().view(np.int64), widths
            ),
        }
    )
