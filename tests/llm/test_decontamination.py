"""Tests for detecting verbatim and reparameterized benchmark contamination. All questions are synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from lotwise.llm import queries
from lotwise.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, table, with_extra_columns

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {2} {4} to school and {1} walks {3} {4} more than {5} does. How far do {6} and {7} walk in all?"
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 3, 2, "miles", "Alice", "Alice", "Bob"
)
PASSAGE = " ".join(random_words(1, 40))


def test_detects_verbatim_copies_and_consistent_variants(spark):
    short_text = "Wie groß ist diese Straße eigentlich?"
    cjk_text = "太郎は毎日学校まで歩いて行きますが何分かかりますか"
    benchmark = [
        (1, QUESTION),
        (9, QUESTION),
        (2, PASSAGE),
        (3, short_text),
        (4, "too short"),
        (5, None),
        (6, cjk_text),
    ]
    leaks = {
        f"Homework: {QUESTION} Thanks.": (1, True),
        QUESTION.upper().replace(" ", " —\n"): (1, True),
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Zoë", "12.5", "forty", "km", "Mary Ann", "Mary Ann", "Zoë"
        ): (1, False),
        " ".join(PASSAGE.split()[10:23]): (2, True),
        "filler " * 150_000 + PASSAGE: (2, True),
        f"Sie fragt: „{short_text.upper()}“": (3, True),
        f"問題：{cjk_text}。": (6, True),
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        QUESTION_TEMPLATE.format("Carl", "Dina", 5, 7, "km", "Emil", "Fay", "Gus"),
        " ".join(PASSAGE.split()[10:22]),
        " ".join(reversed(PASSAGE.split())),
        " ".join(PASSAGE.split()[:7]),
        " ".join(PASSAGE.split()[7:14]),
        "Alice walks 3 miles to work, which is too short for Bob.",
    ]
    docs = with_extra_columns(
        table(spark, enumerate([*leaks, *clean_texts])), "item_id", "hash", "position"
    )
    matches = find_contamination(
        docs.coalesce(1).sortWithinPartitions("doc_id"),
        table(spark, benchmark, ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id", "verbatim") == [
        (n, *leak) for n, leak in enumerate(leaks.values())
    ]


def test_handles_null_ids_and_duplicate_rows(spark):
    docs = table(
        spark, [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, None), (2, None)]
    )
    benchmark = with_extra_columns(
        table(spark, [(None, PASSAGE)], ITEMS_SCHEMA), "doc_id"
    )
    flagged, clean = (True, 1, 40), (2, False, 0, 0)
    assert collect_sorted_rows(flag_contaminated(docs, benchmark)) == [
        (None, *flagged),
        (1, *flagged),
        (1, *flagged),
        clean,
        clean,
    ]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == [(2, None)] * 2


def test_empty_corpus_or_benchmark_produces_no_matches(spark):
    assert (
        find_contamination(
            table(spark, [(1, PASSAGE)]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, PASSAGE)], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_leaked_benchmarks_flags_documents_containing_a_benchmark_item(
    spark, data_root
):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    folder = data_root / "sf0.01"
    items = [
        normalize_text(item)
        for item in pq.read_table(folder / "benchmark.parquet").to_pylist()
    ]
    texts = {
        doc["doc_id"]: normalize_text(doc)
        for doc in pq.read_table(folder / "documents.parquet").to_pylist()
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            queries.leaked_benchmarks(spark, str(folder)), "doc_id", "contaminated"
        )
        == expected
    )
