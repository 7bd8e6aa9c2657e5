"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import pytest

from lotwise.llm import near_duplicates, queries
from lotwise.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from lotwise.llm.queries_sql import NEAR_DUPLICATES
from tests.comparing import in_order, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, table, with_extra_columns


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            component[a] != component[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((component[a], component[b]))
            component = [low if label == high else label for label in component]
    return [
        (n, len(shingles[n]), label, label == n) for n, label in enumerate(component)
    ]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            random_words(seed, num_edits),
        )
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


def test_groups_match_brute_force_near_threshold(spark):
    base, passage, long_doc, boundary_doc = (
        random_words(seed, count)
        for seed, count in ((1, 120), (2, 64), (3, 400), (4, 105))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One TWO three",
        "one two\tthree",
        "one two",
        "É a b",
        "é a b",
    ]
    texts += [apply_random_edits(base, 1 + n % 4, 100 + n) for n in range(150)]
    texts += [" ".join(passage + random_words(300 + n, 6 + n % 40)) for n in range(150)]
    texts += [" ".join(long_doc[i : i + 100]) for i in range(0, 300, 12)]
    # A Jaccard similarity of 75/100 shingles meets the threshold; 56/75 does not.
    texts += [" ".join(boundary_doc[:count]) for count in (104, 79, 60)]
    random.Random(0).shuffle(texts)
    docs = with_extra_columns(
        table(spark, enumerate(texts)), "size", "label", "hashes", "kept"
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs)
    ) == brute_force_clusters(texts)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each similarity filter call."""
    counts = []
    original_links = near_duplicates._SimilarityFilter.links

    def links_spy(self, pairs, shingle_sets):
        counts.append(pairs.count())
        return original_links(self, pairs, shingle_sets)

    monkeypatch.setattr(near_duplicates._SimilarityFilter, "links", links_spy)
    return counts


def test_many_variants_near_threshold_need_few_comparisons(spark, compared):
    base = random_words(1, 150)
    texts = [apply_random_edits(base, 1 + n % 8, 10 + n) for n in range(1_000)]
    assert collect_sorted_rows(
        find_near_duplicate_groups(table(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)
    assert sum(compared) < 40 * len(texts)


def test_large_groups_and_shared_passage_avoid_all_pairs_comparison(spark, compared):
    base = random_words(1, 200)
    passage = random_words(2, 80)
    texts = ["the same text every time"] * 1_000 + [
        apply_random_edits(base, 1, 10 + n) for n in range(1_000)
    ]
    texts += [" ".join(passage + random_words(2_000 + n, 30)) for n in range(1_000)]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(table(spark, enumerate(texts))),
        "doc_id",
        "component_id",
    )
    assert actual == [(n, n // 1_000 * 1_000 if n < 2_000 else n) for n in range(3_000)]
    assert sum(compared) < 25 * len(texts)


def test_keeps_null_ids_and_treats_repeated_ids_consistently(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "a b"),
        (3, None),
    ]
    docs = with_extra_columns(table(spark, rows), "unwanted_id")
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, "theirs") for row in rows if row[0] != 2
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{data_root}/sf0.01/documents.parquet'"
        )
        expected = in_order(connection.sql(NEAR_DUPLICATES).fetchall())
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, str(data_root / "sf0.01")))
        == expected
    )
