"""Tests for per-source targets, checked against iterative redistribution, and the resulting resampling."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwise.llm import queries
from lotwise.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    resample_documents,
    compute_sampling_rates,
    with_redraws,
    word_count,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    table,
    with_extra_columns,
)

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"


def compute_expected_allocation(
    sizes: dict[str | None, int],
) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: 1 + n % 3 for n, name in enumerate(sources)}, {}
    while True:
        unit_share = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sources if name not in capped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in sources
            if name not in capped and unit_share * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return {name: unit_share * weights[name] for name in sources} | capped
        capped |= newly_capped


def test_word_count_splits_on_ascii_whitespace(spark):
    counts = collect_sorted_rows(
        table(spark, enumerate(EDGE_CASE_TEXTS)).select(
            "doc_id", word_count().alias("words")
        )
    )
    assert counts == [
        (n, len((text or "").encode().split()))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_targets_match_iterative_redistribution(spark, as_if_large):
    sizes = {None: 40, "": 0, "Z": 1, "a": 90_000, "￿": 7, "🙂": 3} | {
        f"s{n}": n**2 // 8 for n in range(80)
    }
    docs = table(
        spark,
        [
            (n, name, "w " * size or None)
            for n, (name, size) in enumerate(sizes.items())
        ],
        SOURCE_DOCS_SCHEMA,
    )
    rates = compute_sampling_rates(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), word_count()
    )
    assert dict(collect_sorted_rows(rates, "source", "target")) == pytest.approx(
        compute_expected_allocation(sizes)
    )


def test_copy_count_is_the_stochastically_rounded_sampling_rate(spark):
    rates = {"hot": 0.25, "more": 2.5, None: 3.0, "none": 0.0}
    rows = [(n, [*rates, "unlisted"][n % 5], "w") for n in range(20_000)]
    docs = with_extra_columns(
        table(spark, rows, SOURCE_DOCS_SCHEMA), "rate", "plan", "COPY"
    )
    resampled = resample_documents(
        docs, table(spark, rates.items(), "source string, rate double")
    )
    actual = collect_sorted_rows(resampled)
    assert resampled.columns == docs.columns and {row[3:] for row in actual} == {
        ("theirs",) * 3
    }
    assert "Python" not in get_physical_plan(
        resampled
    ) and "Arrow" not in get_physical_plan(resampled)

    copies = Counter(row[0] for row in actual)
    for source, rate in (rates | {"unlisted": 0}).items():
        counts = [copies[n] for n, name, _ in rows if name == source]
        assert set(counts) == {math.floor(rate), math.ceil(rate)} and sum(counts) / len(
            counts
        ) == pytest.approx(rate, abs=0.03)
    repartitioned_result = resample_documents(
        docs.repartition(7), table(spark, rates.items(), "source string, rate double")
    )
    assert collect_sorted_rows(repartitioned_result) == actual


def test_redraws_only_sources_outside_target_tolerance(spark):
    small_sources = [None, *(f"s{n}" for n in range(9))]
    rows = [(n, small_sources[n % 10], 1 + n**2 % 97) for n in range(600)] + [
        (600, None, None)
    ]
    rows += [(n, "large", 1) for n in range(1_000, 21_000)]
    docs = with_extra_columns(
        table(spark, rows, "doc_id long, source string, words long"),
        "plan",
        "redraws",
        "size",
    )
    weights = docs.groupBy("source").agg(F.sum("words").alias("weight"))
    rates = compute_sampling_rates(docs, weights, F.col("words"), budget=1.5)
    targets = pytest.approx(
        dict(collect_sorted_rows(rates, "source", "target")), rel=0.02
    )

    def sum_words_by_source(df):
        return dict(collect_sorted_rows(df.groupBy("source").agg(F.sum("words"))))

    assert sum_words_by_source(resample_documents(docs, rates)) != targets
    assert (
        sum_words_by_source(mix_sources(docs, weights, F.col("words"), budget=1.5))
        == targets
    )
    redraws = dict(
        collect_sorted_rows(
            with_redraws(docs, rates, F.col("words")), "source", "redraws"
        )
    )
    assert redraws["large"] == 0 and max(redraws.values()) > 0


def test_handles_null_ids_duplicate_rows_and_unweighted_sources(spark):
    docs = table(
        spark,
        [
            (None, "a", "x"),
            (1, "a", "x"),
            (1, "a", "x"),
            (2, "a", None),
            (3, "b", "x y z"),
        ],
        SOURCE_DOCS_SCHEMA,
    )
    weights = table(
        spark,
        [("a", 1.0), ("absent", 5.0), ("b", None)],
        "source string, weight double",
    )
    assert (
        collect_sorted_rows(mix_sources(docs, weights, word_count()), "doc_id")
        == [(None,)] * 2 + [(1,)] * 4 + [(2,)] * 2
    )
    assert mix_sources(docs.where(F.lit(False)), weights, word_count()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_source_mix_reports_every_document(spark, data_root, scale):
    docs = pq.read_table(data_root / scale / "documents.parquet").to_pylist()
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = compute_expected_allocation(sizes)
    report = queries.source_mix(spark, str(data_root / scale)).collect()
    for row in report:
        assert row.source_size == sizes[row.source] and math.isclose(
            row.target, targets[row.source]
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
        sampled_sizes[row.source] += row.taken
    assert len(report) == len(docs) and dict(sampled_sizes) == pytest.approx(
        targets, rel=0.03
    )
