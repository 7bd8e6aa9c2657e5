"""Test the corpus pipeline end to end."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import SparkSession

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_words,
    table,
    with_extra_columns,
)

QUESTION = " ".join(random_words(-1_000, 20))


def write_corpus(
    spark: SparkSession, data_dir: Path, docs: list[tuple], labels: list[tuple]
) -> str:
    tables = {
        "documents": with_extra_columns(
            table(spark, docs, DOCUMENTS_SCHEMA), "kept", "rate", "size"
        ),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(
            spark, [(1, QUESTION), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {n: " the ".join(random_words(n, 40)) for n in range(120)}
    low_quality = {n: "!!! ".join(random_words(n, 40)).upper() for n in range(200, 240)}
    duplicate_or_contaminated = {
        300: clean[5],
        301: f"{clean[6]} more",
        302: f"{' the '.join(random_words(302, 40))} {QUESTION}",
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 400))
    texts = clean | low_quality | duplicate_or_contaminated | edge_cases
    docs = [
        (n, text, None, "a" if 20 <= n < 120 else None, text and len(text) or None)
        for n, text in texts.items()
    ]
    docs += [docs[7], (None, None, None, None, None)]
    labels = [(n, 1, 0) for n in range(0, 120, 2)] + [
        (n, 0, 0) for n in (*range(200, 240, 2), *edge_cases)
    ]

    rows = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, labels)
    ).collect()
    counts_by_id = Counter(row.doc_id for row in rows)
    assert not counts_by_id.keys() & (low_quality | duplicate_or_contaminated).keys()
    assert [counts_by_id[n] for n in range(20)] == [
        6 if n == 7 else 3 for n in range(20)
    ]
    assert 40 < sum(counts_by_id[n] for n in range(20, 120)) < 75
    assert all(
        row.text == texts.get(row.doc_id)
        and row.kept == row.rate == row.size == "theirs"
        for row in rows
    )
    assert (
        len({(row.shard, row.slot) for row in rows}) == len(rows)
        and len({row.shard for row in rows}) == 40
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
