"""Test ordinal regression against known parameters and the quality classifier on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm.frames import read_table
from lotwise.llm.ordinal import SparseRows, fit_calibrated, fit_ordinal
from lotwise.llm.quality import (
    NUM_REVIEW_GRADES,
    drop_low_quality,
    fit_quality_model,
    labels_to_grades,
    score_quality,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, table, with_extra_columns

RATINGS_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = [-1.5, 0.0, 2.0]
    features = rng.normal(size=(30_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.full(len(features), 3),
        np.tile(np.arange(3), len(features)),
        features.ravel(),
    )
    fitted = fit_ordinal([(rows, grades)], size=3, grades=4, penalty=1e-6, steps=200)
    assert fitted[0] == pytest.approx(weights, abs=0.06) and fitted[1] == pytest.approx(
        thresholds, abs=0.06
    )


def test_calibration_corrects_overconfidence_of_overfitted_model():
    rng, num_features = np.random.default_rng(0), 200

    def generate_batch(num_rows: int) -> tuple[SparseRows, np.ndarray]:
        features = rng.normal(size=(num_rows, num_features))
        grades = np.searchsorted(
            [-1.5, 0.0], 3 * features[:, 0] + rng.logistic(size=num_rows)
        )
        return (
            SparseRows(
                np.full(num_rows, num_features),
                np.tile(np.arange(num_features), num_rows),
                features.ravel(),
            ),
            grades,
        )

    def measure_overconfidence(weights: np.ndarray, thresholds: np.ndarray) -> float:
        margins = held_out.times(weights) - thresholds[-1]
        return np.mean(1 / (1 + np.exp(-np.abs(margins)))) - np.mean(
            (margins > 0) == (grades == 2)
        )

    batches, (held_out, grades) = [
        generate_batch(80) for _ in range(5)
    ], generate_batch(5_000)
    assert (
        measure_overconfidence(*fit_ordinal(batches, num_features, 3, 1e-3, 100)) > 0.15
    )
    assert (
        abs(
            measure_overconfidence(
                *fit_calibrated(
                    [[batch] for batch in batches], num_features, 3, 1e-3, 100
                )
            )
        )
        < 0.08
    )


def test_rejects_unseen_variants_of_toxic_word(spark):
    # "grumbl" is a synthetic toxic stem with a different suffix in each document that uses it.
    words_by_id = {n: random_words(n, 20) for n in range(400)}
    docs = table(
        spark,
        [
            (n, ("" if n % 4 else "grumbl") + " ".join(words))
            for n, words in words_by_id.items()
        ],
    )
    model = fit_quality_model(
        docs,
        table(spark, [(n, min(n % 4, 1)) for n in range(300)], RATINGS_SCHEMA),
        grades=2,
    )
    filtered_docs = drop_low_quality(docs.where("doc_id >= 300"), model)
    assert collect_sorted_rows(filtered_docs, "doc_id") == [
        (n,) for n in range(300, 400) if n % 4
    ]


def test_held_out_scores_follow_grade_order(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.1"), "documents")
    ratings = labels_to_grades(read_table(spark, str(data_root / "sf0.1"), "labels"))
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    scored = score_quality(
        docs, fit_quality_model(docs, ratings.where(~is_held_out), NUM_REVIEW_GRADES)
    )
    by_grade = scored.join(ratings.where(is_held_out), "doc_id").groupBy("grade")
    low_quality, toxic, clean = collect_sorted_rows(
        by_grade.agg(F.avg(F.col("kept").cast("int")), F.avg("expected_grade"))
    )
    assert clean[1] > 0.99 and low_quality[1] < 0.05 and toxic[1] < 0.1
    assert low_quality[2] < toxic[2] < clean[2]


def test_scores_edge_case_rows_and_ignores_invalid_ratings(spark):
    grade_markers = ["$$$ spam", "middling", "superb"]
    rows = [
        (n, " ".join([*random_words(n, 10), grade_markers[n % 3]])) for n in range(150)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 200), (None, rows[2][1]), rows[2]]
    docs = with_extra_columns(table(spark, rows), "grade", "score", "kept")
    ratings = [(n, n % 3) for n in range(120)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
        (200, 0),
    ]
    model = fit_quality_model(
        docs, table(spark, ratings, RATINGS_SCHEMA), grades=3, max_rated=100
    )

    scores = collect_sorted_rows(score_quality(docs, model))
    scores_by_id = {row[0]: row[1:] for row in scores}
    assert len(scores) == len(rows) and all(
        0 <= grade <= 2 and 0 <= tail_prob <= 1 for _, grade, tail_prob, _ in scores
    )
    assert (
        scores_by_id[None] == scores_by_id[2] and scores_by_id[200] == scores_by_id[201]
    )
    assert [round(scores_by_id[n][0]) for n in range(120, 150)] == [
        n % 3 for n in range(120, 150)
    ]
    filtered_docs = drop_low_quality(
        docs.where("doc_id BETWEEN 120 AND 149"), model, min_grade=1
    )
    assert collect_sorted_rows(filtered_docs, "doc_id", "kept") == [
        (n, "theirs") for n in range(120, 150) if n % 3
    ]


@pytest.mark.parametrize("ratings", [[], [(1, 2)], [(n, 2) for n in range(3, 90)]])
def test_keeps_all_documents_when_trained_without_low_ratings(spark, ratings):
    extra_rows = [(n, " ".join(random_words(n, 10))) for n in range(3, 101)]
    docs = table(spark, [(1, "some text"), (2, "other words"), *extra_rows])
    model = fit_quality_model(docs, table(spark, ratings, RATINGS_SCHEMA), grades=3)
    assert drop_low_quality(docs, model).count() == 100
    assert score_quality(table(spark, []), model).count() == 0


def test_maps_label_flags_to_grades(spark):
    flags = [(0, 0), (0, 1), (0, None), (1, 1), (1, 0), (1, None), (None, 0)]
    labels = table(
        spark,
        [(n, *pair) for n, pair in enumerate(flags)],
        "doc_id long, quality int, toxic int",
    )
    assert collect_sorted_rows(labels_to_grades(labels)) == list(
        enumerate([0, 0, 0, 1, 2, None, None])
    )
