"""Test the factorisation machine against its definition, and the classifier on held-out data."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from airward.llm.classifier import QualityClassifier
from airward.llm.factorization import FactorizationMachine, SparseRows
from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
    with_extra_columns,
)

ROWS = SparseRows(
    np.array([0, 3, 4, 8]), np.array([0, 2, 5, 1, 0, 1, 3, 4]), np.linspace(-1, 2, 8)
)


def test_linear_time_score_matches_pairwise_sum():
    weights, *_ = parameters = np.random.default_rng(1).normal(0, 0.4, (4, 6))
    expected = []
    for start, end in zip(ROWS.offsets, ROWS.offsets[1:]):
        entries = list(zip(ROWS.features[start:end], ROWS.values[start:end]))
        pairwise_sum = sum(
            parameters[1:, i] @ parameters[1:, j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        expected.append(
            1 / (1 + np.exp(-pairwise_sum - sum(weights[i] * x for i, x in entries)))
        )
    assert FactorizationMachine(parameters).probabilities(ROWS) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_difference():
    parameters, direction = np.random.default_rng(2).normal(0, 0.4, (2, 4, 6))
    labels = np.array([1, 0, 0])

    def compute_loss(step):
        probabilities = FactorizationMachine(
            parameters + step * direction
        ).probabilities(ROWS)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    directional_derivative = (
        FactorizationMachine(parameters).gradient(ROWS, labels) * direction
    ).sum()
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_learns_structure_and_metadata_interaction_from_bounded_sample(spark):
    # Uppercase text is high quality in one source and low quality in the other, which a linear model cannot express.
    rng = random.Random(3)
    texts = [
        generate_text(rng, 40).upper() if doc_id % 2 else generate_text(rng, 40)
        for doc_id in range(900)
    ]
    docs = make_corpus(
        spark, texts, source=[("web", None)[doc_id // 2 % 2] for doc_id in range(900)]
    )
    labels = spark.range(600).selectExpr(
        "id AS doc_id", "int(id % 4 IN (0, 3)) AS quality"
    )
    model = QualityClassifier.fit(docs, labels, ["source"], max_training_rows=400)
    holdout_df = with_extra_columns(docs.where("doc_id >= 600"), "score")
    expected = [
        (doc_id, "clutter") for doc_id in range(600, 900) if doc_id % 4 in (0, 3)
    ]
    assert values(model.keep_good(holdout_df), "doc_id", "score") == expected
    duplicated_df = docs.union(docs).repartition(4)
    retrained_model = QualityClassifier.fit(
        duplicated_df, labels.union(labels), ["source"], max_training_rows=400
    )
    assert np.array_equal(retrained_model.machine.parameters, model.machine.parameters)

    edge_case_df = with_extra_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS, generate_text(rng, 300_000)]),
        "score",
        "tags",
    )
    scores = [row["score"] for row in collect_sorted_by_id(model.score(edge_case_df))]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_fit_is_order_independent_with_duplicate_ids(spark):
    texts = ["plain words here", "BUY NOW !!!"]
    labels = spark.sql("SELECT 1 AS doc_id, 1 AS quality")
    model, reversed_model = (
        QualityClassifier.fit(make_corpus(spark, ordering, [1, 1]), labels)
        for ordering in (texts, texts[::-1])
    )
    assert np.array_equal(model.machine.parameters, reversed_model.machine.parameters)


def test_scores_default_to_half_without_valid_labels(spark):
    docs = make_corpus(spark, ["a b", "c", None], [1, 2, None])
    labels = spark.sql(
        "VALUES (1, NULL), (2, 7), (NULL, 1), (9, 0) AS t(doc_id, quality)"
    )
    model = QualityClassifier.fit(docs, labels)
    assert values(model.score(docs), "score") == [0.5] * 3
    assert model.score(docs.where(lit(False))).count() == 0
