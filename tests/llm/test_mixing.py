"""Test mixing sources to target weights."""

import math
import random
from collections import Counter

import pytest

from airward.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    with_source_targets,
)
from tests.helpers import collect_as_dicts, settings, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    with_extra_columns,
    words_of,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "é", "a10", "a2", "b", ""]
    with settings(spark, NO_COALESCE_CONF):
        weights_df = assign_cyclic_weights(
            make_corpus(spark, ["x"] * 8, source=sources), [3, 1, 2]
        )
    assert dict(values(weights_df, "source", "weight")) == {
        "": 3,
        "B": 1,
        "a10": 2,
        "a2": 3,
        "b": 1,
        "é": 2,
        None: 3,
    }


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (1.5, [0, 20, 200, 1445]),
        (0.1, [0, 20, 60.6667, 30.3333]),
        (3, [0, 20, 200, 2000]),
    ],
)
def test_redistributes_excess_from_capped_sources_by_weight(spark, budget, expected):
    sources_df = spark.sql(
        "VALUES (0L, 1D), (10L, 3D), (100L, 2D), (1000L, 1D) AS t(source_size, weight)"
    )
    targets = collect_sorted_by_id(
        with_source_targets(sources_df, budget, 2), "source_size"
    )
    assert [row["target"] for row in targets] == pytest.approx(expected, abs=1e-3)


def test_sources_meet_targets_within_one_document_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = ["w " * int(rng.lognormvariate(3, 1)) for _ in range(900)] + EDGE_CASE_TEXTS
    sources = rng.choices(
        ["hot", "warm", "rare", None, "unweighted"], [30, 10, 1, 8, 2], k=len(texts)
    )
    docs = with_extra_columns(
        make_corpus(spark, texts, source=sources), "size", "copies", "position"
    )
    weights_df = spark.sql(
        "VALUES ('hot', 3), ('warm', 2), ('rare', 2), (NULL, 1), ('absent', 9) AS t(source, weight)"
    )
    with settings(spark, NO_COALESCE_CONF):
        plan_df = plan_mix(docs, weights_df, budget=1.1, seed=5)
    rows = collect_sorted_by_id(plan_df)
    assert [row["size"] for row in rows] == [len(words_of(text)) for text in texts]
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.1 * sum(row["size"] for row in rows)
    )
    assert (
        targets["hot"] == pytest.approx(3 * targets[None])
        and targets["unweighted"] == 0
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source and row["size"]]
        sampling_rate = target / sum(row["size"] for row in source_rows)
        assert (
            {row["copies"] for row in source_rows}
            <= {math.floor(sampling_rate), math.ceil(sampling_rate)}
            <= {0, 1, 2}
        )
        assert abs(
            sum(row["size"] * row["copies"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)
    assert values(apply_mix(docs, plan_df), "doc_id") == [
        row["doc_id"] for row in rows for _ in range(row["copies"])
    ]
    assert (
        collect_sorted_by_id(
            plan_mix(docs.repartition(5), weights_df, budget=1.1, seed=5)
        )
        == rows
    )


def test_treats_duplicate_rows_and_null_ids_as_separate_documents(spark):
    docs = make_corpus(spark, ["a b", "a b", "c", None, "d e f"], [1, 1, None, 2, 1])
    plan_df = plan_mix(docs, spark.sql("SELECT 'web' AS source, 1 AS weight"), budget=2)
    assert values(plan_df, "doc_id", "size", "copies") == [
        (None, 1, 2),
        (1, 2, 2),
        (1, 2, 2),
        (1, 3, 2),
        (2, 0, 0),
    ]
    assert (
        values(apply_mix(docs, plan_df), "text")
        == ["a b"] * 4 + ["c"] * 2 + ["d e f"] * 2
    )


@pytest.mark.parametrize("budget", [0.4, 1.5])
def test_source_with_few_ids_and_many_duplicates_meets_target(spark, budget):
    texts = ["a b c"] * 200 + [f"word{i} and more" for i in range(100)]
    docs = make_corpus(spark, texts, [7] * 250 + [None] * 50, source=[None] * 300)
    docs = with_extra_columns(docs, "equals", "rows", "share", "serial")
    with settings(spark, NO_COALESCE_CONF):
        plan_df = plan_mix(
            docs, spark.sql("SELECT string(NULL) AS source, 1 AS weight"), budget
        )
        mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.dtypes == docs.dtypes and abs(mixed_df.count() - 300 * budget) <= 1
    planned_counts = Counter(
        doc_id
        for doc_id, copies in values(plan_df, "doc_id", "copies")
        for _ in range(copies)
    )
    assert Counter(values(mixed_df, "doc_id")) == planned_counts


def test_empty_input_returns_empty_mix(spark):
    docs = make_corpus(spark, [])
    assert (
        collect_as_dicts(
            apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, [1])))
        )
        == []
    )
