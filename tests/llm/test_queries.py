"""Test the built-in corpus queries and the pipeline on the sample tables."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, length

import corpus_pipeline
from airward.llm import queries
from airward.queries.statements import StatementCatalog
from airward.session import materialize_as_parquet
from tests.helpers import assert_tables_equal, run_sql, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
    with_extra_columns,
)

STATEMENTS = StatementCatalog(Path(queries.__file__).with_name("sql"))


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, sample_dir, tmp_path_factory):
    """Return a directory containing the smallest sample plus null, empty and other edge-case texts."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    small_sample_dir = str(sample_dir.with_name("sf0.001"))
    edge_case_df = make_corpus(
        spark, EDGE_CASE_TEXTS, list(range(-len(EDGE_CASE_TEXTS), 0))
    )
    queries.read_table(spark, small_sample_dir, "documents").union(
        edge_case_df
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    queries.read_table(spark, small_sample_dir, "benchmark").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return corpus_dir


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.substring_dedup]
)
def test_query_matches_reference_sql(spark, odd_corpus_dir, query):
    assert_tables_equal(
        query(spark, str(odd_corpus_dir)),
        run_sql(STATEMENTS.text(query.__name__), odd_corpus_dir),
    )


def test_pii_counts_and_digest_match_reported_spans(spark, odd_corpus_dir):
    for row in collect_sorted_by_id(queries.personal_data(spark, str(odd_corpus_dir))):
        spans = row["spans"].split(",")
        spans_by_type = [
            [span for span in spans if span.startswith(f"{pii_type}:")]
            for pii_type in queries.BASE_PII_TYPES
        ]
        assert [row[f"n_{pii_type}"] for pii_type in queries.BASE_PII_TYPES] == list(
            map(len, spans_by_type)
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(sum(spans_by_type, [])).encode()).hexdigest()
        )


def test_classifier_has_high_holdout_recall_for_both_classes(spark, sample_dir):
    scored_df = queries.quality_scores(spark, str(sample_dir)).where("held_out")
    labeled_df = scored_df.join(
        queries.read_table(spark, str(sample_dir), "labels"), "doc_id"
    )
    recalls = values(
        labeled_df.groupBy("quality").agg(
            expr("avg(int(predicted = quality)) AS recall")
        ),
        "recall",
    )
    assert len(recalls) == 2 and min(recalls) >= 0.9


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    data_dir = str(sample_dir)
    sample_df = queries.read_table(spark, data_dir, "documents")
    high_quality_df = sample_df.join(
        queries.read_table(spark, data_dir, "labels").where("quality = 1"), "doc_id"
    )
    original = high_quality_df.where("n_chars > 3000").orderBy("doc_id").first()
    benchmark_text = (
        queries.read_table(spark, data_dir, "benchmark")
        .orderBy(length("text").desc())
        .first()["text"]
    )
    spam_word = generate_text(random.Random(1), 1).upper() + "!! "
    texts = [
        spam_word * 300,
        original["text"] + " end",
        benchmark_text,
        *EDGE_CASE_TEXTS,
    ]
    injected_df = make_corpus(spark, texts, [-1, 10**6, -3, -4, -5, -6, -7, None, -8])
    docs = with_extra_columns(sample_df.union(injected_df), "score", "copies", "n_hit")
    expected_dtypes = docs.dtypes
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        retained_ids_by_stage.append(set(values(docs, "doc_id")) & {-1, 10**6, -3})
    assert retained_ids_by_stage == [{10**6, -3}, {-3}, set(), set()]

    output_rows = collect_sorted_by_id(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir), "start"
    )
    assert [row["doc_id"] for row in output_rows] == values(docs, "doc_id")
    assert all(
        row["start"] + row["n_tokens"] == next_row["start"]
        for row, next_row in zip(output_rows, output_rows[1:])
    )


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, str(sample_dir), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
