"""Test text statistics against a pure Python reference, and robust covariance estimates against NumPy."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airward.llm.covariance import chi_square_quantile, fit_robust_covariance
from airward.llm.quality_rules import evaluate_quality, compute_text_statistics
from airward.session import scratch_tables
from tests.helpers import get_physical_plan, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
    with_extra_columns,
    words_of,
)


def compute_expected_counts(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
        "n_lines": len(lines),
        "n_capitals": sum(map(str.isupper, text)),
    }


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "B ", "\n", "#\r\n", "\t"], k=size // 2))
        for size in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a " * 50_000,
        generate_text(rng, 50_000, 12),
    ]
    stats_df = compute_text_statistics(make_corpus(spark, texts))
    assert collect_sorted_by_id(stats_df) == [
        {"doc_id": doc_id} | compute_expected_counts(text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(stats_df))


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, -0.3], [0, -0.3, 2]])
    clean = rng.multivariate_normal([5, -3, 0], covariance, 4000)
    contaminated = np.vstack([clean[:3200], rng.normal([15, -13, 0], 0.5, (800, 3))])
    vectors_df = spark.createDataFrame(
        pa.table({"group": [0] * 4000 + [1] * 4000, "vector": [*clean, *contaminated]})
    )
    with scratch_tables(spark) as store:
        clean_fit, contaminated_fit = collect_sorted_by_id(
            fit_robust_covariance(vectors_df, [0.01] * 3, store), "group"
        )
    assert (clean_fit["n_rows"], contaminated_fit["n_rows"]) == (4000, 4000)
    assert [*clean_fit["center"], *contaminated_fit["center"]] == pytest.approx(
        [5, -3, 0] * 2, abs=0.1
    )
    assert np.linalg.inv(np.reshape(clean_fit["precision"], (3, 3))) == pytest.approx(
        covariance, abs=0.25
    )
    residuals = contaminated - contaminated_fit["center"]
    is_outlier = (
        (residuals @ np.reshape(contaminated_fit["precision"], (3, 3))) * residuals
    ).sum(axis=1) > chi_square_quantile(0.999, 3)
    assert is_outlier[3200:].all() and is_outlier[:3200].sum() < 10


def test_evaluates_quality_per_group_with_corpus_fallback(spark):
    rng = random.Random(2)

    def generate_table_text():
        return generate_text(rng, 80).replace(" ", " | ")

    typical_cases = [
        (generate_text(rng, rng.randrange(10, 200)), "web", True) for _ in range(300)
    ]
    typical_cases += [(generate_table_text(), None, True) for _ in range(40)]
    edge_cases = [
        (generate_table_text(), "web", False),
        (generate_text(rng, 80).upper(), "web", False),
        (generate_text(rng, 80), None, False),
    ]
    edge_cases += [
        (generate_table_text(), "tiny", False),
        (generate_text(rng, 80), "tiny", True),
        ("spam " * 50, "web", False),
    ]
    texts, sources, expected_kept = map(
        list,
        zip(
            *typical_cases,
            *edge_cases,
            *((text, "web", False) for text in EDGE_CASE_TEXTS),
        ),
    )
    docs = with_extra_columns(
        make_corpus(spark, texts, source=sources), "group", "vector", "kept"
    )
    assert [
        row["kept"]
        for row in collect_sorted_by_id(evaluate_quality(docs, min_group_rows=30))
    ] == expected_kept


def test_applies_only_base_rules_when_too_few_rows(spark):
    ten_words = "a b c d e f g h i j"
    quality_df = evaluate_quality(
        make_corpus(
            spark, [ten_words, ten_words, ten_words[2:]], [1, 1, None], lang=[None] * 3
        )
    )
    assert values(quality_df, "doc_id", "base_failed", "distance", "kept") == [
        (None, True, None, False),
        *[(1, False, None, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_corpus(spark, [])).count() == 0
