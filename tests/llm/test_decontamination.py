"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from airward.llm.decontamination import decontaminate, find_contamination
from airward.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    lower,
    generate_text,
    with_extra_columns,
)

TOKENS = st.lists(st.integers(0, 2), max_size=14)


def make_benchmark(spark, items):
    df = make_corpus(
        spark, [text for _, text in items], [item_id for item_id, _ in items]
    )
    return df.withColumnRenamed("doc_id", "item_id")


def normalise_and_tokenise(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_occurrences(tokens, items, window_size):
    matches = set()
    for item_id, item_tokens in items:
        n = min(window_size, len(item_tokens))
        ngrams = {
            tuple(item_tokens[start : start + n])
            for start in range(len(item_tokens) - n + 1)
        } - {()}
        matches |= {
            (pos, pos + n, item_id)
            for pos in range(len(tokens))
            if tuple(tokens[pos : pos + n]) in ngrams
        }
    return matches


@given(st.lists(TOKENS, max_size=5), TOKENS, st.integers(1, 6))
@settings(database=None, deadline=None, max_examples=400)
def test_automaton_finds_all_ngrams_and_longest_match(sequences, tokens, window_size):
    items = list(enumerate(sequences))
    matches = list(SuffixAutomaton(items, window_size).windows_in(tokens))
    assert {
        (start, end, item_id)
        for start, end, _, item_ids in matches
        for item_id in item_ids
    } == find_occurrences(tokens, items, window_size)
    for _, end, match_length, _ in matches:
        assert end - match_length == min(
            pos
            for pos in range(end)
            for seq in sequences
            if bytes(tokens[pos:end]) in bytes(seq)
        )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, rng.randrange(3, 25), 4)) for item_id in range(12)
    ]
    items += [
        (12, None),
        (13, "?!"),
        (14, "ÜNï, çöde"),
        (15, "X"),
        (None, "no name"),
        items[0],
        (1, "a second text"),
    ]
    texts = [
        generate_text(rng, rng.randrange(60), 5) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    texts += [
        "No-NAME",
        "a Second... text",
        generate_text(rng, 30_000) + " " + items[3][1],
    ]
    docs = with_extra_columns(make_corpus(spark, texts), "hit_spans", "N_HIT", "digest")
    result_df = find_contamination(
        docs,
        make_benchmark(spark, items),
        window_words=5,
        automaton_bytes=automaton_bytes,
    )
    for text, row in zip(texts, collect_sorted_by_id(result_df), strict=True):
        words = normalise_and_tokenise(text)
        matches = find_occurrences(
            words,
            [
                (item_id, normalise_and_tokenise(item_text))
                for item_id, item_text in items
            ],
            5,
        )
        hit_positions = {pos for start, end, _ in matches for pos in range(start, end)}
        assert (row["n_words"], row["n_hit"], row["digest"]) == (
            len(words),
            len(hit_positions),
            "clutter",
        )
        assert row["item_ids"] == sorted(
            {str(item_id) for *_, item_id in matches if item_id is not None}
        )
        assert {
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        } == hit_positions
        assert normalise_and_tokenise(row["clean_text"]) == [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        assert row["contaminated"] == (
            bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        )


def test_multiple_automata_share_corpus_scan(spark):
    rng = random.Random(3)
    items = [(item_id, generate_text(rng, 20)) for item_id in range(18)]
    texts = [f"{generate_text(rng, 9)} {text}" for _, text in items] + [
        generate_text(rng, 40)
    ]
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    docs = make_corpus(spark, texts).withColumn("text", count_reads_udf("text"))
    result_df = find_contamination(
        docs, make_benchmark(spark, items), automaton_bytes=120
    )
    assert [row["item_ids"] for row in collect_sorted_by_id(result_df)] == [
        *([str(item_id)] for item_id in range(18)),
        [],
    ]
    assert rows_read.value == 3 * len(texts)


def test_drops_documents_at_five_percent_overlap_and_removes_passages_below(spark):
    rng = random.Random(2)
    item_text = generate_text(rng, 13)
    filler = generate_text(rng, 247)
    texts = [
        f"{item_text} {filler}",
        f"{item_text} {filler} more",
        filler,
        filler,
        None,
    ]
    docs = with_extra_columns(
        make_corpus(spark, texts, [0, 1, 2, 2, None]), "contaminated", "document"
    )
    clean_df = decontaminate(
        docs, make_benchmark(spark, [(1, item_text)]), length_column="n_chars"
    )
    assert clean_df.dtypes == docs.dtypes
    assert values(clean_df, "doc_id", "text", "n_chars") == [
        (None, None, None),
        (1, f"{filler} more", len(filler) + 5),
        *[(2, filler, len(filler))] * 2,
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    assert values(
        find_contamination(make_corpus(spark, ["a b"]), make_benchmark(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
