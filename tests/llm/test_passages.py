"""Test passage deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import pytest

from airward.llm.passages import assign_shards, remove_repeated_passages
from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
    with_extra_columns,
    words_of,
)


def find_removed_word_positions(texts, width):
    ngrams_by_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    duplicate_starts = [
        [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in ngrams_by_doc
    ]
    return [
        {start + offset for start in starts for offset in range(width)}
        for starts in duplicate_starts
    ]


@pytest.mark.parametrize(
    ("width", "shard_bytes", "crowded"),
    [(35, 1 << 20, 1000), (7, 3000, 4), (1, 50_000, 1000)],
)
def test_removed_words_match_brute_force(spark, width, shard_bytes, crowded):
    rng = random.Random(width)
    passage = generate_text(rng, 60)
    repeated_text = generate_text(rng, 35)
    long_text = generate_text(rng, 40_000)
    texts = [
        f"{generate_text(rng, prefix_length)}\n{passage}  {generate_text(rng, rng.randrange(40))}"
        for prefix_length in range(30)
    ]
    texts += [" ".join(passage.split()[:count]) for count in (6, 7, 34, 35, 36)] + [
        passage.upper()
    ]
    texts += [generate_text(rng, 80, 3) for _ in range(20)] + EDGE_CASE_TEXTS
    texts += [
        f"{repeated_text} between {repeated_text}",
        "la " * 35,
        "do " * 36,
        "tick tock " * 300,
        long_text,
        long_text[-900:],
    ]
    deduplicated_df = remove_repeated_passages(
        make_corpus(spark, texts), width, shard_bytes, crowded
    )
    for text, removed_positions, row in zip(
        texts,
        find_removed_word_positions(texts, width),
        collect_sorted_by_id(deduplicated_df),
        strict=True,
    ):
        assert (row["n_words"], row["n_removed"]) == (
            len(words_of(text)),
            len(removed_positions),
        )
        assert {
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        } == removed_positions
        assert words_of(row["clean_text"]) == [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        assert removed_positions or row["clean_text"] == text


def test_removes_text_from_all_duplicate_rows_and_preserves_other_columns(spark):
    docs = make_corpus(spark, ["a b c", "a b c", "x\ny a b c\tz"], [1, 1, None])
    deduplicated_df = remove_repeated_passages(
        with_extra_columns(docs, "shard", "document", "n_words"), 3
    )
    assert values(deduplicated_df, "doc_id", "n_words", "clean_text", "shard") == [
        (None, 6, "x\ny z", "clutter"),
        *[(1, 3, "", "clutter")] * 2,
    ]


def test_duplicate_rows_do_not_skew_shards(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 20)] * 300 + [
        generate_text(rng, 20) for _ in range(600)
    ]
    docs = with_extra_columns(
        make_corpus(spark, texts, [None] * 300 + list(range(600))), "lot", "bytes"
    )
    assert max(Counter(values(assign_shards(docs, 5000), "shard")).values()) <= 60
    assert (
        values(remove_repeated_passages(docs, 5, 5000), "n_removed")
        == [0] * 600 + [20] * 300
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).count() == 0
