"""Test word splitting and hashing on text batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airward.llm.tasks import resolve_filesystem, iter_text_slices
from airward.llm.words import WordBatch, window_hashes, window_minima
from tests.llm.corpora import words_of

LONG_WORD = st.text("ab", min_size=30, max_size=40)
TEXTS = st.lists(
    st.none() | st.text("ab \n\té\x00", max_size=60) | LONG_WORD, max_size=6
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_words_and_hashes_are_consistent_with_reference_regex(texts):
    batch = WordBatch(pa.array([None, *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert batch.as_strings().to_pylist() == expected
    assert batch.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, batch.hashes())))
        == len(set(expected))
        == len(set(batch.hashes()))
    )


@given(TEXTS, st.randoms())
@settings(database=None, deadline=None)
def test_texts_without_removes_only_flagged_words(texts, rng):
    batch = WordBatch(pa.array(texts, pa.string()))
    removal_mask = np.array([rng.random() < 0.5 for _ in range(len(batch))], np.bool_)
    flags = iter(removal_mask)
    filtered_texts = batch.texts_without(removal_mask).to_pylist()
    assert list(map(words_of, filtered_texts)) == [
        [word for word in words_of(text) if not next(flags)] for text in texts
    ]
    assert batch.texts_without(removal_mask & False).to_pylist() == texts


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 12))
@settings(database=None, deadline=None)
def test_window_hashes_match_iff_windows_are_equal(numbers, width):
    windows = [
        tuple(numbers[start : start + width])
        for start in range(len(numbers) - width + 1)
    ]
    hashes = window_hashes(np.array(numbers, np.uint64), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert window_minima(np.array(numbers), width).tolist() == list(map(min, windows))


def test_slices_cover_all_rows_without_splitting_long_text():
    texts = pa.array(["ab", None, "cd", "e" * 50, "", "f"])
    assert list(iter_text_slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_local_paths_are_not_url_decoded():
    assert {
        resolve_filesystem(f"{scheme}/a b/c%20")[1]
        for scheme in ("", "file:", "file://")
    } == {"/a b/c%20"}
