"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airward.llm.components import find_local_components, find_connected_components
from airward.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    similarity_classes,
)
from airward.llm.neighbourhoods import SimilaritySearch
from airward.session import scratch_tables
from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    lower,
    generate_text,
    with_extra_columns,
    words_of,
)


def find_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for left, right in edges:
        min_root, max_root = sorted((roots[left], roots[right]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def brute_force_jaccard_groups(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(1, len(words) - width + 1))
        }
        - {()}
        for words in map(words_of, map(lower, texts))
    ]
    links = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and len(left & right)
        >= Fraction(str(threshold)) * (len(left) + len(right) - len(left & right))
    ]
    roots = find_component_roots(len(texts), links)
    n_links = Counter(chain.from_iterable(links))
    return [
        (i, len(shingles), roots[i], n_links[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(rng):
    """Generate near-duplicates of varying length, exact duplicates, a transitive chain and pairs at a threshold."""
    texts = (
        [generate_text(rng, rng.randrange(1, 14), 2) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + ["X", None, "ünï çöde"]
    )
    for num_words in (5, 12, 40, 150, 3000):
        base_words = generate_text(rng, num_words).split()
        for _ in range(14):
            edited_words = [
                generate_text(rng, 1, 3) if rng.random() < 0.015 else word
                for word in base_words
            ]
            texts.append(" ".join(edited_words[rng.randrange(2) :]))
        texts += [" ".join([*base_words, f"stamp{i}"]) for i in range(4)]
    chain_words = generate_text(rng, 200).split()
    threshold_words = generate_text(rng, 24).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 5)]
    texts += [" ".join(threshold_words[:length]) for length in (19, 20, 23, 24)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "boundary", "block"),
    [(4, 0.85, None, 1 << 18), (5, 0.8, 36, 1500), (2, 0.6, 200, 4000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, boundary, block
):
    texts = generate_near_duplicates(random.Random(width))
    result_df = similarity_classes(
        with_extra_columns(make_corpus(spark, texts), "size", "count"),
        width,
        threshold,
        boundary,
        block,
    )
    assert values(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard_groups(texts, width, threshold)


def test_components_are_unchanged_without_link_counting(spark):
    texts = generate_near_duplicates(random.Random(7))
    result_df = similarity_classes(
        make_corpus(spark, texts), block_shingles=1000, count_links=False
    )
    expected = [
        (doc_id, root, n_links > 0)
        for doc_id, _, root, n_links in brute_force_jaccard_groups(texts, 5, 0.8)
    ]
    assert values(result_df, "doc_id", "component_id", "is_linked") == expected


@pytest.mark.parametrize(("count_links", "most_edits"), [(True, 2), (False, 3)])
def test_large_near_duplicate_cluster_avoids_pairwise_block_comparison(
    spark, monkeypatch, count_links, most_edits
):
    rng = random.Random(4)
    base_words = generate_text(rng, 300).split()

    def make_near_duplicate(num_edits):
        replacements = {
            pos: generate_text(rng, 1, 2)
            for pos in rng.sample(range(len(base_words)), num_edits)
        }
        return " ".join(
            replacements.get(pos, word) for pos, word in enumerate(base_words)
        )

    texts = [make_near_duplicate(rng.randint(1, most_edits)) for _ in range(400)] + [
        make_near_duplicate(num_edits) for num_edits in (4, 5, 6)
    ]
    original_into_blocks = SimilaritySearch.into_blocks
    tiles_per_set = []

    def spy_into_blocks(*args):
        blocked_df = original_into_blocks(*args)
        tiles_per_set.extend(values(blocked_df, "partners"))
        return blocked_df

    monkeypatch.setattr(SimilaritySearch, "into_blocks", spy_into_blocks)
    result_df = similarity_classes(
        make_corpus(spark, texts), block_shingles=3000, count_links=count_links
    )
    expected = [
        (*row, n_links if count_links else n_links > 0)
        for *row, n_links in brute_force_jaccard_groups(texts, 5, 0.8)
    ]
    assert values(result_df, *result_df.columns) == expected
    assert sum(tiles_per_set) <= 2 * len(tiles_per_set)


def test_keeps_one_document_per_component(spark):
    text = generate_text(random.Random(1), 100)
    texts = [text, text, f"{text} end", "alone", "twice", "twice", None, "", text]
    docs = make_corpus(spark, texts, [1, 1, 2, 3, 4, 4, 5, 6, None])
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(docs, "count", "component_id")
    )
    assert values(deduplicated_df, "doc_id") == [None, 1, 3, 4, 5, 6]
    assert deduplicated_df.columns == [*docs.columns, "count", "component_id", "a.b"]


def test_duplicate_ids_do_not_affect_links(spark):
    rng = random.Random(2)
    texts = generate_near_duplicates(rng)
    ids = sorted(rng.randrange(40) for _ in texts)
    docs = with_extra_columns(make_corpus(spark, texts, ids), "key", "document")
    reference_rows = brute_force_jaccard_groups(texts, 5, 0.8)
    result_df = similarity_classes(docs)
    expected = [
        (ids[i], n_shingles, ids[root], n_links)
        for i, n_shingles, root, n_links in reference_rows
    ]
    assert Counter(values(result_df, *result_df.columns)) == Counter(expected)

    root_by_text = {
        texts[i]: root if n_shingles else None
        for i, n_shingles, root, _ in reference_rows
    }
    deduplicated_rows = [
        (row.doc_id, root_by_text[row.text])
        for row in drop_near_duplicates(docs).collect()
    ]
    assert Counter(deduplicated_rows) == Counter(
        (ids[i], root_by_text[texts[i]])
        for i, _, root, _ in reference_rows
        if i == root
    )


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0


def test_size_boundary_selects_subset_enumeration_only_when_cheaper_than_scan(spark):
    rows = "(5, 2, 90000.0), (30, 5, 10.0), (40, 6, 50000.0), (900, 130, 400.0)"
    sets_df = spark.sql(f"VALUES {rows} AS t(size, reach, scan_cost)")
    assert choose_size_boundary(sets_df) == 40
    assert choose_size_boundary(sets_df.where("scan_cost < 1000")) == 0


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
@settings(database=None, deadline=None)
def test_local_components_match_brute_force(edges):
    assert find_local_components(
        20, *np.array(edges, np.int64).reshape(-1, 2).T
    ).tolist() == find_component_roots(20, edges)


def test_finds_connected_components_of_shuffled_path_across_tasks(spark):
    path = random.Random(3).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (31, 30),
        (31, 30),
    ]
    with scratch_tables(spark) as store:
        result_df = find_connected_components(
            spark.sql(f"VALUES {str(edges)[1:-1]} AS t(node, root)"), store
        )
        assert values(result_df, "node", "root") == [
            (node, 0) for node in range(1, 24)
        ] + [(31, 30)]
