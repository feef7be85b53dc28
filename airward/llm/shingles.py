"""Build word shingle sets as sorted 64-bit hashes and compare them within a task."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airward.llm.components import find_local_components
from airward.llm.tasks import to_struct_array
from airward.llm.words import (
    WordBatch,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    window_hashes,
)

_MAX_MATRIX_CELLS = 1 << 22
# Oversampling factor: probe this multiple of the number of unshared shingles needed to prune a document.
_PROBE_MARGIN = 1.5


def count_pairwise_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    The posting lists of elements present on both sides are processed in chunks using matrix multiplication.
    """
    elements = [side.flatten().to_numpy() for side in (left, right)]
    distinct, element_ids = np.unique(np.concatenate(elements), return_inverse=True)
    element_ids = np.split(element_ids, [len(elements[0])])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(distinct)) for side in element_ids)
    )
    column_indices = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    row_indices = [pc.list_parent_indices(side).to_numpy() for side in (left, right)]
    entries = [
        (rows, column_indices[side_ids])
        for rows, side_ids in zip(row_indices, element_ids)
    ]

    counts = np.zeros((len(left), len(right)), np.int64)
    n_shared = int(is_shared.sum())
    chunk_size = max(1, _MAX_MATRIX_CELLS // max(len(left), len(right), 1))
    for start in range(0, n_shared, chunk_size):
        blocks = [
            np.zeros((len(side), min(chunk_size, n_shared - start)), np.float32)
            for side in (left, right)
        ]
        for block, (rows, columns) in zip(blocks, entries):
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            block[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (blocks[0] @ blocks[1].T).astype(np.int64)
    return counts


@dataclass(frozen=True)
class Shingling:
    """Builds sets of `width`-word shingles and matches those with a Jaccard similarity of at least `threshold`."""

    width: int
    threshold: Fraction

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
        words = WordBatch(texts, lower=True)
        # Zero-pad each text so that one with fewer than `width` words still produces a single shingle.
        padded_offsets = words.bounds + np.arange(len(words.bounds)) * (self.width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        shingles = window_hashes(padded, self.width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, np.bool_)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        return (
            shingles[is_first_occurrence[:-1]],
            counts_to_offsets(is_first_occurrence[:-1])[offsets],
        )

    def probes(self, texts: pa.Array) -> pa.Array:
        """Sample each text's shingles from a fixed hash range, so they can be counted independently of the rest."""
        shingles, offsets = self._sets(texts)
        is_sampled = shingles < np.uint64(
            2**64 * max(0.02, _PROBE_MARGIN * (1 - self.threshold))
        )
        return to_list_array(
            counts_to_offsets(is_sampled)[offsets], shingles[is_sampled].view(np.int64)
        )

    def describe(self, texts: pa.Array, unshared_counts: pa.Array) -> pa.Array:
        """Return each text's shingle set size, plus the set and its digest unless `unshared_counts` rules out a match."""
        shingles, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        max_overlap = sizes - unshared_counts.fill_null(0).to_numpy()
        candidate_mask = (sizes > 0) & (
            max_overlap * self.threshold.denominator >= sizes * self.threshold.numerator
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end]) if is_candidate else None
            for start, end, is_candidate in zip(
                offsets[:-1].tolist(), offsets[1:].tolist(), candidate_mask.tolist()
            )
        ]
        candidate_sets = to_list_array(
            counts_to_offsets(sizes * candidate_mask),
            shingles[np.repeat(candidate_mask, sizes)].view(np.int64),
        )
        return to_struct_array(
            size=sizes, digest=pa.array(digests, pa.binary()), shingles=candidate_sets
        )

    def link(self, tile: pa.Table, left_block: int, right_block: int) -> pa.Table:
        """Compare sets across two blocks, or within one, and return one row per matched set rather than per pair.

        Each row has the smallest set id in its local connected component and the number of matching documents.
        Pairs that share a `settled` entry (an earlier neighborhood or a core) are skipped to avoid double counting.
        """
        tile = tile.sort_by("set_id")
        ids, sizes, copies, blocks = (
            tile[name].to_numpy() for name in ("set_id", "size", "copies", "block")
        )
        left_indices = np.flatnonzero(blocks == left_block)
        right_indices = np.flatnonzero(blocks == right_block)

        def count_overlaps(column_name: str) -> np.ndarray:
            return count_pairwise_overlaps(
                *(
                    tile[column_name].combine_chunks().take(side)
                    for side in (left_indices, right_indices)
                )
            )

        intersection_sizes = count_overlaps("shared")
        union_sizes = (
            sizes[left_indices, None] + sizes[right_indices] - intersection_sizes
        )
        is_match = (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        ) & (count_overlaps("settled") == 0)
        rows, columns = np.nonzero(
            np.triu(is_match, 1) if left_block == right_block else is_match
        )
        left = left_indices[rows]
        right = right_indices[columns]
        match_counts = np.zeros(len(ids), np.int64)
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        nodes = pa.table(
            {
                "node": ids,
                "root": ids[find_local_components(len(ids), left, right)],
                "links": match_counts,
            }
        )
        return nodes.filter(match_counts > 0)
