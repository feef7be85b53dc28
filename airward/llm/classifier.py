"""Score document quality with a factorisation machine over word, structural and metadata features.

The model is trained on a bounded sample of labelled documents and has a fixed size, so scoring takes one
pass over the corpus without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from airward.llm.factorization import FactorizationMachine, SparseRows
from airward.llm.frames import doc_id, sanitize_utf8, with_struct_fields
from airward.llm.tasks import to_struct_array, make_text_udf
from airward.llm.words import WordBatch, to_list_array, counts_to_offsets, window_hashes

WORD_BUCKETS = 1 << 13
METADATA_BUCKETS = 1 << 10
MAX_TRAINING_ROWS = 10_000

# Byte classes whose ratios are used as features. All other bytes, such as lower-case letters, form a final class.
_BYTE_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"|",
    b"#*$%&<>{}[]=_~^\\",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (index for index, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_NUM_STRUCTURAL_FEATURES = len(_BYTE_CLASSES) + 6
_NUM_HASHED_FEATURES = WORD_BUCKETS + METADATA_BUCKETS
# Regularise hashed features more strongly, since a small training set gives little signal for any one word.
_PENALTIES = np.repeat(
    np.float32([3e-3, 1e-4]), [_NUM_HASHED_FEATURES, _NUM_STRUCTURAL_FEATURES]
)
_STRUCTURE_SCALE = 3
_PHRASE_BITS = 40


def _count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.diff(group_starts, append=len(keys))


def _extract_structural_features(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Compute each document's bias term, byte class and repetition ratios, word and text length, and no-words flag."""
    n_docs = len(words.counts)
    n_classes = len(_BYTE_CLASSES) + 1
    n_bytes = np.diff(words.text_offsets)
    n_words = words.counts.clip(min=1)
    byte_keys = np.repeat(np.arange(n_docs) * n_classes, n_bytes) + np.frombuffer(
        words.data.translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    byte_ratios = (
        np.bincount(byte_keys, minlength=n_docs * n_classes).reshape(n_docs, n_classes)[
            :, :-1
        ]
        / n_bytes[:, None]
    )

    bigram_starts = words.window_starts(2)
    trigram_starts = words.window_starts(3)
    adjacent_repeats = np.bincount(
        words.owners[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]],
        minlength=n_docs,
    )
    trigram_keys = (
        window_hashes(hashes, 3)[trigram_starts] >> np.uint64(64 - _PHRASE_BITS)
    ).view(np.int64)
    trigram_keys, trigram_counts = _count_by_key(
        words.owners[trigram_starts] << _PHRASE_BITS | trigram_keys
    )
    trigram_repeats = np.bincount(
        trigram_keys >> _PHRASE_BITS, trigram_counts - 1, n_docs
    )
    ratios = np.sqrt(
        np.column_stack(
            [byte_ratios, adjacent_repeats / n_words, trigram_repeats / n_words]
        )
    )
    word_length = np.tanh(
        np.log1p(words.totals(words.ends - words.starts) / n_words) - 2
    )
    text_length = np.tanh(np.log(n_words) / 2 - 2)
    return np.column_stack(
        [
            np.ones(n_docs),
            _STRUCTURE_SCALE * ratios,
            word_length,
            text_length,
            words.counts == 0,
        ]
    )


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    words = WordBatch(texts)
    hashes, n_docs = words.hashes(), len(texts)
    term_keys, term_counts = _count_by_key(
        words.owners * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).view(np.int64)
    )
    doc_indices, word_buckets = np.divmod(term_keys, WORD_BUCKETS)
    weights = np.sqrt(term_counts / words.counts[doc_indices])

    metadata_buckets = metadata.flatten().to_numpy().reshape(n_docs, -1)
    structural_indices = np.tile(
        _NUM_HASHED_FEATURES + np.arange(_NUM_STRUCTURAL_FEATURES), (n_docs, 1)
    )
    fixed_features = np.hstack([WORD_BUCKETS + metadata_buckets, structural_indices])
    fixed_values = np.hstack(
        [np.ones(metadata_buckets.shape), _extract_structural_features(words, hashes)]
    )
    buckets_per_doc = np.bincount(doc_indices, minlength=n_docs)
    insert_positions = np.repeat(
        counts_to_offsets(buckets_per_doc)[1:], fixed_features.shape[1]
    )
    return SparseRows(
        counts_to_offsets(buckets_per_doc + fixed_features.shape[1]),
        np.insert(word_buckets, insert_positions, fixed_features.ravel()).astype(
            np.int16
        ),
        np.insert(weights, insert_positions, fixed_values.ravel()).astype(np.float32),
    )


def _extract_feature_lists(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
    rows = _extract_features(texts, metadata)
    return to_struct_array(
        features=to_list_array(rows.offsets, rows.features),
        values=to_list_array(rows.offsets, rows.values),
    )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    buckets = (
        pmod(xxhash64(lit(index), value), lit(METADATA_BUCKETS))
        for index, value in enumerate(metadata)
    )
    return array(*buckets).cast("array<bigint>")


@dataclass(frozen=True)
class QualityClassifier:
    """A trained factorisation machine and the categorical columns or expressions it uses in addition to the text."""

    machine: FactorizationMachine
    metadata: Sequence[Column | str] = ()

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        metadata: Sequence[Column | str] = (),
        max_training_rows: int = MAX_TRAINING_ROWS,
        rank: int = 4,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on at most `max_training_rows` labelled documents, sampled by a hash of their ids.

        `labels_df` has the columns `doc_id` and `quality` (0 or 1). Other values, nulls and labels with no matching
        document are ignored. Documents are deduplicated by id, keeping the row whose features sort first, and
        conflicting labels are averaged. Features are collected to the driver without the text, at most
        WORD_BUCKETS plus a few per document. If the training set is empty, all scores are 0.5.
        """
        valid_labels = labels_df.where(
            col("quality").cast("double").isin(0, 1)
        ).groupBy(doc_id())
        valid_labels = valid_labels.agg(
            avg(col("quality").cast("double")).alias("label")
        )
        matched_labels_df = valid_labels.join(
            docs_df.select(doc_id()), "doc_id", "left_semi"
        )
        sample_df = matched_labels_df.orderBy(
            xxhash64("doc_id", lit(seed)), "doc_id"
        ).limit(max_training_rows)
        training_df = docs_df.select(
            doc_id(), "text", _hash_metadata(metadata).alias("tags")
        ).join(broadcast(sample_df), "doc_id")
        featurize = make_text_udf(
            docs_df.sparkSession,
            _extract_feature_lists,
            "features array<smallint>, values array<float>",
        )
        examples_df = training_df.select(
            "doc_id", "label", featurize(sanitize_utf8(), "tags").alias("example")
        )
        deduplicated_df = examples_df.groupBy("doc_id", "label").agg(
            F.min("example").alias("example")
        )
        table = (
            deduplicated_df.select("doc_id", "label", "example.*")
            .toArrow()
            .sort_by("doc_id")
        )
        rows = SparseRows.from_lists(
            table["features"].combine_chunks(), table["values"].combine_chunks()
        )
        return cls(
            FactorizationMachine.fit(
                rows, table["label"].to_numpy(), _PENALTIES, rank, seed=seed
            ),
            metadata,
        )

    def _score(self, docs_df: DataFrame) -> Column:
        model = self.machine

        def score_batch(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
            return pa.array(model.probabilities(_extract_features(texts, metadata)))

        return make_text_udf(docs_df.sparkSession, score_batch, "double")(
            sanitize_utf8(), _hash_metadata(self.metadata)
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace the `score` column with the probability that the full text is of good quality.

        Null text is scored as an empty string, and null metadata is treated as a separate category. Duplicate
        rows get the same score, and empty input returns an empty DataFrame.
        """
        return with_struct_fields(docs_df, struct(self._score(docs_df).alias("score")))

    def keep_good(self, docs_df: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents that score at least `min_score`, leaving the columns unchanged."""
        return docs_df.where(self._score(docs_df) >= min_score)
