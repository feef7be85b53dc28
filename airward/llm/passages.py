"""Remove passages repeated anywhere in a corpus using sharded Aho-Corasick automata.

1. Each word window has an anchor (minimizer): its n-gram with the smallest hash. Identical windows have
   the same anchor and adjacent windows usually share one, so counting anchors, about one per twelve
   words, prunes most of the corpus with no false negatives.
2. The excerpts around each repeated anchor are grouped and deduplicated, then compared word for word
   to confirm which passages are repeated.
3. Documents are partitioned into small shards. Each shard builds an automaton from the confirmed
   passages that can occur in it and scans all its documents with that automaton.

Per-task state, including the automaton, does not grow with the corpus or the size of a duplicate group.
"""

import math
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from airward.llm.frames import SPANS_SCHEMA, sanitize_utf8
from airward.llm.tasks import make_text_udf
from airward.llm.words import (
    WordBatch,
    to_list_array,
    concat_ranges,
    window_hashes,
    window_minima,
)
from airward.session import Materializer, scratch_tables, materialize_as_parquet

SHARD_BYTES = 2 << 20
# A more frequent anchor could have one distinct excerpt per occurrence, so its windows are shuffled individually.
HOT_ANCHOR_THRESHOLD = 1000

_ROW_OVERHEAD_BYTES = 64
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_EXCERPT_SCHEMA = pa.schema(
    [("meeting", pa.int64()), ("excerpt", pa.binary()), ("copies", pa.int64())]
)
_PASSAGE_SCHEMA = pa.schema(
    [("excerpt", pa.binary()), ("pattern", pa.string()), ("digest", pa.binary())]
)
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_SCHEMA}, clean_text string"
)


def _encode_word_symbols(words: WordBatch) -> str:
    """Hash each word to one of 32 symbols to keep automata small and fast. Matches are verified by digest."""
    return (
        ((words.hashes() >> np.uint64(59)).astype(np.uint8) + ord("A"))
        .tobytes()
        .decode("ascii")
    )


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(list(zip(*rows)), schema=schema) if rows else schema.empty_table()


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side processing steps for windows of `width` words."""

    width: int

    def _anchored(
        self, words: WordBatch, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor hash, first window and window count for each run of windows sharing an anchor."""
        anchor_words = math.ceil(self.width / 3)
        ngram_hashes = window_hashes(hashes, anchor_words)
        ranks = ngram_hashes & ~_POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        starts = words.window_starts(self.width)
        positions = (
            window_minima(ranks, self.width - anchor_words + 1)[starts] & _POSITION_MASK
        ).astype(np.int64)
        run_offsets = np.flatnonzero(np.diff(positions, prepend=-1))
        return (
            ngram_hashes[positions[run_offsets]].view(np.int64),
            starts[run_offsets],
            np.diff(run_offsets, append=len(starts)),
        )

    def anchors(self, texts: pa.Array) -> pa.Array:
        """Return the anchors of each text, with one entry per occurrence."""
        words = WordBatch(texts)
        anchors, run_starts, _ = self._anchored(words, words.hashes())
        return to_list_array(np.searchsorted(run_starts, words.bounds), anchors)

    def excerpts(self, docs: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        """Return a shard's distinct excerpts around repeated anchors, keyed to co-locate identical windows."""
        words = WordBatch(docs["text"].combine_chunks())
        hashes = words.hashes()
        anchors, run_starts, run_lengths = self._anchored(words, hashes)
        is_hot = np.isin(
            anchors,
            repeated_anchors.filter(repeated_anchors["crowded"])["anchor"].to_numpy(),
        )
        is_regular = np.isin(anchors, repeated_anchors["anchor"].to_numpy()) & ~is_hot
        hot_starts = concat_ranges(run_starts[is_hot], run_lengths[is_hot])
        shuffle_keys = np.concatenate(
            [
                anchors[is_regular],
                window_hashes(hashes, self.width)[hot_starts].view(np.int64),
            ]
        )
        starts = np.concatenate([run_starts[is_regular], hot_starts])
        ends = (
            np.concatenate(
                [run_starts[is_regular] + run_lengths[is_regular] - 1, hot_starts]
            )
            + self.width
        )
        excerpt_counts = Counter(
            zip(shuffle_keys.tolist(), map(words.phrase, starts, ends))
        )
        return _table(
            [(*key, copies) for key, copies in excerpt_counts.items()], _EXCERPT_SCHEMA
        )

    def confirm(self, excerpts: pa.Table) -> pa.Table:
        """Return the maximal passages of each excerpt in which every window occurs at least twice."""
        texts = excerpts["excerpt"].combine_chunks()
        words = WordBatch(texts)
        starts = words.window_starts(self.width)
        phrase_ids: dict[bytes, int] = {}
        phrases = map(words.phrase, starts, starts + self.width)
        window_ids = np.fromiter(
            (phrase_ids.setdefault(phrase, len(phrase_ids)) for phrase in phrases),
            np.int64,
        )
        is_repeated = np.zeros(len(words), np.bool_)
        is_repeated[starts] = (
            np.bincount(
                window_ids, excerpts["copies"].to_numpy()[words.owners[starts]]
            )[window_ids]
            > 1
        )
        run_starts, run_ends = words.runs(is_repeated)
        symbols = _encode_word_symbols(words)
        sources = texts.take(words.owners[run_starts]).to_pylist()
        passages = [
            (
                source,
                symbols[start:end],
                xxhash.xxh3_128_digest(words.phrase(start, end)),
            )
            for source, start, end in zip(
                sources, run_starts.tolist(), (run_ends + self.width - 1).tolist()
            )
        ]
        return _table(passages, _PASSAGE_SCHEMA)


def _build_automaton(passages: pa.Table) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for pattern in passages["pattern"].to_pylist():
        automaton.add_word(pattern)
    automaton.make_automaton()
    return automaton


def _remove_occurrences(docs: pa.Table, passages: pa.Table) -> pa.Table:
    """Scan a shard's documents with its automaton and remove the verified matches."""
    words = WordBatch(docs["document"].combine_chunks().field("text"))
    removed = np.zeros(len(words), np.bool_)
    if passages.num_rows:
        automaton = _build_automaton(passages)
        digests = set(passages["digest"].to_pylist())
        symbols = _encode_word_symbols(words)
        for doc_start, doc_end in zip(
            words.bounds[:-1].tolist(), words.bounds[1:].tolist()
        ):
            for last_idx, length in automaton.iter(symbols[doc_start:doc_end]):
                end = doc_start + last_idx + 1
                if xxhash.xxh3_128_digest(words.phrase(end - length, end)) in digests:
                    removed[end - length : end] = True
    results = [
        words.counts,
        words.totals(removed),
        words.spans(removed),
        words.texts_without(removed),
    ]
    return pa.table(
        [docs["document"], *results],
        ["document", "n_words", "n_removed", "removed_spans", "clean_text"],
    )


def _estimate_row_bytes(col_name: str) -> Column:
    return coalesce(octet_length(col_name), lit(0)) + _ROW_OVERHEAD_BYTES


def _assign_bucket(
    df: DataFrame, size: Column, key: Column, bucket_bytes: int
) -> Column:
    """Map each key to a bucket, deriving the bucket count from the total size of the rows."""
    total_bytes = df.agg(F.sum(size)).first()[0] or 1
    return pmod(key, lit(math.ceil(total_bytes / bucket_bytes)))


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return each row as a `document` struct with a `shard` number that is stable across reads.

    Rows are sharded by a hash of ID and text. Duplicates that would overflow a shard are salted and materialized.
    """
    document = struct("*").withField("text", sanitize_utf8()).alias("document")
    keyed_docs = docs.select(
        xxhash64("doc_id", "text").alias("lot"),
        _estimate_row_bytes("text").alias("bytes"),
        document,
    )
    with scratch_tables(docs.sparkSession) as materialize:
        key_sizes = materialize(
            keyed_docs.groupBy("lot").agg(
                count("*").alias("rows"), F.sum("bytes").alias("bytes")
            )
        )
        shard = _assign_bucket(key_sizes, col("bytes"), col("lot"), shard_bytes).alias(
            "shard"
        )
        hot_keys = materialize_as_parquet(
            key_sizes.where((col("rows") > 1) & (col("bytes") > shard_bytes)).select(
                "lot"
            )
        )
    if not hot_keys.isEmpty():
        salted = keyed_docs.join(hot_keys, "lot").withColumn(
            "lot", xxhash64(monotonically_increasing_id())
        )
        keyed_docs = keyed_docs.join(hot_keys, "lot", "left_anti").union(
            materialize_as_parquet(salted)
        )
    return keyed_docs.select(shard, "document")


def _find_passages_by_shard(
    texts: DataFrame,
    processor: _WindowProcessor,
    shard_bytes: int,
    hot_anchor_threshold: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the confirmed passages for each shard's automaton, given rows of `shard` and `text`."""
    anchors_udf = make_text_udf(texts.sparkSession, processor.anchors, "array<bigint>")
    occurrences = materialize(
        texts.select("shard", explode(anchors_udf("text")).alias("anchor"))
    )
    anchor_counts = occurrences.groupBy("anchor").count().where(col("count") > 1)
    is_hot = (col("count") > hot_anchor_threshold).alias("crowded")
    repeated_anchors = occurrences.join(
        materialize(anchor_counts.select("anchor", is_hot)), "anchor"
    )

    def extract_excerpts(key: tuple, docs: pa.Table, anchors: pa.Table) -> pa.Table:
        shard_excerpts = processor.excerpts(docs, anchors)
        return shard_excerpts.append_column(
            "shard", pa.repeat(key[0], shard_excerpts.num_rows)
        )

    shards = texts.groupBy("shard").cogroup(repeated_anchors.groupBy("shard"))
    excerpts = materialize(
        shards.applyInArrow(
            extract_excerpts, "meeting long, excerpt binary, copies long, shard long"
        )
    )
    bucket = _assign_bucket(
        excerpts, _estimate_row_bytes("excerpt"), xxhash64("meeting"), shard_bytes
    )
    deduplicated = (
        excerpts.groupBy("meeting", "excerpt")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("bucket", bucket)
    )
    confirmed = deduplicated.groupBy("bucket").applyInArrow(
        lambda table: processor.confirm(table),
        "excerpt binary, pattern string, digest binary",
    )
    # A hash collision between excerpts is harmless: it only sends a shard a passage it does not need.
    excerpt_hash = xxhash64("excerpt").alias("origin")
    passages = materialize(confirmed.select(excerpt_hash, "pattern", "digest"))
    return (
        excerpts.select("shard", excerpt_hash)
        .join(passages, "origin")
        .select("shard", "pattern", "digest")
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    shard_bytes: int = SHARD_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word window that occurs more than once in the corpus, including within a single document.

    Words are split on ASCII whitespace and compared verbatim. Repeats are detected on the original input and
    every occurrence is removed. These columns are added, overwriting existing ones of the same name:

    - `n_words`, `n_removed`: the total word count and the number of words covered by a repeated window
    - `removed_spans`: the removed ranges as zero-based word offsets, end exclusive
    - `clean_text`: the text without those ranges, with other whitespace preserved

    Text that is null, empty or shorter than a window is unchanged. Every row counts as a document, with or
    without an ID, so duplicate rows count as repeats of each other. Empty input produces empty output.
    `shard_bytes` and `hot_anchor_threshold` affect performance but not the result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    sharded = assign_shards(docs, shard_bytes)
    with scratch_tables(docs.sparkSession) as materialize:
        texts = sharded.select("shard", "document.text")
        passages = materialize_as_parquet(
            _find_passages_by_shard(
                texts,
                _WindowProcessor(window_words),
                shard_bytes,
                hot_anchor_threshold,
                materialize,
            )
        )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([sharded.schema["document"], *result_schema])
    cleaned = (
        sharded.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(_remove_occurrences, schema)
    )
    passthrough_cols = [
        col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_schema.names
    ]
    return cleaned.select(*passthrough_cols, *result_schema.names)
