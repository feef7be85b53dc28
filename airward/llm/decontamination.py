"""Detect and remove benchmark passages in training documents using a suffix automaton.

Texts are tokenised into words: runs of digits, letters and non-ASCII characters, with A-Z lowercased.
The benchmark items are broadcast, so the documents are not shuffled. A benchmark too large for one
automaton is split into partitions. A hash prefilter then scans the documents once per sixteen partitions,
and only the candidate texts that may contain one of their windows are run through those automata.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from airward.llm.frames import SPANS_SCHEMA, sanitize_utf8, with_struct_fields
from airward.llm.suffix_automaton import SuffixAutomaton
from airward.llm.tasks import (
    cached_for_stage,
    iter_text_slices,
    to_struct_array,
    make_text_udf,
)
from airward.llm.words import ALPHANUMERIC, WordBatch, concat_ranges, window_hashes
from airward.session import scratch_tables, materialize_as_parquet

# In a Python worker, an automaton uses about 100 times as much memory as its items.
AUTOMATON_BYTES = 2 << 20
# Window hashes use at most 4 times as much memory as their items.
_PARTITIONS_PER_PREFILTER = 16

_MATCH_FIELDS = f"longest_match:bigint,item_ids:array<string>,hit_spans:{SPANS_SCHEMA}"
_FINDINGS_SCHEMA = (
    f"struct<n_words:bigint,n_hit:bigint,{_MATCH_FIELDS},clean_text:string>"
)


class _BenchmarkMatcher:
    """A suffix automaton over benchmark items, with the vocabulary that maps words to its token ids."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = WordBatch(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        encoded = words.as_strings().dictionary_encode()
        sequences = [
            tokens.tolist()
            for tokens in np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            list(zip(items["item_id"].to_pylist(), sequences)), window_words
        )
        self._narrowest = words.counts[words.counts > 0].min(initial=window_words)

    def findings(
        self, texts: pa.Array, previous_matches: pa.StructArray
    ) -> pa.StructArray:
        """Match each text against the items and merge in the matches from previous automata."""
        words = WordBatch(texts, ALPHANUMERIC, lower=True)
        hit_mask, longest_match, item_ids = _unpack_matches(previous_matches, words)
        tokens = (
            pc.index_in(words.as_strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        # An out-of-vocabulary word resets the automaton, so only runs of known words need scanning.
        run_starts, run_ends = words.runs(tokens >= 0)
        is_long_enough = run_ends - run_starts >= self._narrowest
        for run_start, run_end in zip(
            run_starts[is_long_enough].tolist(), run_ends[is_long_enough].tolist()
        ):
            text_index = words.owners[run_start]
            for start, stop, match_length, matched_ids in self._automaton.windows_in(
                tokens[run_start:run_end].tolist()
            ):
                hit_mask[run_start + start : run_start + stop] = True
                longest_match[text_index] = max(longest_match[text_index], match_length)
                item_ids[text_index] |= matched_ids
        return to_struct_array(
            n_words=words.counts,
            n_hit=words.totals(hit_mask),
            longest_match=longest_match,
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
            hit_spans=words.spans(hit_mask),
            clean_text=words.texts_without(hit_mask),
        )


def _unpack_matches(
    matches: pa.StructArray, words: WordBatch
) -> tuple[np.ndarray, np.ndarray, list[set]]:
    longest_match, item_ids, spans = matches.flatten()
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    hit_mask = np.zeros(len(words), np.bool_)
    hit_mask[
        concat_ranges(
            words.bounds[pc.list_parent_indices(spans).to_numpy()] + starts,
            ends - starts,
        )
    ] = True
    return (
        hit_mask,
        longest_match.fill_null(0).to_numpy().copy(),
        [set(ids or ()) for ids in item_ids.to_pylist()],
    )


class _HashPrefilter:
    """A prefilter that holds the sorted window hashes of benchmark items, keyed by window width."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        texts = items["text"].combine_chunks()
        hashes_by_width = defaultdict(list)
        for batch_slice in iter_text_slices(texts):
            words = WordBatch(texts[batch_slice], ALPHANUMERIC, lower=True)
            hashes, widths = words.hashes(), words.counts.clip(max=window_words)
            for width in set(widths.tolist()) - {0}:
                starts = words.window_starts(width)
                hashes_by_width[width].append(
                    window_hashes(hashes, width)[
                        starts[widths[words.owners[starts]] == width]
                    ]
                )
        self._windows = {
            width: np.sort(np.concatenate(hashes))
            for width, hashes in hashes_by_width.items()
        }

    def may_hit(self, texts: pa.Array) -> pa.Array:
        """Return whether each text contains a benchmark window hash. There are no false negatives."""
        words = WordBatch(texts, ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        is_candidate = np.zeros(len(texts), np.bool_)
        for width, item_hashes in self._windows.items():
            starts = words.window_starts(width)
            doc_hashes = window_hashes(hashes, width)[starts]
            is_candidate[
                words.owners[
                    starts[
                        item_hashes.take(
                            np.searchsorted(item_hashes, doc_hashes), mode="clip"
                        )
                        == doc_hashes
                    ]
                ]
            ] = True
        return pa.array(is_candidate)


@cached_for_stage
def _compile_matcher(
    kind: type, items: Broadcast, window_words: int
) -> _BenchmarkMatcher | _HashPrefilter:
    return kind(items.value, window_words)


def _make_scan_udf(
    items: DataFrame, window_words: int
) -> Callable[[Column, Column], Column]:
    spark = items.sparkSession
    broadcast_items = spark.sparkContext.broadcast(items.toArrow())
    return make_text_udf(
        spark,
        lambda *columns: _compile_matcher(
            _BenchmarkMatcher, broadcast_items, window_words
        ).findings(*columns),
        _FINDINGS_SCHEMA,
    )


def _find_candidate_texts(
    docs: DataFrame, partitions: list[DataFrame], window_words: int
) -> DataFrame:
    """Return the distinct texts that may match these benchmark partitions, with no false negatives."""
    spark = docs.sparkSession
    broadcast_items = spark.sparkContext.broadcast(
        reduce(DataFrame.union, partitions).select("text").toArrow()
    )
    prefilter_udf = make_text_udf(
        spark,
        lambda texts: _compile_matcher(
            _HashPrefilter, broadcast_items, window_words
        ).may_hit(texts),
        "boolean",
    )
    return docs.select(sanitize_utf8()).where(prefilter_udf("text")).distinct()


def _partition_benchmark(benchmark: DataFrame, automaton_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them by hash into partitions of about `automaton_bytes` each."""
    items = benchmark.select(col("item_id").cast("string"), sanitize_utf8()).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_partitions = math.ceil(total_bytes / automaton_bytes)
    return [
        items.where(pmod(xxhash64("item_id", "text"), lit(n_partitions)) == i)
        for i in range(n_partitions)
    ]


def _with_partial_matches(
    docs: DataFrame, partitions: list[DataFrame], window_words: int
) -> DataFrame:
    """Add the matches for these benchmark partitions as `hit_spans`, which the final scan overwrites."""
    null_matches = lit(None).cast(f"struct<{_MATCH_FIELDS}>")
    if not partitions:
        return docs.withColumn("hit_spans", null_matches)
    digest = sha2(sanitize_utf8(), 256)
    match_dfs = []
    merged_matches = struct(
        F.max("longest_match").alias("longest_match"),
        *(
            flatten(collect_list(name)).alias(name)
            for name in ("item_ids", "hit_spans")
        ),
    )
    with scratch_tables(docs.sparkSession) as store:
        for start in range(0, len(partitions), _PARTITIONS_PER_PREFILTER):
            partition_batch = partitions[start : start + _PARTITIONS_PER_PREFILTER]
            candidates = store(
                _find_candidate_texts(docs, partition_batch, window_words)
            )
            for partition in partition_batch:
                hits = with_struct_fields(
                    candidates,
                    _make_scan_udf(partition, window_words)(col("text"), null_matches),
                ).where("n_hit > 0")
                match_dfs.append(
                    store(
                        hits.select(
                            digest.alias("digest"),
                            "longest_match",
                            "item_ids",
                            "hit_spans",
                        )
                    )
                )
        matches_df = materialize_as_parquet(
            reduce(DataFrame.union, match_dfs)
            .groupBy("digest")
            .agg(merged_matches.alias("hit_spans"))
        )
    return (
        docs.drop("hit_spans")
        .join(matches_df, digest == matches_df["digest"], "left")
        .drop(matches_df["digest"])
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    coverage_limit: float = 0.05,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark`, which has `item_id` and `text` columns.

    A window is an n-gram of `window_words` words from an item, or the whole item if it is shorter. A hit is a
    document word covered by a matching window. These columns are added, replacing any with the same name:

    - `n_words`, `n_hit`: the document's word count and hit count
    - `longest_match`: the word length of the longest run that contains a window and is shared with one item
    - `item_ids`: the ids of the items with a matching window, as sorted strings
    - `hit_spans`: the spans of consecutive hits, as zero-based word offsets, end exclusive
    - `clean_text`: the text with those spans removed
    - `contaminated`: whether there are hits and they cover at least a `coverage_limit` fraction of the words

    The result for a row depends only on its full text, so duplicate rows get the same result. Null or empty
    texts have no words and are left unchanged. Items without words match nothing, duplicate items count
    once, and items with a null id match but are omitted from `item_ids`. Either DataFrame may be empty.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    *other_partitions, last_partition = _partition_benchmark(benchmark, automaton_bytes)
    docs = _with_partial_matches(docs, other_partitions, window_words)
    scanned_df = with_struct_fields(
        docs,
        _make_scan_udf(last_partition, window_words)(sanitize_utf8(), col("hit_spans")),
    )
    limit = Fraction(coverage_limit).limit_denominator()
    n_hit = col("n_hit")
    reaches_limit = n_hit * limit.denominator >= col("n_words") * limit.numerator
    return scanned_df.withColumn("contaminated", (n_hit > 0) & reaches_limit)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, length_column: str | None = None, **options
) -> DataFrame:
    """Drop contaminated documents and remove the matched words from the remaining texts.

    The input columns are preserved. If `length_column` is one of them, it is recomputed for modified
    texts. See `find_contamination` for options and edge cases.
    """
    nested_df = docs.select("text", struct("*").alias("document"))
    uncontaminated_df = find_contamination(nested_df, benchmark, **options).where(
        ~col("contaminated")
    )
    document = col("document").withField("text", col("clean_text"))
    if length_column in docs.columns:
        length = when(col("n_hit") > 0, F.length("clean_text")).otherwise(
            col("document")[length_column]
        )
        document = document.withField(length_column, length)
    return uncontaminated_df.select(document.alias("document")).select("document.*")
