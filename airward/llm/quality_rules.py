"""Reject documents that are statistical outliers for their language and source, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from airward.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from airward.llm.frames import bind, doc_id, sanitize_utf8
from airward.session import scratch_tables, materialize_as_parquet

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_GLOBAL_GROUP_KEY = ""


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs at least twice. Windows are compared by 64-bit hash."""

    def hash_window(last_word: Column, start: Column) -> Column:
        return xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW - 1)), last_word
        )

    def count_covered(window_hashes: Column) -> Column:
        has_repeats = size(array_distinct(window_hashes)) < size(window_hashes)
        return when(
            has_repeats,
            bind(_find_repeated_window_starts(window_hashes), _count_covered_words),
        ).otherwise(0)

    return bind(
        transform(F.slice(words, REPEAT_WINDOW, size(words)), hash_window),
        count_covered,
    )


def _find_repeated_window_starts(window_hashes: Column) -> Column:
    def keep_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, idx: window["key"].isin(
                *(get(sorted_windows, idx + offset)["key"] for offset in (-1, 1))
            ),
        )

    indexed_windows = transform(
        window_hashes, lambda key, start: struct(key.alias("key"), start.alias("start"))
    )
    return sort_array(bind(sort_array(indexed_windows), keep_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, idx: least(lit(REPEAT_WINDOW), start - get(starts, idx - 1)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)


def compute_text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each row's doc_id, `passthrough_cols` and these counts over the full text (all 0 for null text).

    - `n_words`: words separated by ASCII whitespace; `word_chars`: code points in those words
    - `n_symbols`: characters in `#*$%&|<>`; `n_capitals`: uppercase letters
    - `n_lines`: non-blank lines; `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated five-word window, including its first occurrence
    """
    text = col("text")

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    statistics = bind(
        all_words,
        lambda words: bind(non_blank_lines, lambda lines: build_counts(words, lines)),
    )
    texts = docs.select(
        doc_id(), *passthrough_cols, coalesce(sanitize_utf8(), lit("")).alias("text")
    )
    return texts.select("doc_id", *passthrough_cols, inline(array(statistics)))


def _transform_statistics() -> list[tuple[Column, float]]:
    """Return (feature, minimum spread) pairs, using log or square-root transforms for approximate normality."""

    def sqrt_ratio(numerator: str, denominator: str) -> Column:
        return sqrt(col(numerator) / greatest(denominator, lit(1)))

    return [
        (log1p(col("word_chars") / greatest("n_words", lit(1))), 0.15),
        (sqrt_ratio("n_symbols", "n_words"), 0.1),
        (sqrt_ratio("n_capitals", "word_chars"), 0.1),
        (sqrt_ratio("n_dup_lines", "n_lines"), 0.2),
        (sqrt_ratio("n_repeat_words", "n_words"), 0.2),
    ]


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.999,
    support: float = 0.75,
    min_group_rows: int = 100,
) -> DataFrame:
    """Return each row's `compute_text_statistics` columns, `base_failed`, `distance` and the `kept` flag.

    Text with fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT of them repeated, fails the base rules
    and has a null distance. The other rows are used to fit a minimum covariance determinant estimate per `lang`
    and `source`. A row is kept if its Mahalanobis `distance` from that estimate is within the `confidence` region
    of a normal distribution. Groups smaller than `min_group_rows` fall back to the corpus-wide estimate; if the
    corpus is also too small, only the base rules apply.

    Null or empty text fails, and a null language or source is an ordinary grouping value. Duplicate rows are
    each counted and get identical results. Other columns are ignored, and empty input produces empty output.
    """
    features, min_spreads = zip(*_transform_statistics())
    keyed_docs = docs.select(
        "doc_id", "text", to_json(struct("lang", "source")).alias("group")
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    statistics = materialize_as_parquet(
        compute_text_statistics(keyed_docs, "group").withColumn(
            "base_failed", base_failed
        )
    )
    vectors = statistics.withColumn("vector", array(*features))
    with scratch_tables(docs.sparkSession) as materialize:
        group_keys = explode(array("group", lit(_GLOBAL_GROUP_KEY))).alias("group")
        fitted = fit_robust_covariance(
            vectors.where(~col("base_failed")).select("vector", group_keys),
            min_spreads,
            materialize,
            support,
        )
        estimates = materialize_as_parquet(
            fitted.where(col("n_rows") >= min_group_rows)
        )

    global_estimate = estimates.where(col("group") == _GLOBAL_GROUP_KEY)
    fallback_cols = {
        name: coalesce(name, global_estimate.select(name).scalar())
        for name in ("center", "precision")
    }
    with_estimates = vectors.join(estimates, "group", "left").withColumns(fallback_cols)
    distance = when(
        ~col("base_failed"), sqrt(F.abs(squared_mahalanobis_distance(len(min_spreads))))
    )
    scored = with_estimates.select(
        *statistics.drop("group").columns, distance.alias("distance")
    )
    is_inlier = (
        col("distance") <= chi_square_quantile(confidence, len(min_spreads)) ** 0.5
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & coalesce(is_inlier, lit(True))
    )
