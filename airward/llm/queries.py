"""Predefined corpus queries: functions of (spark, data_dir) over a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html). Each query applies one operator to a whole table and
returns one row per input row, with long texts replaced by digests. Output files are written to a new
directory under spark.checkpoint.dir; call the operator directly to choose another location.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from airward.llm import jaccard, mixing, token_files, warc
from airward.llm.classifier import QualityClassifier
from airward.llm.decontamination import find_contamination
from airward.llm.frames import WHITESPACE_PATTERN
from airward.llm.licenses import scan_licenses
from airward.llm.passages import remove_repeated_passages
from airward.llm.pii import detect_pii
from airward.llm.quality_rules import evaluate_quality
from airward.session import new_scratch_path
from airward.sources import files

TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
BASE_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(
        files.literal(files.join_path(data_dir, f"{table_name}.parquet"))
    )


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third reserved for evaluating the classifier."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit the classifier on the training labels. The only metadata feature is the log2 bucket of the byte length."""
    train_labels = read_table(docs.sparkSession, data_dir, "labels").where(
        ~is_held_out()
    )
    size_bucket = floor(log2(coalesce(octet_length("text"), lit(0)) + 1))
    return QualityClassifier.fit(docs, train_labels, metadata=[size_bucket])


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with source weights 3, 1, 2, 3, ..., a budget of 150% of the words and at most two repeats."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, [3, 1, 2]), budget=1.5, max_repeats=2
    )


def write_and_check_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the documents as token files and read back each document's offset, length and checksum."""
    folder = folder or new_scratch_path(docs.sparkSession, "tokens")
    token_files.write_tokens(
        docs, folder, token_files.get_tokenizer_path(TOKENIZER), EOS_TOKEN_ID
    )
    return token_files.read_tokens(docs.sparkSession, folder, with_ids=False)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        "license",
        "category",
        "dice",
        array_join("licenses", ",").alias("licenses"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and flag overlaps of 5% or more."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back their metadata."""
    folder = new_scratch_path(spark, "archives")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    pages = warc.read_pages(folder, index, with_payload=False)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus and return each document's location in the token files."""
    return write_and_check_tokens(read_table(spark, data_dir, "documents"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return jaccard.similarity_classes(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan = plan_standard_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages repeated anywhere in the corpus and summarize each document's remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        window_words=35,
    )
    normalized_text = trim(
        regexp_replace(coalesce("clean_text", lit("")), f"{WHITESPACE_PATTERN}+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_classifier(docs, data_dir).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality statistics and detect outliers by language and source."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four most common PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )
