"""Detect licences by the Dice coefficient of word bigrams, using only built-in DataFrame functions.

The full text and each paragraph, line and sentence of a document are normalised and compared with templates.
The union of all candidate segments is compared too, which detects a multi-paragraph licence in a longer file.
Dice cannot reach a threshold t unless the two set sizes are within a factor of (2 - t) / t, so a segment
is compared only with templates of similar size, and only if enough of its bigrams are in the template
vocabulary. No shuffle is required.
"""

import json
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    concat,
    flatten,
    from_json,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from airward.llm.frames import bind, sanitize_utf8, with_struct_fields
from airward.llm.license_templates import TEMPLATES, UNCLASSIFIED, Template
from airward.sources import files

# Templates are sent to every task. This limit is several times the size of the full SPDX licence list.
MAX_TEMPLATE_CHARACTERS = 20_000_000

# Matches a statement such as "Copyright (c) 2020 A. Person." up to the end of its sentence or line.
_COPYRIGHT_PATTERN = r"copyright[ ()c©]{1,8}[0-9]{4}[^\n]{0,200}?(?:(?<=\w\w)\.(?=\s)|(?=all rights|\n|$))"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Matches a line that is blank or contains only comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;%-]*+\n"
_SENTENCE_BREAK_PATTERN = r"[.!?] |\n"


def _split_segments(text: Column) -> Column:
    parts = (
        split(text, separator)
        for separator in (_PARAGRAPH_BREAK_PATTERN, "\n", _SENTENCE_BREAK_PATTERN)
    )
    return array_distinct(concat(array(text), *parts))


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words, unifying licence/license and dropping punctuation and copyright statements."""
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(
        regexp_replace(normalized, _COPYRIGHT_PATTERN, " "), lit(_WORD_PATTERN), 0
    )


def hash_bigrams(text: Column) -> Column:
    """Return the distinct word bigrams of the normalised text as 64-bit hashes."""

    def hash_pairs(words: Column) -> Column:
        return transform(
            F.slice(words, 2, size(words)),
            lambda word, prev_idx: xxhash64(words[prev_idx], word),
        )

    return array_distinct(bind(_tokenize(text), hash_pairs))


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


class _TemplateCatalog:
    """Holds template bigrams as literals and builds the expressions that match a segment against them."""

    def __init__(
        self, spark: SparkSession, templates: Sequence[Template], threshold: float
    ) -> None:
        texts = _typed_literal(
            [template.text for template in templates], "array<string>"
        )
        bigram_sets = (
            spark.range(0, 1, 1, 1)
            .select(transform(texts, lambda text: hash_bigrams(text)))
            .first()[0]
        )
        entries = [
            {
                "license": template.license,
                "category": template.category,
                "bigrams": bigrams,
            }
            for template, bigrams in zip(templates, bigram_sets)
        ]
        self._templates = _typed_literal(
            entries,
            "array<struct<license:string,category:string,bigrams:array<bigint>>>",
        )
        self._vocabulary = sorted(set().union(*bigram_sets))
        self._threshold = Fraction(threshold).limit_denominator()

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return 2 * denominator * overlap.cast("long") >= numerator * total_size.cast(
            "long"
        )

    def may_match(self, segment: Column) -> Column:
        """Check whether the segment's Dice upper bound, based on the template vocabulary, reaches the threshold."""
        known_count = size(
            F.filter(segment, lambda bigram: bigram.isin(self._vocabulary))
        )
        return bind(
            known_count,
            lambda count: (count > 0) & self._reaches(count, size(segment) + count),
        )

    def best_match(self, segment: Column) -> Column:
        """Return the best template match as (order, license, category, common), or null. `order` is negated Dice."""

        def total_size(template: Column) -> Column:
            return size(segment) + size(template["bigrams"])

        def passes_size_filter(template: Column) -> Column:
            return self._reaches(
                least(size(segment), size(template["bigrams"])), total_size(template)
            )

        def score_template(template: Column) -> Column:
            def build_match(overlap: Column) -> Column:
                sort_key = (-2 * overlap / total_size(template)).alias("order")
                label_cols = [
                    template[name].alias(name) for name in ("license", "category")
                ]
                is_match = self._reaches(overlap, total_size(template))
                return when(
                    is_match, struct(sort_key, *label_cols, overlap.alias("common"))
                )

            return bind(
                size(array_intersect(segment, template["bigrams"])), build_match
            )

        return array_min(
            transform(F.filter(self._templates, passes_size_filter), score_template)
        )


def _append_segment_union(segments: Column) -> Column:
    segment_union = array(array_distinct(flatten(segments)))
    return when(size(segments) > 1, concat(segments, segment_union)).otherwise(segments)


def _summary(matches: Column) -> Column:
    best = array_min(
        transform(matches, lambda match: struct(-match["common"], match.alias("match")))
    )["match"]
    return struct(
        best["license"].alias("license"),
        best["category"].alias("category"),
        (-best["order"]).alias("dice"),
        sort_array(array_distinct(matches["license"])).alias("licenses"),
    )


def read_templates(spark: SparkSession, directory: str) -> list[Template]:
    """Read one template per text file in a directory, such as the SPDX licence list, named by file name minus `.txt`.

    Categories come from the built-in templates and default to `unclassified`. The total file size is
    checked against MAX_TEMPLATE_CHARACTERS before any content is read.
    """
    files_df = spark.read.format("binaryFile").load(files.literal(directory))
    if (files_df.agg(F.sum("length")).first()[0] or 0) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The files of {directory} exceed {MAX_TEMPLATE_CHARACTERS} bytes; use several folders"
        )
    categories = {template.license: template.category for template in TEMPLATES}
    texts = files_df.select(
        regexp_extract("path", r"([^/]+?)(\.txt)?$", 1), sanitize_utf8("content")
    )
    return sorted(
        Template(
            name,
            categories.get(
                name.removesuffix("-only").removesuffix("-or-later"), UNCLASSIFIED
            ),
            text,
        )
        for name, text in texts.collect()
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Annotate each document with the licences whose templates match any of its segments.

    A segment matches the template with the highest Dice coefficient, if that reaches `threshold`. `licenses` is
    the sorted list of matched licences. `license`, `category` and `dice` describe the match with the largest
    bigram overlap, so a full text outranks a one-line notice; ties are broken by higher Dice, then by name.

    These four columns overwrite existing ones of the same name. If nothing matches, as with null, empty or
    one-word text, `licenses` is empty and the others are null. Results depend only on a row's text, so
    duplicate rows get identical results. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may total {MAX_TEMPLATE_CHARACTERS} characters; scan for more in several calls"
        )
    catalog = _TemplateCatalog(docs.sparkSession, templates, threshold)
    segments = transform(
        bind(coalesce(sanitize_utf8(), lit("")), _split_segments),
        lambda text: hash_bigrams(text),
    )
    candidates = bind(F.filter(segments, catalog.may_match), _append_segment_union)
    matches = array_compact(transform(candidates, catalog.best_match))
    return with_struct_fields(docs, bind(matches, _summary))
