"""Strict RFC 4180 reader for CSV shards of any size, with LF or CRLF line endings.

Every shard is split across tasks. Shards with only single-line records use Spark's CSV reader. In the
others, the parity of the preceding quotes identifies continuation lines, and only those are reassembled.
"""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    from_csv,
    inline,
    instr,
    lead,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from airward.operators.sequences import with_earlier_max
from airward.session import materialize, materialize_as_parquet
from airward.sources import files

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_CSV_OPTIONS = {"escape": '"'}


class ExtractError(ValueError):
    """Raised when an extract has a header or record that cannot be parsed."""


def _is_valid_record(text: Column) -> Column:
    is_plain = ~text.contains('"') & (
        ~text.contains("\r") | (instr(text, "\r") == length(text))
    )
    return is_plain | text.rlike(_RECORD_PATTERN)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines = spark.read.text(sorted(map(files.literal, paths)), lineSep="\n")
    return lines.select(
        "_metadata.file_path", col("_metadata.file_block_start").alias("block"), "value"
    )


def _with_quote_counts(lines: DataFrame) -> DataFrame:
    """Add a line ID (`number`), quote count (`quotes`) and running quote parity per block (`unpaired`, 1 if odd)."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    block_window = Window.partitionBy("file_path", "block").orderBy("number")
    return lines.withColumns(
        {"number": monotonically_increasing_id(), "quotes": quote_count}
    ).withColumns(
        {
            "is_header": (col("block") == 0) & (row_number().over(block_window) == 1),
            "ends_block": lead("number").over(block_window).isNull(),
            "unpaired": F.sum("quotes").over(block_window) % 2,
        }
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag lines that start (`continues`) or end (`leaves_open`) inside a quoted value.

    Expects materialized `_with_quote_counts` output. The last line of each block, located via Parquet
    statistics, determines which blocks start inside a quoted value. A block is an input split, so the
    rows collected to the driver are bounded by the number of splits Spark listed for the scan.
    """
    block_id = concat_ws(" ", "block", "file_path")
    file_window = Window.partitionBy("file_path").orderBy("block")
    ends = lines.where("ends_block").withColumn(
        "carried", F.sum("unpaired").over(file_window) - col("unpaired")
    )
    blocks_starting_in_quotes = [
        key for (key,) in ends.where(col("carried") % 2 == 1).select(block_id).collect()
    ]
    parity = col("unpaired") + block_id.isin(blocks_starting_in_quotes).cast("int")
    return lines.withColumns(
        {"continues": (parity + col("quotes")) % 2 == 1, "leaves_open": parity % 2 == 1}
    )


def _validate_quoting(lines: DataFrame) -> None:
    balanced_line = concat_ws(
        "", when(col("continues"), '"'), "value", when(col("leaves_open"), '"')
    )
    position = struct("block", "number", left("value", lit(200)).alias("text"))
    misquoted = F.min(when(~_is_valid_record(balanced_line), position))
    unclosed = when(F.sum("quotes") % 2 == 1, F.max(when(~col("continues"), position)))
    errors = (
        lines.groupBy("file_path")
        .agg(least(misquoted, unclosed)["text"].alias("text"))
        .dropna()
    )
    if error := errors.orderBy("file_path").first():
        raise ExtractError(
            f"{unquote(error.file_path)} has a stray or unclosed quote at or before: {error.text!r}"
        )


def _read_multiline_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the raw text of each non-header record from shards that contain multiline records."""
    lines = _with_quote_state(
        materialize_as_parquet(_with_quote_counts(_read_lines(spark, paths)))
    )
    position = struct("block", "number")
    is_fragment = col("continues") | col("leaves_open")
    # Valid single-line records need no further validation or reassembly, so exclude them from both steps.
    irregular = materialize(lines.where(is_fragment | ~_is_valid_record(col("value"))))
    _validate_quoting(irregular)
    start = when(~col("continues"), position)
    fragments = with_earlier_max(
        irregular.where(is_fragment),
        "opened",
        start,
        ["file_path"],
        "number",
        col("block"),
    )
    ordered = sort_array(collect_list(struct("block", "number", "value")))["value"]
    merged = fragments.groupBy("file_path", coalesce(start, "opened")).agg(
        array_join(ordered, "\n").alias("text")
    )
    records = (
        lines.where(~is_fragment & ~col("is_header"))
        .select("value")
        .union(merged.select("text"))
    )
    return records.select(regexp_replace("value", r"\r\z", "").alias("value")).where(
        trim("value") != ""
    )


def read_records(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV shards that have a header line. Blank lines are skipped and empty values become null.

    Raises ExtractError on invalid quoting, which would otherwise merge or misalign records.
    """
    validity = (
        _read_lines(spark, paths)
        .groupBy("file_path")
        .agg(bool_and(_is_valid_record(col("value"))))
        .collect()
    )
    scans = []
    if single_line_paths := sorted(
        files.literal(unquote(uri))
        for uri, all_lines_valid in validity
        if all_lines_valid
    ):
        scans.append(
            spark.read.csv(single_line_paths, schema, header=True, **_CSV_OPTIONS)
        )
    if multiline_paths := [
        unquote(uri) for uri, all_lines_valid in validity if not all_lines_valid
    ]:
        parsed = from_csv("value", schema.toDDL(), _CSV_OPTIONS)
        scans.append(
            _read_multiline_records(spark, multiline_paths).select(
                inline(array(parsed))
            )
        )
    return reduce(DataFrame.union, scans)
