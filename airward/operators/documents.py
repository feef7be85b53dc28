"""Strict JSON parsing that returns null for malformed input instead of raising."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from airward.operators.shaping import with_pushdown_barrier

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The sentinel is random, so input cannot forge it to close the wrapper array early.
_END_FIELD, _END_MARK = "_end", uuid.uuid4().hex


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `text` into `output_col`, which is null unless the text is exactly one complete JSON object.

    A field of the wrong type becomes null without affecting the others. Map schemas must have string
    values, and struct schemas gain a trailing sentinel field that callers can ignore.
    """
    # from_json alone ignores trailing text and parses malformed input as an empty object. Wrapped in an
    # array before a sentinel, such input invalidates the array or stops the parser short of the sentinel.
    is_struct = isinstance(schema, StructType)
    element_schema = (
        StructType([*schema, StructField(_END_FIELD, StringType())])
        if is_struct
        else schema
    )
    wrapped = concat(lit("["), text, lit(f",{json.dumps({_END_FIELD: _END_MARK})}]"))
    parsed = with_pushdown_barrier(
        df,
        "_listed",
        from_json(wrapped, ArrayType(element_schema), STRICT_JSON_OPTIONS),
    )
    valid_object = when(get("_listed", 1)[_END_FIELD] == _END_MARK, get("_listed", 0))
    return parsed.withColumn(output_col, valid_object).drop("_listed")


def nullify_string_items(
    text: Column, extract_items: Callable[[Column], Column], items: Column
) -> Column:
    """Return `items`, the result of `extract_items(text)`, with JSON string elements replaced by null.

    When parsed as a string, a stringified object is indistinguishable from a real one. Its quotes must be
    escaped in the source, though, so none remain when the JSON is reparsed with escape sequences masked.
    """
    masked_items = extract_items(regexp_replace(text, r"\\.", "_"))
    validated_items = zip_with(
        items,
        masked_items,
        lambda item, masked_item: when(masked_item.contains('"'), item),
    )
    return when(text.contains("\\"), validated_items).otherwise(items)
