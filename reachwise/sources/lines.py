"""Parse CSV export lines into typed posts, reporting the first validation error for each line.

``from_csv`` parses the values, but it silently repairs stray quotes and accepts numbers such as
``+5`` or ``1e3``, so each line is also validated against a strict record regex.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from reachwise.functions.text import parse_timestamp
from reachwise.operators.preparation import TIMESTAMP_COLUMN, nan_to_null
from reachwise.schema import (
    BASE_POSTS_SCHEMA,
    POST_LINES_SCHEMA,
    POSTS_SCHEMA,
    conform_to_schema,
)
from reachwise.sources.files import CSV_DIALECT
from reachwise.sources.records import CSV_FIELD_PATTERN

HEADER_PREFIX = "Platform,Post ID,"
FIELD_ORDER = ("platform", "post_id", *POSTS_SCHEMA.names[2:])

_RECORD_SCHEMA = StructType(
    [
        (BASE_POSTS_SCHEMA if name == TIMESTAMP_COLUMN else POSTS_SCHEMA)[name]
        for name in FIELD_ORDER
    ]
)
_CORRUPT_RECORD_COLUMN = "_unconverted"

_NUMERIC_PATTERNS = {LongType(): r"-?\d++", DoubleType(): r"-?\d++(?:\.\d++)?|NaN"}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the parsed post columns and a rejection ``reason``, which is null for valid lines.

    Null lines, empty lines and headers are skipped. Rejection reasons, in order of precedence, are
    ``bad_shape``, ``missing_id``, ``bad_timestamp`` and ``bad_number``.
    """
    text = F.col("csv_text")
    records_df = conform_to_schema(lines_df, POST_LINES_SCHEMA).filter(
        (text != "") & ~text.startswith(HEADER_PREFIX)
    )
    schema = StructType(list(_RECORD_SCHEMA)).add(_CORRUPT_RECORD_COLUMN, "string")
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed_record = F.from_csv(text, schema.toDDL(), options)
    parse_result = F.struct(
        parsed_record.alias("post"),
        _is_valid_record(text, _NUMERIC_PATTERNS).alias("strict"),
    )
    # The generator blocks predicate pushdown on the reason, so each line is parsed only once.
    parsed_df = records_df.select("*", F.inline(F.array(parse_result))).select(
        "*", "post.*"
    )
    typed_df = parsed_df.withColumn(
        TIMESTAMP_COLUMN, parse_timestamp(F.col(TIMESTAMP_COLUMN))
    )
    reason = (
        F.when(~F.col("strict") & ~_is_valid_record(text, {}), "bad_shape")
        .when(F.expr("post_id IS NULL"), "missing_id")
        .when(
            F.expr(
                f"{TIMESTAMP_COLUMN} IS NULL AND post.{TIMESTAMP_COLUMN} IS NOT NULL"
            ),
            "bad_timestamp",
        )
        .when(
            F.expr(f"NOT strict OR {_CORRUPT_RECORD_COLUMN} IS NOT NULL"), "bad_number"
        )
    )
    return nan_to_null(
        typed_df.select(
            *POST_LINES_SCHEMA.names, *POSTS_SCHEMA.names, reason.alias("reason")
        )
    )


def _is_valid_record(text: Column, type_patterns: Mapping[DataType, str]) -> Column:
    """Check for a single RFC 4180 record whose fields are empty or match their type's pattern."""
    nullable_patterns = {
        data_type: f'(?:"(?:{pattern})?"|{pattern}|)'
        for data_type, pattern in type_patterns.items()
    }
    field_patterns = [
        nullable_patterns.get(field.dataType, CSV_FIELD_PATTERN)
        for field in _RECORD_SCHEMA
    ]
    return text.rlike(rf"\A{','.join(field_patterns)}\z")
