"""Read posts and weights from CSV, JSON, ORC and Parquet, and write CSV losslessly."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from reachwise.operators.preparation import TIMESTAMP_COLUMN, nan_to_null
from reachwise.schema import POSTS_SCHEMA, WEIGHTS_SCHEMA
from reachwise.sources.folder import Folder
from reachwise.sources.records import read_records
from reachwise.sources.warehouse import MissingInputError

FILE_FORMATS = ("parquet", "orc", "csv", "json")

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    # Defaults to NUL, which would drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Distinguish the platform-reported percentage from the derived ``engagement_rate``.
_COLUMN_RENAMES = {"engagement_rate": "engagement_rate_reported"}


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not Folder(spark, path).exists():
        raise MissingInputError(f"There is no data at {path}")
    return path


def standard_name(header: str) -> str:
    """Normalize a header such as ``Post Type`` to its standard column name."""
    name = "_".join(header.lower().split())
    return _COLUMN_RENAMES.get(name, name)


def read_posts(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    *,
    single_lines: bool = False,
    strict_quotes: bool = False,
    json_fields: Sequence[str] | None = None,
) -> DataFrame:
    """Read raw posts, standardize column names and types, and replace NaN with null.

    The read fails if a number cannot be cast to its column type. String timestamps are left for
    the import step to parse. JSON needs an extra scan to infer its schema unless ``json_fields``
    is provided.

    By default, each CSV file is read by one task because records may span lines. For parallel
    reads, set ``single_lines`` if there are no multiline records, or ``strict_quotes`` if quoting
    follows RFC 4180. The latter adds a second scan and a shuffle, and fails on invalid quoting.
    """
    reader = _build_reader(spark, file_format, single_lines)
    if json_fields and file_format == "json":
        reader = reader.schema(
            StructType([StructField(f, StringType()) for f in json_fields])
        )
    raw_df = reader.load(require_path(spark, path))
    if strict_quotes and file_format == "csv":
        parsed_record = F.from_csv(
            "text", raw_df.schema.toDDL(), {**CSV_DIALECT, "mode": "FAILFAST"}
        )
        raw_df = read_records(spark, path).select(F.inline(F.array(parsed_record)))
    fields_to_cast = [field for field in POSTS_SCHEMA if field.name != TIMESTAMP_COLUMN]
    return _standardize_columns(raw_df, fields_to_cast)


def read_weights(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read an external weights table, normalizing column names such as ``Alpha_Likes``."""
    raw_df = _build_reader(spark, file_format).load(require_path(spark, path))
    weights_df = _standardize_columns(raw_df, WEIGHTS_SCHEMA)
    if "target_col" in weights_df.columns:
        weights_df = weights_df.withColumn("target_col", F.lower("target_col"))
    return weights_df


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV with headers to a new folder. Rows per file are capped as files are not splittable.

    Nulls are written as empty fields, empty strings as a pair of quotes, and nested values as JSON.
    """
    nested_columns = (
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    )
    serialized_df = df.withColumns({name: F.to_json(name) for name in nested_columns})
    serialized_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, looking up column types by name in ``schema``."""
    # Spark reads quoted empty strings as null unless nullValue is a sentinel absent from the data.
    options = {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }
    reader = spark.read.options(**options, mode="FAILFAST", enforceSchema=False)
    headers = reader.csv(require_path(spark, path)).columns
    fields = [
        schema[h] if h in schema.names else StructField(h, StringType())
        for h in headers
    ]
    return reader.schema(StructType(fields)).csv(path)


def _build_reader(
    spark: SparkSession, file_format: str, single_lines: bool = False
) -> DataFrameReader:
    if file_format not in FILE_FORMATS:
        raise ValueError(f"The format is one of {FILE_FORMATS}, not {file_format!r}")
    reader = spark.read.format(file_format).option("mode", "FAILFAST")
    return (
        reader.options(**_CSV_OPTIONS, multiLine=not single_lines)
        if file_format == "csv"
        else reader
    )


def _standardize_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    renamed_df = df.toDF(*map(standard_name, df.columns))
    existing_fields = [field for field in fields if field.name in renamed_df.columns]
    casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in existing_fields
    }
    return nan_to_null(renamed_df.withColumns(casts))
