"""Column expressions and joins shared by all document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.llm.blocks import temp_column_name
from reachwise.operators.lookup import Lookup


def normalize_text(text_col: str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if array functions in ``func`` use it repeatedly."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def document_key(id_col: str, text_col: str) -> Column:
    """Build the join and sort key for documents: the id (nulls last), then a hash of the text.

    The key is never null and distinguishes different texts with the same id.
    """
    return F.struct(
        F.col(id_col).isNull().alias("lacks_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(text_col).cast("string")).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the document key as ``doc`` and the normalized text as ``text``."""
    return docs.select(
        document_key(id_col, text_col).alias("doc"),
        normalize_text(text_col).alias("text"),
    )


def join_document_results(
    docs: DataFrame, join_key: Column, results: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``results`` on ``doc == join_key`` as a struct column, null for unmatched rows.

    The texts are not shuffled if the measured size of ``results`` is small enough to broadcast.
    """
    key_col = temp_column_name()
    values = F.struct(*results.drop("doc").columns)
    lookup = Lookup.stored(
        results.select(F.col("doc").alias(key_col), values.alias(output_col))
    )
    return lookup.attach_to(docs.withColumn(key_col, join_key), [key_col]).drop(key_col)
