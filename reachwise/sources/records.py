"""Read a large CSV file with multiline records in parallel.

In RFC 4180, a line break ends a record if and only if an even number of quotes precedes it. The
first pass counts the quotes in each file split to determine whether the next split starts inside
a quoted field. The second pass merges each split's lines into records. The few fragments left at
split boundaries are then merged in the same way.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise.operators.lookup import join_lookup

# Possessive quantifiers prevent regex stack overflows on long captions.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

_SPLIT_KEYS = ("file", "split")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw ``text`` of each CSV record, excluding file headers and blank lines.

    The read fails on an unclosed quote or a quote inside an unquoted field.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        F.expr(
            """octet_length(value) - octet_length(replace(value, '"')) AS n_quotes"""
        ),
    )
    quote_counts_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        F.sum("n_quotes").alias("n_quotes")
    )
    preceding_quotes = _count_preceding_quotes(
        Window.partitionBy("file").orderBy("split")
    )
    lines_df = join_lookup(
        lines_df,
        quote_counts_df.select(*_SPLIT_KEYS, preceding_quotes.alias("n_before")),
        _SPLIT_KEYS,
        "inner",
    )

    fragments_df = _merge_record_fragments(lines_df, _SPLIT_KEYS)
    is_complete = F.expr("n_before % 2 = 0 AND n_quotes % 2 = 0")
    reassembled_df = _merge_record_fragments(
        fragments_df.filter(~is_complete).withColumn("n_before", F.lit(0)), ["file"]
    )
    records_df = (
        fragments_df.filter(is_complete)
        .unionByName(reassembled_df)
        .filter("NOT is_header")
    )

    # In CRLF files, normalize line endings inside fields to LF to match Spark's CSV reader.
    normalized_text_sql = r"replace(left(text, length(text) - 1), '\r\n', '\n')"
    text = F.expr(rf"if(endswith(text, '\r'), {normalized_text_sql}, text)")
    is_valid = text.rlike(rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z")
    quote_error = F.raise_error(
        F.concat(F.lit("A record has a stray quote in "), "file")
    )
    return records_df.filter(text != "").select(
        F.when(is_valid, text).otherwise(quote_error).alias("text")
    )


def _count_preceding_quotes(window: Window) -> Column:
    return F.sum("n_quotes").over(window) - F.col("n_quotes")


def _merge_record_fragments(
    fragments_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Merge each fragment that starts inside a quoted field with the previous one in its group.

    ``n_before`` counts the quotes preceding the group in the input, and those preceding each
    merged fragment in the output.
    """
    window = Window.partitionBy(*group_keys).orderBy("split", "line")
    if "is_header" not in fragments_df.columns:
        is_first = F.row_number().over(window) == 1
        fragments_df = fragments_df.withColumn(
            "is_header", is_first & (F.col("split") == 0)
        )
    quote_counts_df = fragments_df.withColumn(
        "n_before", F.col("n_before") + _count_preceding_quotes(window)
    )
    numbered_df = quote_counts_df.withColumn(
        "record", F.count_if(F.col("n_before") % 2 == 0).over(window)
    )
    record_start = F.min(F.struct("split", "line", "n_before", "is_header")).alias(
        "start"
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "line", "text")))
    merged_df = numbered_df.groupBy(*group_keys, "record").agg(
        record_start,
        F.array_join(sorted_fragments["text"], "\n").alias("text"),
        F.sum("n_quotes").alias("n_quotes"),
    )
    return merged_df.select("file", "start.*", "text", "n_quotes")
