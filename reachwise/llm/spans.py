"""Schema and column expressions for word spans and their removal from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachwise.llm.documents import bind_once

# Word and UTF-8 byte offsets are zero-based within the text, and ends are exclusive.
SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
SPAN_SCHEMA = ", ".join(f"{name} int" for name in SPAN_FIELDS)
SPAN_ARRAY_TYPE = f"array<struct<{SPAN_SCHEMA}>>"


def empty_spans() -> Column:
    return F.array().cast(SPAN_ARRAY_TYPE)


def count_span_words(spans: Column) -> Column:
    """Count the words covered by the spans, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span.end_word - span.start_word
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from a text, preserving the surrounding separators.

    A text with no spans, including a null text, is returned unchanged.
    """

    def join_remaining_segments(text_bytes: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans.end_byte)
        ends = F.concat(spans.start_byte, F.array(F.length(text_bytes)))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "")

    text_bytes = F.make_valid_utf8(text).cast("binary")
    return F.when(
        F.size(spans) > 0, bind_once(text_bytes, join_remaining_segments)
    ).otherwise(text)
