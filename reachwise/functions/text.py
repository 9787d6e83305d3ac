"""Expressions that parse timestamps, hashtags and keywords from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_HASHTAG_PATTERN = r"#([A-Za-z0-9_]++)"


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def extract_hashtags(caption: Column | str) -> Column:
    """Extract all distinct hashtags from a caption, lowercased and without the ``#``."""
    hashtags = F.regexp_extract_all(caption, F.lit(_HASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(hashtags, lambda tag: F.lower(tag)))


def parse_keywords(text: Column | str) -> Column:
    """Split a comma-separated list into distinct non-empty keywords, trimmed and lowercased."""
    keywords = F.transform(F.split(text, ","), lambda keyword: F.lower(F.trim(keyword)))
    return F.array_distinct(F.array_remove(keywords, ""))
