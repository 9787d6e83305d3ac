"""Select the most frequent entries from a table of counts without sorting it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counts are bucketed on a log scale. About 500 buckets cover the range of a long.
_LEVELS_PER_DOUBLING = 8


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return the rows of the highest ``count`` buckets that together fit within ``limit`` rows.

    A filter selects whole buckets, because an exact top-k would send ``limit`` rows from every
    partition to a single task. ``counts`` is read twice, so it should be materialized.
    """
    bucket = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= n_rows
        if limit < 0:
            return counts.filter(bucket > bucket_id)
    return counts
