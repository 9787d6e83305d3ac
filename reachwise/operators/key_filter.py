"""A blocked Bloom filter over a table's join keys, built and probed in SQL.

All bits of a key fall in one 64-bit word (Putze et al. 2007), so the filter is built with ``bit_or``
and probed with one broadcast join. It uses two bytes per key, regardless of key or row size.
"""

import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.sources.scratch import materialize

# Maximum number of pages (one per row), which caps the bit array at 64 MB.
MAX_PAGES = 2**19

_WORDS_PER_PAGE = 16
_BITS_PER_KEY = 4
# Target and maximum keys per page, with false positive rates of about 0.5% and 18% respectively.
_ROOMY_PAGE, _FULL_PAGE = 64, 256


def mark_candidates(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is false only for rows with no matching key in ``table``.

    ``rows`` is not shuffled, and ``table`` is scanned twice. Every row is flagged if the table
    exceeds the filter's capacity, or if the key types allow equal keys to hash differently.
    """
    if (
        not _are_keys_hash_compatible(rows, table, keys)
        or (n_keys := table.count()) > MAX_PAGES * _FULL_PAGE
    ):
        return rows.withColumn(name, F.lit(True))
    page, word_index, bitmask = _bloom_filter_position(
        keys, min(math.ceil(n_keys / _ROOMY_PAGE) or 1, MAX_PAGES)
    )
    positions = table.select(
        page.alias("page"), word_index.alias("slot"), bitmask.alias("bits")
    )
    word_aggs = (
        F.expr(f"bit_or(if(slot = {i}, bits, 0L))") for i in range(_WORDS_PER_PAGE)
    )
    pages = materialize(
        positions.groupBy("page").agg(F.array(*word_aggs).alias("words")), "key-filter"
    )

    page_col = f"_{uuid.uuid4().hex}"
    words_col = f"_{uuid.uuid4().hex}"
    probed = rows.join(
        F.broadcast(pages.toDF(page_col, words_col)), page == F.col(page_col), "left"
    )
    may_match = F.get(words_col, word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.withColumn(name, may_match).drop(page_col, words_col)


def _bloom_filter_position(
    keys: Sequence[str], n_pages: int
) -> tuple[Column, Column, Column]:
    """Return a key's page index, word index within the page and bitmask within the word."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")

    def slice_hash(offset: int, modulus: int) -> Column:
        return (F.shiftrightunsigned(key_hash, 6 * offset) % modulus).cast("int")

    bits = (
        F.call_function("shiftleft", one, slice_hash(i, 64))
        for i in range(_BITS_PER_KEY)
    )
    page = slice_hash(_BITS_PER_KEY + 1, n_pages)
    word_index = slice_hash(_BITS_PER_KEY, _WORDS_PER_PAGE)
    return page, word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _are_keys_hash_compatible(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> bool:
    left_schema, right_schema = (
        df.select(*keys).schema.simpleString() for df in (rows, table)
    )
    return left_schema == right_schema and " collate " not in left_schema
