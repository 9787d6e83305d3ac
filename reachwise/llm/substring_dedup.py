"""Exact substring deduplication over word windows, using super-k-mer partitioning.

1. Consecutive windows that share a minimiser are packed into one string (see ``super_kmers``).
2. Each task deduplicates its strings before the shuffle and sends only the earliest occurrence.
   This limits skew: a passage that fills a third of the corpus is shuffled about once per task.
3. Within a bucket, strings are unpacked into windows and sorted to group equal ones. All but the
   first in each group are duplicates. The words are compared, so hash collisions are harmless.
4. The spans covered by duplicates are merged per document and removed from its text.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachwise.llm.arrays import mix, reduce_rows, run_offsets, run_starts
from reachwise.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    map_partitions,
    share,
    temp_column_name,
    iter_text_blocks,
    with_computed_columns,
)
from reachwise.llm.documents import (
    join_document_results,
    document_key,
    select_keyed_texts,
    normalize_text,
)
from reachwise.llm.super_kmers import WindowPartitioner, plan_routes
from reachwise.llm.word_codes import parse_packed_words
from reachwise.llm.words import Words, window_hashes
from reachwise.schema import extend_schema
from reachwise.session import get_task_count

WINDOW_WORDS = 20
TEXT_BYTES_PER_TASK = 2**26

_SPAN = "start_word int, end_word int"
_RESULT = "n_words long, n_removed long, kept_text string"


def dedup_substrings(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Words are split on ASCII whitespace and compared exactly, and windows are matched against the
    original texts. Adds ``removed_spans`` (zero-based word offsets, ends exclusive), ``n_words``,
    ``n_removed`` and ``kept_text``, the remaining words joined by single spaces.

    Null and empty texts have no words, and texts shorter than a window keep all of theirs. Long
    texts are not truncated. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text are one document and get the same result. All rows are
    preserved, existing columns with the output names are overwritten, and empty input returns no
    rows.
    """
    if width < 1:
        raise ValueError("A window has at least one word")
    result_col = temp_column_name()
    duplicate_spans_df = _find_duplicate_spans(
        select_keyed_texts(docs, id_col, text_col), width
    )
    joined_df = join_document_results(
        docs,
        document_key(id_col, text_col),
        _group_spans_by_document(duplicate_spans_df),
        result_col,
    )
    spans = F.coalesce(
        F.col(result_col).spans, F.array().cast(f"array<struct<{_SPAN}>>")
    )
    deduped_df = with_computed_columns(
        joined_df, _RESULT, _remove_span_words, normalize_text(text_col), spans
    )
    return deduped_df.withColumn("removed_spans", spans).drop(result_col)


def _find_duplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return spans that together cover exactly the duplicate windows of each ``doc``."""

    def build_schema(columns_ddl: str) -> StructType:
        return extend_schema(texts.select("doc"), columns_ddl).toNullable()

    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = max(
        get_task_count(texts.sparkSession), math.ceil(n_bytes / TEXT_BYTES_PER_TASK)
    )
    shared_partitioner = share(
        texts.sparkSession, plan_routes(texts, width, n_bytes, n_tasks)
    )
    super_kmers_df = map_partitions(
        _with_document_number(texts),
        build_schema(f"{_SPAN}, bucket int, text binary"),
        lambda batches: _emit_super_kmers(batches, shared_partitioner.value),
    )
    sort_keys = ("bucket", "doc.lacks_id", "doc.id", "doc.text_hash", "start_word")
    bucketed_df = _with_document_number(
        super_kmers_df.repartition(n_tasks, "bucket").sortWithinPartitions(*sort_keys)
    )
    return map_partitions(
        bucketed_df,
        build_schema(_SPAN),
        lambda batches: _find_duplicates_in_buckets(batches, width),
    )


def _with_document_number(rows: DataFrame) -> DataFrame:
    """Add ``owner``, a hash of the document key that tasks use to detect document boundaries."""
    return rows.withColumn("owner", F.xxhash64("doc"))


def _emit_super_kmers(
    batches: Iterable[pa.RecordBatch], partitioner: WindowPartitioner
) -> Iterator[Columns]:
    """Yield a partition's super-k-mers, emitting known duplicates as spans with a null ``text``.

    Up to one block of strings that are likely to recur is buffered to match later duplicates.
    """
    buffered: list[pa.RecordBatch] = []
    for block in iter_text_blocks(batches):
        for row_indices, columns in partitioner.super_kmers(block["text"]):
            doc_columns = {
                name: block[name].take(row_indices) for name in ("doc", "owner")
            }
            rows = _sort_in_corpus_order(
                pa.concat_batches([*buffered, pa.record_batch(doc_columns | columns)])
            )
            text_codes = rows["text"].dictionary_encode().indices.to_numpy()
            _, first_indices, counts = np.unique(
                text_codes, return_index=True, return_counts=True
            )
            duplicate_spans = _merge_adjacent_spans(
                rows.filter(first_indices[text_codes] != np.arange(len(rows)))
            )
            buckets = duplicate_spans["owner"].to_numpy().astype(np.int32)
            yield duplicate_spans | {"bucket": buckets, "text": pa.nulls(len(buckets))}

            rows = rows.take(first_indices)
            should_buffer = (counts > 1) | rows["is_crowded"].to_numpy(
                zero_copy_only=False
            )
            should_buffer &= (
                np.cumsum(pc.binary_length(rows["text"]).to_numpy() * should_buffer)
                <= BLOCK_BYTES
            )
            buffered = [rows.filter(should_buffer)]
            yield rows.filter(~should_buffer)
    yield from buffered


def _find_duplicates_in_buckets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Yield duplicate spans from super-k-mers sorted by bucket, then in corpus order.

    If a bucket continues in the next block, only strings with a first occurrence are carried over.
    """
    carryover: list[pa.RecordBatch] = []
    for block in iter_text_blocks(batches):
        yield block.filter(block["text"].is_null())
        rows = _drop_duplicate_rows(
            pa.concat_batches([*carryover, block.filter(block["text"].is_valid())])
        )
        if not len(rows):
            continue
        words = parse_packed_words(rows["text"])
        window_starts = words.window_starts(width)
        duplicate_starts = window_starts[
            count_prior_occurrences(words.ids(), window_starts, width) > 0
        ]
        row_indices = words.text_at(duplicate_starts)
        starts = (
            rows["start_word"].to_numpy()[row_indices]
            + duplicate_starts
            - words.offsets[row_indices]
        )
        doc_columns = {name: rows[name].take(row_indices) for name in ("doc", "owner")}
        yield _merge_adjacent_spans(
            pa.record_batch(
                doc_columns | {"start_word": starts, "end_word": starts + width}
            )
        )

        has_first_occurrence = (
            np.bincount(row_indices, minlength=len(rows)) < words.counts - width + 1
        )
        buckets = rows["bucket"].to_numpy()
        carryover = [rows.filter(has_first_occurrence & (buckets == buckets[-1]))]


def count_prior_occurrences(
    ids: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """For each window in ``starts``, count the windows listed before it that have the same ids.

    Windows are sorted by hash, and those with equal hashes are then sorted by their ids.
    """
    hashes = window_hashes(mix(ids), width)[starts]
    hash_order = np.argsort(hashes)
    group_sizes = np.diff(run_offsets(run_starts(hashes[hash_order])))
    candidates = np.sort(hash_order[np.repeat(group_sizes > 1, group_sizes)])

    contents = np.lib.stride_tricks.sliding_window_view(ids, width)[starts[candidates]]
    contents = np.ascontiguousarray(contents).view(f"V{ids.itemsize * width}").ravel()
    content_order = np.argsort(contents, kind="stable")
    group_offsets = run_offsets(run_starts(contents[content_order]))
    counts = np.zeros(len(starts), np.int64)
    counts[candidates[content_order]] = np.arange(len(candidates)) - np.repeat(
        group_offsets[:-1], np.diff(group_offsets)
    )
    return counts


def _sort_in_corpus_order(rows: pa.RecordBatch) -> pa.RecordBatch:
    sort_keys = pa.Table.from_batches([rows.select(["doc", "start_word"])]).flatten()
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return _drop_duplicate_rows(rows.take(order))


def _drop_duplicate_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate adjacent rows by document and start, so a document does not match itself."""
    return rows.filter(
        run_starts(rows["owner"].to_numpy(), rows["start_word"].to_numpy())
    )


def _merge_adjacent_spans(spans: pa.RecordBatch) -> dict:
    """Merge each span into the previous one if it starts in or right after it in the same document."""
    starts = spans["start_word"].to_numpy()
    ends = spans["end_word"].to_numpy()
    is_group_start = run_starts(spans["owner"].to_numpy())
    is_group_start[1:] |= (starts[1:] > ends[:-1]) | (starts[1:] < starts[:-1])
    group_columns = {
        name: spans[name].filter(is_group_start)
        for name in ("doc", "owner", "start_word")
    }
    return group_columns | {
        "end_word": reduce_rows(ends, run_offsets(is_group_start), np.maximum)
    }


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge each document's ``spans`` into a sorted, disjoint array no longer than its word count."""
    doc_window = Window.partitionBy("doc").orderBy("start_word", "end_word")
    max_previous_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("follows_gap", F.col("start_word") > max_previous_end)
        .withColumn("stretch", F.count_if("follows_gap").over(doc_window))
        .groupBy("doc", "stretch")
        .agg(
            F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word")
        )
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start_word", "end_word"))).alias(
                "spans"
            )
        )
    )


def _remove_span_words(texts: pa.Array, spans: pa.Array) -> Columns:
    words = Words.of(texts, fold_case=False)
    text_starts = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    keep_mask = words.outside(
        *(text_starts + bound.to_numpy() for bound in spans.flatten().flatten())
    )
    n_removed = reduce_rows((~keep_mask).astype(np.int64), words.offsets)
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "kept_text": words.joined(keep_mask),
    }
