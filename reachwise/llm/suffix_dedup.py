"""Substring deduplication using a sparse, word-level suffix array over the corpus.

A passage is repeated if it is made of windows of ``min_words`` words that occur more than once.

1. Each window selects the position of its smallest seed, a hash of the next few words. Identical
   windows select the same offset, so keeping only these *minimiser* suffixes loses no matches.
2. Suffixes with a unique seed cannot match and are dropped before any text is shuffled.
3. The rest are range-partitioned by seed and sorted by their words within each task. The longest
   common prefix (LCP) of adjacent suffixes extends each match to the right, and the LCP of the
   reversed words extends it to the left.
4. A window is a duplicate if the two extensions together cover it. Its first occurrence is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachwise.llm.arrays import run_offsets, run_starts
from reachwise.llm.blocks import Columns, map_blocks, temp_column_name
from reachwise.llm.documents import (
    join_document_results,
    document_key,
    select_keyed_texts,
)
from reachwise.llm.spans import (
    SPAN_SCHEMA,
    SPAN_FIELDS,
    empty_spans,
    remove_spans,
    count_span_words,
)
from reachwise.llm.words import Words, sliding_reduce, window_hashes
from reachwise.operators.lookup import Lookup
from reachwise.session import get_task_count
from reachwise.sources.scratch import keeps_only_result, materialize

MIN_WORDS = 50

_SUFFIXES_PER_BATCH = 2**13
_SUFFIX_SCHEMA = "seed long, start_word int, start_byte int, n_before int, text binary"
_MATCH_SCHEMA = f"{SPAN_SCHEMA}, is_copy boolean, is_repeated boolean, open_seed long, open_window long"


def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its spans of at least ``min_words`` words that recur in the corpus.

    Words are split on ASCII whitespace and compared exactly. ``repeated_spans`` covers every
    occurrence, within or across documents. ``copied_spans`` excludes the first occurrence, ordered
    by id and then position. ``n_repeated_words`` and ``n_copied_words`` are their word counts.

    Null, empty and short texts have no spans. Long texts are not truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document rather than as duplicates, and get the same result. All rows are kept, existing
    columns with the output names are overwritten, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    result_col = temp_column_name()
    repeats = _repeats(
        select_keyed_texts(docs, id_col, text_col), _SuffixSampling(min_words)
    )
    joined = join_document_results(
        docs, document_key(id_col, text_col), repeats, result_col
    )
    repeated = F.coalesce(F.col(result_col).repeated, empty_spans())
    copied = F.coalesce(F.col(result_col).copied, empty_spans())
    output_cols = {
        "n_repeated_words": count_span_words(repeated),
        "n_copied_words": count_span_words(copied),
        "repeated_spans": repeated,
        "copied_spans": copied,
    }
    return joined.withColumns(output_cols).drop(result_col)


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Remove the ``copied_spans`` found by ``find_repeats`` from each text.

    For modified texts, ``length_col`` is set to the new character count, and the row is dropped if
    no words remain. All other rows and columns are unchanged.
    """
    row = F.col("row")
    spans = F.col("copied_spans")
    remaining_text = F.col("rest")
    nested = docs.select(F.struct("*").alias("row"))
    annotated = find_repeats(nested, min_words, f"row.{id_col}", f"row.{text_col}")
    deduplicated = annotated.withColumn("rest", remove_spans(row[text_col], spans))
    is_unchanged = F.size(spans) == 0
    updated_row = row.withField(text_col, remaining_text)
    if length_col:
        length = F.length(remaining_text).cast(docs.schema[length_col].dataType)
        updated_row = updated_row.withField(length_col, length)
    filtered = deduplicated.where(is_unchanged | remaining_text.rlike(r"\S"))
    return filtered.select(
        F.when(is_unchanged, row).otherwise(updated_row).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class _SuffixSampling:
    """Minimiser sampling with seeds of ``window / 3`` words; keeps about one suffix per seed length."""

    window: int

    @property
    def seed(self) -> int:
        return max(self.window // 3, 1)

    @property
    def n_choices(self) -> int:
        return self.window - self.seed + 1

    def minimisers(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each minimiser's position, its seed, and the first and last window to select it."""
        seeds = window_hashes(words.hashes(), self.seed)
        sort_keys = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
        windows = words.window_starts(self.window)
        selected = (
            sliding_reduce(sort_keys, self.n_choices, np.minimum)[windows] & 0xFFFFFFFF
        ).view(np.int64)
        runs = run_offsets(run_starts(selected))
        positions = selected[runs[:-1]]
        return positions, seeds[positions], windows[runs[:-1]], windows[runs[1:] - 1]


@keeps_only_result
def _repeats(texts: DataFrame, sampling: _SuffixSampling) -> DataFrame:
    """Return the ``repeated`` and ``copied`` spans of each ``doc`` that has any."""
    # Range-partition on the full sort key so a frequent passage is spread over many tasks.
    sort_cols = ("seed", "doc", "start_word")
    suffixes = _sample_suffixes(texts, sampling)
    suffix_array = suffixes.repartitionByRange(
        get_task_count(texts.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    keyed_suffixes = suffix_array.withColumn("place", F.xxhash64("doc", "start_word"))
    schema = _schema_with_doc_key(texts, _MATCH_SCHEMA)
    matches = map_blocks(
        keyed_suffixes, schema, lambda rows: _SuffixArraySlice(rows, sampling).matches()
    )
    return _spans(_resolve_boundary_matches(materialize(matches, "matches")))


def _sample_suffixes(texts: DataFrame, sampling: _SuffixSampling) -> DataFrame:
    """Return the minimiser suffixes whose seed occurs more than once, with their windows' text."""

    def extract_seeds(block: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.of(block["text"], fold_case=False)
        positions, hashes, _, _ = sampling.minimisers(words)
        doc_indices = words.text_at(positions)
        positions_in_doc = positions - words.offsets[doc_indices]
        yield {
            "doc": block["doc"].take(doc_indices),
            "position": positions_in_doc,
            "seed": hashes,
        }

    def extract_contexts(block: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.of(block["text"], fold_case=False)
        positions, hashes, first_windows, last_windows = sampling.minimisers(words)
        parent_indices = pc.list_parent_indices(block["positions"]).to_numpy()
        candidate_positions = (
            words.offsets[parent_indices] + block["positions"].flatten().to_numpy()
        )
        for start in range(0, len(candidate_positions), _SUFFIXES_PER_BATCH):
            selected = np.searchsorted(
                positions, candidate_positions[start : start + _SUFFIXES_PER_BATCH]
            )
            first = first_windows[selected]
            last = last_windows[selected] + sampling.window - 1
            doc_indices = words.text_at(first)
            yield {
                "doc": block["doc"].take(doc_indices),
                "seed": hashes[selected],
                "start_word": first - words.offsets[doc_indices],
                "start_byte": words.starts[first] - words.text_offsets[doc_indices],
                "n_before": positions[selected] - first,
                "text": words.excerpts(first, last),
            }

    minimisers = map_blocks(
        texts, _schema_with_doc_key(texts, "position int, seed long"), extract_seeds
    )
    minimisers = materialize(minimisers, "minimisers")
    duplicate_seeds = Lookup.stored(
        minimisers.groupBy("seed").count().where("count > 1").select("seed")
    )
    by_doc = duplicate_seeds.attach_to(minimisers, ["seed"], "left_semi").groupBy("doc")
    positions_by_doc = Lookup.stored(
        by_doc.agg(F.collect_set("position").alias("positions"))
    )
    candidate_docs = positions_by_doc.attach_to(texts, ["doc"], "inner")
    return materialize(
        map_blocks(
            candidate_docs,
            _schema_with_doc_key(texts, _SUFFIX_SCHEMA),
            extract_contexts,
        ),
        "suffixes",
    )


class _SuffixArraySlice:
    """A contiguous slice of the suffix array. Entries with the same seed are in corpus order."""

    def __init__(self, rows: pa.RecordBatch, sampling: _SuffixSampling):
        self.rows = rows.filter(run_starts(rows["place"].to_numpy()))
        self.sampling = sampling
        self.words = Words.of(self.rows["text"], fold_case=False)
        self.seeds, self.n_before = (
            self.rows["seed"].to_numpy(),
            self.rows["n_before"].to_numpy(),
        )
        self.anchors = self.words.offsets[:-1] + self.n_before

    def matches(self) -> Iterator[Columns]:
        """Yield repeated windows, plus first occurrences that may also appear in another slice."""
        exists, is_copy, is_repeated = self._compare()
        at_boundary = (self.seeds == self.seeds[0]) | (self.seeds == self.seeds[-1])
        is_unresolved = exists & ~is_copy & at_boundary[:, None]
        yield self._runs(is_copy, is_copy=True)
        yield self._runs(is_repeated & ~is_copy & ~is_unresolved, is_copy=False)

        suffixes, shifts = np.nonzero(is_unresolved)
        starts = self.anchors[suffixes] - shifts
        yield {
            **self._spans(suffixes, starts, starts),
            "is_copy": np.zeros(len(starts), bool),
            "is_repeated": is_repeated[is_unresolved],
            "open_seed": self.seeds[suffixes],
            "open_window": window_hashes(self.words.hashes(), self.sampling.window)[
                starts
            ],
        }

    def _compare(self) -> np.ndarray:
        """Return three masks over each suffix and the windows starting 0, 1, ... words before it.

        They indicate whether the suffix represents that window, whether an earlier suffix matches
        the entire window, and whether any other suffix does.
        """
        window = self.sampling.window
        n_shifts = self.sampling.n_choices
        ids = self.words.strings().dictionary_encode().indices.to_numpy() + 1
        n_after = self.words.counts - self.n_before
        right = _LcpIndex(ids, self.anchors, 1, n_after, window)
        left = _LcpIndex(ids, self.anchors - 1, -1, self.n_before, n_shifts)
        masks = np.zeros((3, len(self.seeds), n_shifts), bool)
        for shift in range(n_shifts):
            valid = np.flatnonzero(
                (self.n_before >= shift) & (n_after >= window - shift)
            )
            window_keys = pd.Series(
                right.classes(window - shift)[valid] << 32 | left.classes(shift)[valid]
            )
            masks[0, valid, shift] = True
            masks[1, valid, shift] = window_keys.duplicated().to_numpy()
            masks[2, valid, shift] = window_keys.duplicated(keep=False).to_numpy()
        return masks

    def _runs(self, mask: np.ndarray, is_copy: bool) -> Columns:
        """Return one span per run of consecutive windows set in ``mask`` for each suffix."""
        transitions = np.diff(mask.view(np.int8), prepend=0, append=0)
        (suffixes, start_shifts), (_, end_shifts) = np.nonzero(
            transitions > 0
        ), np.nonzero(transitions < 0)
        anchors = self.anchors[suffixes]
        n_runs = len(suffixes)
        return {
            **self._spans(suffixes, anchors - end_shifts + 1, anchors - start_shifts),
            "is_copy": np.full(n_runs, is_copy),
            "is_repeated": np.ones(n_runs, bool),
            "open_seed": pa.nulls(n_runs),
            "open_window": pa.nulls(n_runs),
        }

    def _spans(
        self, suffixes: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> Columns:
        """Return document-relative spans from the start of window ``first`` to the end of ``last``."""
        words = self.words
        end = last + self.sampling.window
        word_shift = (
            self.rows["start_word"].to_numpy()[suffixes] - words.offsets[suffixes]
        )
        byte_shift = (
            self.rows["start_byte"].to_numpy()[suffixes] - words.text_offsets[suffixes]
        )
        return {
            "doc": self.rows["doc"].take(suffixes),
            "start_word": first + word_shift,
            "end_word": end + word_shift,
            "start_byte": words.starts[first] + byte_shift,
            "end_byte": words.ends[end - 1] + byte_shift,
        }


class _LcpIndex:
    """Sorted word sequences, read in one direction, with the LCP length of each adjacent pair."""

    def __init__(
        self, ids, starts: np.ndarray, direction: int, lengths: np.ndarray, depth: int
    ):
        steps = np.arange(depth)
        gathered_ids = ids.take(starts[:, None] + direction * steps, mode="clip")
        sequences = np.where(steps < lengths[:, None], gathered_ids, 0).astype(">u4")
        self.order = np.argsort(sequences.view(f"V{4 * depth}").ravel(), kind="stable")
        mismatches = sequences[self.order[1:]] != sequences[self.order[:-1]]
        self.matched = np.append(
            0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
        )

    def classes(self, length: int) -> np.ndarray:
        """Return equivalence class ids that group sequences by their first ``length`` words."""
        class_ids = np.zeros(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.matched < length)
        return class_ids


def _resolve_boundary_matches(matches: DataFrame) -> DataFrame:
    """Resolve windows whose seed crosses a slice boundary, using each slice's first occurrence."""
    position = F.struct("doc", "start_word")
    by_match_key = Window.partitionBy("open_seed", "open_window")
    first = F.min(position).over(by_match_key)
    last = F.max(position).over(by_match_key)
    resolved = matches.where("open_seed IS NOT NULL").withColumns(
        {
            "is_copy": position != first,
            "is_repeated": F.col("is_repeated") | (first != last),
        }
    )
    return matches.where("open_seed IS NULL").union(resolved).where("is_repeated")


def _spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping spans, separately for all matches and for copies only."""
    copy_flags = F.when(F.col("is_copy"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    window_spec = Window.partitionBy("doc", "only_copies").orderBy(
        "start_word", "end_word"
    )
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        matches.select("doc", *SPAN_FIELDS, "is_copy")
        .distinct()
        .repartition("doc")
        .withColumn("only_copies", F.explode(copy_flags))
        .withColumn("follows_gap", F.col("start_word") > prev_max_end)
        .withColumn("passage", F.count_if("follows_gap").over(window_spec))
        .groupBy("doc", "only_copies", "passage")
        .agg(
            *(
                (F.min if "start" in name else F.max)(name).alias(name)
                for name in SPAN_FIELDS
            )
        )
    )
    span = F.struct(*SPAN_FIELDS)
    only_copies = F.col("only_copies")
    return merged.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.when(~only_copies, span))).alias("repeated"),
        F.sort_array(F.collect_list(F.when(only_copies, span))).alias("copied"),
    )


def _schema_with_doc_key(texts: DataFrame, schema_ddl: str) -> StructType:
    return StructType(
        [texts.schema["doc"], *StructType.fromDDL(schema_ddl)]
    ).toNullable()
