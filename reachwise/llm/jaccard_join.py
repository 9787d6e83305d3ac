"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with equal shingle sets are deduplicated into one *set*, so copies are never compared.
2. Each set emits its PartEnum signatures. Among sets that share a signature, the one with the
   smallest digest is the *pivot*.
3. Sets with the same pivot form a *neighbourhood*. Any two similar sets share a neighbourhood, and
   each text is shuffled once per pivot rather than once per signature or candidate pair.
4. Sets close to the centre of a large cluster form its *core* and need no pairwise comparison. The
   rest of a large neighbourhood is partitioned into tiles.
5. Each tile computes all its intersection sizes with one matrix product. It emits a spanning forest
   and per-set link counts instead of pairs. The forests are then merged into connected components.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachwise.llm.arrays import list_array, lengths_to_offsets
from reachwise.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    map_blocks,
    share,
    temp_column_name,
    with_computed_columns,
)
from reachwise.llm.components import connected_components
from reachwise.llm.cores import core_forests, find_cores
from reachwise.llm.documents import (
    join_document_results,
    document_key,
    select_keyed_texts,
)
from reachwise.llm.frequent import most_frequent
from reachwise.llm.partenum import compute_signatures
from reachwise.llm.shingles import ShingleSets
from reachwise.llm.tiles import replicate_to_tiles, verify_tiles
from reachwise.operators.lookup import Lookup
from reachwise.sources.scratch import keeps_only_result, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Maximum number of frequent shingles to broadcast for ranking signatures.
COMMON_SHINGLES = 2**18


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, checked with integer arithmetic. ``component_id`` is the smallest id in the
    connected component, and ``n_links`` counts the other rows directly linked to the row. No links
    are dropped or capped. Shingles are compared by 64-bit hashes.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but variants
    of a template are compared with one representative instead of pairwise.

    Null or blank texts have no shingles and no links. Duplicate rows are linked to each other,
    different texts with the same id are separate documents, and null ids sort last. Long texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    assignments = _classify(texts, shingle_words, threshold, count_links)
    component_id = F.col("leader.id").alias("component_id")
    link_cols = ["n_links"] if count_links else []
    return assignments.select(
        F.col("doc.id").alias(id_col), "n_shingles", component_id, *link_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component found by ``jaccard_components``.

    All columns are preserved. Rows with the same id and text are deduplicated. Texts without words
    belong to no group, so they are all kept.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    assignments = _classify(texts, shingle_words, threshold, count_links=False)
    duplicates = (
        assignments.where("n_links > 0")
        .groupBy("doc", (F.col("doc") == F.col("leader")).alias("leads"))
        .agg(F.count("*").alias("n_rows"))
        .where("NOT leads OR n_rows > 1")
    )
    key = document_key(id_col, text_col)
    result_col = temp_column_name()
    row = F.struct(docs["*"])
    flagged = join_document_results(
        docs, key, duplicates.select("doc", "leads"), result_col
    )
    leader_copies = flagged.where(F.col(result_col).leads).groupBy(key.alias("doc"))
    deduped_leaders = leader_copies.agg(
        F.min_by(row, row.cast("string")).alias("row")
    ).select("row.*")
    return (
        flagged.where(F.col(result_col).isNull())
        .drop(result_col)
        .union(deduped_leaders)
    )


@keeps_only_result
def _classify(
    texts: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return ``doc``, ``n_shingles``, ``leader`` and ``n_links`` per ``select_keyed_texts`` row.

    If ``count_links`` is false, cores are wider and ``n_links`` only indicates whether links exist.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    if width < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )

    members = _summarize_shingle_sets(texts, width)
    sets = (
        members.where("n_shingles > 0")
        .groupBy("digest", "check", "n_shingles")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
    )
    sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()), "sets")
    pivots = _find_pivots(
        _compute_signatures(texts, width, ratio, _collect_common_shingles(members))
    )
    candidate_sets = sets.join(pivots, "digest").select(
        "doc", "node", "n_shingles", "copies", "pivots"
    )
    candidates = (
        Lookup.stored(candidate_sets).attach_to(texts, ["doc"], "inner").drop("doc")
    )
    candidates = materialize(candidates.dropDuplicates(["node"]), "candidates")
    cores = find_cores(candidates, width, (1 + ratio) / 2 if count_links else ratio)
    verified = verify_tiles(replicate_to_tiles(candidates, cores), width, ratio)
    forests = materialize(verified.union(core_forests(cores)), "forests")

    roots = connected_components(
        forests.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    link_counts = forests.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))
    linked_sets = (
        sets.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .withColumns({"root": F.coalesce("root", "node"), "n_links": n_links})
        .where("n_links > 0")
    )
    linked_sets = materialize(linked_sets, "linked-sets")
    leaders = Lookup.stored(
        linked_sets.groupBy("root").agg(F.min("doc").alias("leader"))
    )
    set_assignments = leaders.attach_to(linked_sets, ["root"]).select(
        "digest", "check", "leader", "n_links"
    )
    assignments = Lookup.stored(set_assignments).attach_to(members, ["digest", "check"])
    return assignments.select(
        "doc",
        "n_shingles",
        F.coalesce("leader", "doc").alias("leader"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute each row's 128-bit set digest, set size and shingles already seen in its block."""

    def summarize_block(block: pa.Array) -> Columns:
        sets = ShingleSets.of(block, width)
        is_repeat = pd.Series(sets.shingles).duplicated().to_numpy()
        repeats = sets.shingles[is_repeat].view(np.int64)
        return {
            "digest": sets.digests(),
            "check": sets.digests(seed=1),
            "n_shingles": sets.sizes,
            "repeats": list_array(lengths_to_offsets(is_repeat)[sets.offsets], repeats),
        }

    schema = "digest long, check long, n_shingles long, repeats array<long>"
    summaries = with_computed_columns(texts, schema, summarize_block, F.col("text"))
    return materialize(summaries.drop("text"), "members")


def _collect_common_shingles(members: DataFrame) -> pd.Index:
    counts = (
        members.select(F.explode("repeats").alias("shingle")).groupBy("shingle").count()
    )
    top_shingles = most_frequent(
        materialize(counts, "repeated-shingles"), COMMON_SHINGLES
    )
    return pd.Index(
        top_shingles.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64)
    )


def _compute_signatures(
    texts: DataFrame, width: int, threshold: Fraction, common_shingles: pd.Index
) -> DataFrame:
    shingles_bc = share(texts.sparkSession, common_shingles)

    def compute_block_signatures(block: pa.RecordBatch) -> Iterator[Columns]:
        sets = ShingleSets.of(block["text"], width)
        digests, first_indices = np.unique(sets.digests(), return_index=True)
        sets = sets.take(first_indices)
        is_common = shingles_bc.value.get_indexer(sets.shingles) >= 0
        set_indices, hashes, is_hot_key = compute_signatures(sets, is_common, threshold)
        yield {
            "signature": hashes,
            "digest": digests[set_indices],
            "crowded": is_hot_key,
        }

    schema = "signature long, digest long, crowded boolean"
    return map_blocks(
        texts.select("text"), schema, compute_block_signatures, BLOCK_BYTES // 2
    )


def _find_pivots(signed: DataFrame) -> DataFrame:
    """Return the ``pivots`` of each set that shares a signature with another set.

    Nearly all signatures are unique and are resolved in one shuffle. A signature made of common
    shingles can be a hot key shared by a large fraction of all sets. Its rows are salted in that
    shuffle, then resolved by an aggregation that combines map-side before shuffling.
    """
    salt = F.when(F.col("crowded"), F.spark_partition_id())
    salted = signed.select("signature", "digest", salt.alias("salt"))
    window = Window.partitionBy("signature", "salt")
    is_hot_key = F.col("salt").isNotNull()
    with_bounds = salted.withColumns(
        {"pivot": F.min("digest").over(window), "last": F.max("digest").over(window)}
    )
    candidates = with_bounds.where(
        is_hot_key | (F.col("pivot") != F.col("last"))
    ).select(
        "digest",
        F.when(~is_hot_key, F.col("pivot")).alias("pivot"),
        F.when(is_hot_key, F.col("signature")).alias("signature"),
    )
    candidates = materialize(candidates.distinct(), "shared-signatures")

    unresolved = candidates.where("pivot IS NULL").drop("pivot")
    hot_key_pivots = (
        unresolved.groupBy("signature")
        .agg(F.min("digest").alias("pivot"), F.count("*").alias("n_sets"))
        .where("n_sets > 1")
    )
    resolved = Lookup.stored(hot_key_pivots.drop("n_sets")).attach_to(
        unresolved, ["signature"], "inner"
    )
    all_pivots = candidates.where("pivot IS NOT NULL").unionByName(resolved)
    return all_pivots.groupBy("digest").agg(F.collect_set("pivot").alias("pivots"))
