"""Find the cores of large near-duplicate clusters, inferring edges from one comparison per set.

Each shingle set is bucketed by its smallest pivot (``home``). In a bucket too large for one tile,
the set with the most copies is the *centre*, and the sets similar to it form the *core*. Jaccard
distance satisfies the triangle inequality, so sets within half the distance threshold of the centre
all match each other. If only connected components are needed, matching the centre is sufficient.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.llm.arrays import mix, offsets_to_row_indices, reduce_rows
from reachwise.llm.blocks import Columns, with_computed_columns
from reachwise.llm.shingles import ShingleSets
from reachwise.llm.tiles import count_strips
from reachwise.operators.lookup import Lookup


def find_cores(candidates: DataFrame, shingle_size: int, threshold: Fraction) -> Lookup:
    """Return ``node, copies, centre`` for sets with similarity >= ``threshold`` to their centre."""
    bucketed = candidates.withColumn("home", F.array_min("pivots"))
    bucket_stats = bucketed.groupBy("home").agg(
        F.max(F.struct("copies", "node")).node.alias("node"),
        count_strips(F.count("*"), F.sum("n_shingles")).alias("n_strips"),
    )
    centre_ids = Lookup.stored(bucket_stats.where("n_strips > 1").select("node"))
    centres = centre_ids.attach_to(bucketed, ["node"], "left_semi")
    centres = Lookup.stored(
        centres.selectExpr("home", "node AS centre", "text AS centre_text")
    )

    def check_similarity(texts: pa.Array, centre_texts: pa.Array) -> Columns:
        intersection, union = _intersection_and_union_sizes(
            texts, centre_texts, shingle_size
        )
        return {
            "is_close": intersection * threshold.denominator
            >= union * threshold.numerator
        }

    pairs = centres.attach_to(bucketed, ["home"], "inner")
    text_cols = map(F.col, ("text", "centre_text"))
    compared = with_computed_columns(
        pairs, "is_close boolean", check_similarity, *text_cols
    )
    return Lookup.stored(compared.where("is_close").select("node", "copies", "centre"))


def core_forests(cores: Lookup) -> DataFrame:
    """Return each ``node``, its centre (``root``) and its core's other rows (``n_links``)."""
    core_sizes = Lookup.stored(
        cores.frame.groupBy("centre").agg(F.sum("copies").alias("n_rows"))
    )
    joined = core_sizes.attach_to(cores.frame, ["centre"], "inner")
    return joined.selectExpr("node", "centre AS root", "n_rows - copies AS n_links")


def _intersection_and_union_sizes(
    left: pa.Array, right: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise intersection and union sizes, shingling each distinct ``right`` text once."""
    encoded = right.dictionary_encode()
    left_sets = ShingleSets.of(left, shingle_size)
    right_sets = ShingleSets.of(encoded.dictionary, shingle_size)
    right_indices = encoded.indices.to_numpy()
    probe_keys = pd.Series(
        left_sets.shingles + np.repeat(mix(right_indices), left_sets.sizes)
    )
    is_shared = probe_keys.isin(
        right_sets.shingles + mix(offsets_to_row_indices(right_sets.offsets))
    ).to_numpy()
    intersection = reduce_rows(is_shared * 1, left_sets.offsets)
    return (
        intersection,
        left_sets.sizes + right_sets.sizes[right_indices] - intersection,
    )
