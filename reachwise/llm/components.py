"""Connected components by the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.operators.lookup import Lookup
from reachwise.sources.scratch import ScratchSlot, keeps_only_result


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, map each non-root ``node`` to ``root``, its component's smallest node.

    The number of iterations is logarithmic in the component size. Adjacency lists are never
    collected: each iteration computes the minimum neighbour with map-side aggregation and joins it
    back to the edges, so the edges of a high-degree node stay distributed across tasks.
    """
    scratch_slot = ScratchSlot("links")
    links = scratch_slot.store(_canonicalize_edges(edges, "a", "b"))
    for star_step in cycle([_large_star, _small_star]):
        if _is_star_forest(links):
            break
        links = scratch_slot.store(star_step(links))
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _canonicalize_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    ordered = pairs.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return ordered.filter("high != low").distinct()


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.toDF("node", "neighbour").union(links.select("low", "high"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = Lookup.stored(min_neighbours).attach_to(links, ["low"])
    return _canonicalize_edges(
        joined.withColumn("low", F.coalesce("least", "low")), "high", "low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = Lookup.stored(min_neighbours).attach_to(links, ["high"])
    return _canonicalize_edges(
        joined.withColumn("end", F.explode(F.array("high", "low"))), "end", "least"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("least < node AND degree > 1").count() == 0
