"""Incrementally update linear model weights from the feed, using each post's latest measurement.

Each segment stores the sufficient statistics (sums) for a least-squares fit. When a post is
measured again, its old terms are subtracted and its new ones added, so a batch reads only the
buckets containing its posts. The sums are decimals, so subtraction reverses addition exactly and
rounding error does not accumulate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachwise.frames import cached, union_all
from reachwise.operators.linear import weights_from_moments
from reachwise.operators.merging import LATEST_MEASUREMENT
from reachwise.operators.moments import (
    PAIRS,
    SUM_COLUMNS,
    VARIABLES,
    select_regression_variables,
    moments_from_sums,
)
from reachwise.operators.preparation import Medians, prepare_modelling_rows
from reachwise.schema import COUNT_COLUMNS, SEGMENT_COLUMNS
from reachwise.sources.versions import compute_input_tag
from reachwise.streaming.posts import DELIVERY_COLUMNS
from reachwise.streaming.sinks import Destination, KeyedTable

# More precise than a double at these magnitudes; a sum of these terms allows 18 integer digits.
_TERM_DECIMAL_TYPE = "decimal(28, 20)"


class RunningWeights:
    """Maintain a destination's weights table and the posts and sums it is derived from."""

    def __init__(self, destination: Destination, medians: Medians):
        self._warehouse = destination.warehouse
        self._weights_table = destination.table
        self._sums_table = f"{destination.table}_sums"
        self._posts = KeyedTable(
            destination.warehouse, f"{destination.table}_posts", LATEST_MEASUREMENT
        )
        self._medians = medians

    def apply(self, batch_df: DataFrame) -> None:
        """Idempotently update the weights from a batch of deliveries.

        The sums are tagged with the posts table version and medians used to compute them. If the
        stream stops between writing the posts and the sums, or restarts with different medians,
        the tag no longer matches and the sums are fully recomputed.
        """
        sums_version = self._warehouse.versions(self._sums_table).latest()
        if sums_version is None or sums_version.tag != self._basis():
            self._posts.merge(batch_df)
            self._store(self._terms(self._posts.read()))
            return
        with cached(batch_df), cached(self._posts.winners_for(batch_df)) as previous_df:
            updated_df = LATEST_MEASUREMENT.winners(previous_df.unionByName(batch_df))
            stored_sums_df = self._warehouse.read(self._sums_table)
            self._posts.merge(batch_df)
            self._store(
                union_all(
                    [
                        stored_sums_df,
                        self._terms(previous_df, sign=-1),
                        self._terms(updated_df),
                    ]
                )
            )

    def _basis(self) -> str:
        return compute_input_tag(self._posts.version(), sorted(self._medians.items()))

    def _terms(self, posts_df: DataFrame, sign: int = 1) -> DataFrame:
        variables_df = select_regression_variables(
            prepare_modelling_rows(posts_df, self._medians),
            SEGMENT_COLUMNS,
            "reach_log",
        )
        return variables_df.selectExpr(
            *SEGMENT_COLUMNS,
            f"{sign}L AS n_samples",
            *(
                f"cast({sign} * {v} AS {_TERM_DECIMAL_TYPE}) AS sum_{v}"
                for v in VARIABLES
            ),
            *(
                f"cast({sign} * {v} * {w} AS {_TERM_DECIMAL_TYPE}) AS sum_{v}{w}"
                for v, w in PAIRS
            ),
        )

    def _store(self, terms_df: DataFrame) -> None:
        sums_df = terms_df.groupBy(*SEGMENT_COLUMNS).agg(
            *(F.expr(f"sum({c}) AS {c}") for c in SUM_COLUMNS)
        )
        self._warehouse.write(self._sums_table, sums_df, tag=self._basis())
        moments_df = moments_from_sums(self._warehouse.read(self._sums_table))
        self._warehouse.write(self._weights_table, weights_from_moments(moments_df))


def track_weights(feed: DataFrame, medians: Medians, to: Destination) -> StreamingQuery:
    """Refresh the stored weights table after every batch."""
    deliveries_df = feed.select(*DELIVERY_COLUMNS, *COUNT_COLUMNS, "reach")
    return to.for_each_batch(deliveries_df, RunningWeights(to, medians).apply)
