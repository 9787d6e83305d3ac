"""Convert the feed's cumulative counts to daily engagement gains to identify trending posts.

The table has one row per post and measured day. Each batch reads the stored days for its posts and
upserts only the affected rows: the days it adds or updates, and the next measured day after each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachwise.frames import cached
from reachwise.functions.weights import weighted_sum
from reachwise.operators.lookup import Lookup
from reachwise.operators.merging import MergeRule
from reachwise.operators.preparation import drop_negative, fill_missing_segments
from reachwise.operators.trends import DEFAULT_WEIGHTS
from reachwise.schema import (
    COUNT_COLUMNS,
    SEGMENT_COLUMNS,
    WEIGHT_COLUMNS,
    require_columns,
)
from reachwise.streaming.posts import DELIVERY_COLUMNS
from reachwise.streaming.sinks import Destination, KeyedTable

COUNT_GAIN_COLUMNS = tuple(f"{count_col}_gain" for count_col in COUNT_COLUMNS)
GAIN_COLUMNS = (
    *("post_id", "measured_day", "delivery_id", *SEGMENT_COLUMNS),
    *("n_days", *COUNT_GAIN_COLUMNS, "engagement_per_day"),
)

_DAY = ("measured_day",)
_ORDER = ("measured_at", "delivery_id")
_LATEST_DAILY_MEASUREMENT = MergeRule(
    "post_id", _ORDER, sticky=("is_new",), within=_DAY
)
# New deliveries can only replace a day's measurement, or its baseline, with a later one. Ordering
# by both therefore keeps the most up-to-date row, however often batches are replayed.
_LATEST_GAIN_REVISION = MergeRule("post_id", (*_ORDER, "compared_with"), within=_DAY)


def get_daily_gains_table(destination: Destination) -> KeyedTable:
    """Return the ``track_gains`` output table: ``GAIN_COLUMNS`` and the underlying totals."""
    return KeyedTable(destination.warehouse, destination.table, _LATEST_GAIN_REVISION)


def track_gains(feed: DataFrame, weights: DataFrame, to: Destination) -> StreamingQuery:
    """Track the change in counts for each post and day since its previous measured day.

    Each day uses its latest measurement with a timestamp and three valid counts, however late it
    arrives. ``engagement_per_day`` is the sum of the gains, weighted by the segment's relative
    ``weights``, divided by ``n_days``. Gains are null on a post's first day.
    """
    require_columns(weights, [*SEGMENT_COLUMNS, *WEIGHT_COLUMNS])
    table = get_daily_gains_table(to)
    weights_lookup = Lookup.of(weights.select(*SEGMENT_COLUMNS, *WEIGHT_COLUMNS))

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            measurements_df = batch_df
            if table.version():
                stored_df = table.winners_for(batch_df).withColumn(
                    "is_new", F.lit(False)
                )
                measurements_df = batch_df.union(stored_df.select(*batch_df.columns))
            with cached(
                _compute_updated_gains(
                    _LATEST_DAILY_MEASUREMENT.winners(measurements_df), weights_lookup
                )
            ) as updates_df:
                table.merge(updates_df)

    timestamped_df = fill_missing_segments(
        feed.select(*DELIVERY_COLUMNS, *COUNT_COLUMNS)
    ).filter("measured_at IS NOT NULL")
    derived_columns = {
        "measured_day": F.col("measured_at").cast("date"),
        "is_new": F.lit(True),
    }
    return to.for_each_batch(
        drop_negative(timestamped_df, COUNT_COLUMNS).withColumns(derived_columns),
        process_batch,
    )


def _compute_updated_gains(daily_df: DataFrame, weights: Lookup) -> DataFrame:
    """Compute gains for new days and their successors. Expects one row per post and day."""
    post_window = Window.partitionBy("post_id").orderBy(*_DAY)
    previous_row = F.lag(F.struct(*_DAY, *_ORDER, *COUNT_COLUMNS, "is_new")).over(
        post_window
    )
    gains_df = (
        daily_df.withColumn("before", previous_row)
        .filter("is_new OR before.is_new")
        .selectExpr(
            "* EXCEPT (is_new, before)",
            "struct(before.measured_at, before.delivery_id) AS compared_with",
            "datediff(measured_day, before.measured_day) AS n_days",
            *(
                f"{count_col} - before.{count_col} AS {gain_col}"
                for count_col, gain_col in zip(COUNT_COLUMNS, COUNT_GAIN_COLUMNS)
            ),
        )
    )
    weighted_df = weights.attach_to(gains_df, SEGMENT_COLUMNS).fillna(
        dict(zip(WEIGHT_COLUMNS, DEFAULT_WEIGHTS))
    )
    engagement_per_day = weighted_sum(WEIGHT_COLUMNS, COUNT_GAIN_COLUMNS) / F.col(
        "n_days"
    )
    return weighted_df.withColumn("engagement_per_day", engagement_per_day).drop(
        *WEIGHT_COLUMNS
    )
