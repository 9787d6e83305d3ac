"""Streaming jobs that write per-delivery or per-post records.

A delivery may be duplicated or arrive weeks late and must still count exactly once, so these
streams set no watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reachwise.operators.lookup import Lookup
from reachwise.operators.merging import LATEST_MEASUREMENT, MergeRule
from reachwise.operators.preparation import (
    Medians,
    PreparationState,
    add_features,
    drop_negative,
    select_model_columns,
    fill_missing,
    fill_missing_segments,
    prepare,
)
from reachwise.operators.ranges import Ranges, clip_to_ranges
from reachwise.operators.scoring import SCORE_COLUMN, score_linear
from reachwise.schema import COUNT_COLUMNS, SEGMENT_COLUMNS
from reachwise.streaming.deliveries import write_deduplicated_stream
from reachwise.streaming.sinks import Destination, KeyedTable

DELIVERY_COLUMNS = ("post_id", "delivery_id", "measured_at", *SEGMENT_COLUMNS)
CURRENT_COUNT_COLUMNS = (*DELIVERY_COLUMNS, *COUNT_COLUMNS, "impressions", "reach")
EARLIEST_MEASUREMENT = MergeRule(
    LATEST_MEASUREMENT.key, LATEST_MEASUREMENT.order, keep_last=False
)


def land_deliveries(feed: DataFrame, to: Destination) -> StreamingQuery:
    """Append each delivery to a raw table exactly once."""
    return write_deduplicated_stream(feed, to)


def prepare_arrivals(
    feed: DataFrame, state: PreparationState, to: Destination
) -> StreamingQuery:
    """Preprocess each row with a fixed training state and append the result."""
    prepared_df = prepare(feed, state)
    return to.append(
        prepared_df.select(
            "delivery_id", *select_model_columns(prepared_df, state).columns
        )
    )


def score_arrivals(
    feed: DataFrame,
    weights: DataFrame,
    medians: Medians,
    ranges: Ranges,
    to: Destination,
) -> StreamingQuery:
    """Score each row with its features clipped to the training ranges and append the result."""
    clipped_df = clip_to_ranges(add_features(fill_missing(feed, medians)), ranges)
    scored_df = score_linear(clipped_df, weights)
    return to.append(
        scored_df.select(
            "delivery_id", "post_id", *SEGMENT_COLUMNS, SCORE_COLUMN, "has_model"
        )
    )


def current_counts(destination: Destination) -> KeyedTable:
    """Return the ``track_current_counts`` output table."""
    return KeyedTable(destination.warehouse, destination.table, LATEST_MEASUREMENT)


def track_current_counts(feed: DataFrame, to: Destination) -> StreamingQuery:
    """Upsert each post's latest measurement. Late-arriving older measurements have no effect."""
    return to.for_each_batch(
        feed.select(*CURRENT_COUNT_COLUMNS), current_counts(to).merge
    )


def get_alerts_table(destination: Destination) -> KeyedTable:
    """Return the ``raise_alerts`` output table."""
    return KeyedTable(destination.warehouse, destination.table, EARLIEST_MEASUREMENT)


def raise_alerts(
    feed: DataFrame, thresholds: Lookup, to: Destination
) -> StreamingQuery:
    """Record each post's earliest measurement whose reach met its segment's threshold."""
    valid_df = drop_negative(fill_missing_segments(feed), ["reach"]).filter(
        "measured_at IS NOT NULL"
    )
    joined_df = thresholds.attach_to(add_features(valid_df), SEGMENT_COLUMNS, "inner")
    candidates_df = joined_df.select(*DELIVERY_COLUMNS, "reach_log", "threshold")
    return to.for_each_batch(
        candidates_df.filter("reach_log >= threshold"), get_alerts_table(to).merge
    )
