"""Streaming jobs that monitor a saved model. Late deliveries update the stored metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reachwise.operators.diagnostics import count_invalid_values, flag_model_coverage
from reachwise.operators.lookup import computed
from reachwise.operators.metrics import error_profile, merge_error_profiles
from reachwise.operators.preparation import (
    prepare_modelling_rows,
    fill_missing_segments,
)
from reachwise.operators.ranges import Ranges
from reachwise.operators.scoring import SCORE_COLUMN, score_linear
from reachwise.schema import SEGMENT_COLUMNS
from reachwise.streaming.deliveries import write_deduplicated_stream
from reachwise.streaming.sinks import Destination

_DAILY_GROUP_KEYS = ("measured_day", "platform")


def watch_daily_error(
    feed: DataFrame, weights: DataFrame, to: Destination
) -> StreamingQuery:
    """Track model error by measurement day and platform, using only complete deliveries."""
    complete_df = prepare_modelling_rows(
        feed.filter("measured_at IS NOT NULL"), medians={}
    )
    scored_df = score_linear(complete_df, weights).filter("has_model = 1")
    deliveries_df = scored_df.selectExpr(
        "delivery_id",
        "date(measured_at) AS measured_day",
        "platform",
        SCORE_COLUMN,
        "reach_log",
    )

    def update_daily_errors(new_df: DataFrame) -> DataFrame:
        errors_df = error_profile(new_df, SCORE_COLUMN, "reach_log", _DAILY_GROUP_KEYS)
        if to.warehouse.exists(to.table):
            stored_df = to.read().withColumnRenamed("n_deliveries", "n_rows")
            errors_df = merge_error_profiles(
                errors_df.unionByName(stored_df), _DAILY_GROUP_KEYS
            )
        return errors_df.withColumnRenamed("n_rows", "n_deliveries")

    return write_deduplicated_stream(deliveries_df, to, "replace", update_daily_errors)


def watch_coverage(
    feed: DataFrame, weights: DataFrame, count_ranges: Ranges, to: Destination
) -> StreamingQuery:
    """Track model coverage and the number of invalid and out-of-range values per segment."""
    trained_segments = computed(weights.select(*SEGMENT_COLUMNS))
    invalid_counts_df = count_invalid_values(fill_missing_segments(feed), count_ranges)
    return to.replace(
        invalid_counts_df,
        lambda totals_df: flag_model_coverage(totals_df, trained_segments),
    )
