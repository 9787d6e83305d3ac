"""Streaming queries. Each processes all available feed data and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from reachwise.operators.preparation import drop_negative
from reachwise.operators.ranges import fit_count_ranges, fit_ranges
from reachwise.operators.trends import trending_thresholds
from reachwise.queries.inputs import Inputs
from reachwise.schema import COUNT_COLUMNS, SEGMENT_COLUMNS, SLOPE_COLUMNS
from reachwise.sources.warehouse import Warehouse
from reachwise.streaming import gains, monitoring, posts
from reachwise.streaming.feed import read_feed
from reachwise.streaming.sinks import Destination
from reachwise.streaming.weights import track_weights


def stream_import_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a raw table, deduplicating repeated deliveries."""
    inputs = Inputs(spark, data_dir)
    feed, destination = _get_feed_and_destination(inputs, "feed_raw")
    posts.land_deliveries(feed, destination).awaitTermination()
    return destination.read()


def stream_upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest counts for each post, handling out-of-order measurements."""
    inputs = Inputs(spark, data_dir)
    feed, destination = _get_feed_and_destination(inputs, "current_counts")
    posts.track_current_counts(feed, destination).awaitTermination()
    return posts.current_counts(destination).read()


def stream_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for incoming posts using the same preprocessing as training."""
    inputs = Inputs(spark, data_dir)
    feed, destination = _get_feed_and_destination(inputs, "feed_processed")
    posts.prepare_arrivals(feed, inputs.state, destination).awaitTermination()
    return destination.read()


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming row with the saved model."""
    inputs = Inputs(spark, data_dir, fill=COUNT_COLUMNS)
    feed, destination = _get_feed_and_destination(inputs, "feed_scores")
    weights = inputs.saved_weights
    ranges = fit_ranges(inputs.featured(inputs.train))
    posts.score_arrivals(
        feed, weights, inputs.medians, ranges, destination
    ).awaitTermination()
    return destination.read()


def stream_segment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear weights on the latest measurement of each post in the feed."""
    inputs = Inputs(spark, data_dir)
    feed, destination = _get_feed_and_destination(inputs, "feed_weights")
    track_weights(feed, inputs.medians, destination).awaitTermination()
    return destination.read().select(
        *SEGMENT_COLUMNS, *SLOPE_COLUMNS, "intercept", "r_squared", "n_samples"
    )


def stream_trending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per post, for its earliest measurement that meets the trending threshold."""
    inputs = Inputs(spark, data_dir, fill=["reach"])
    feed, destination = _get_feed_and_destination(inputs, "trending_alerts")
    valid_posts = drop_negative(inputs.featured(inputs.train), ["reach"])
    thresholds = trending_thresholds(valid_posts, log_of="reach")
    posts.raise_alerts(feed, thresholds, destination).awaitTermination()
    return posts.get_alerts_table(destination).read()


def stream_engagement_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's daily weighted engagement gain, correcting for late-arriving counts."""
    inputs = Inputs(spark, data_dir)
    feed, destination = _get_feed_and_destination(inputs, "engagement_gains")
    gains.track_gains(feed, inputs.saved_weights, destination).awaitTermination()
    return gains.get_daily_gains_table(destination).read().select(*gains.GAIN_COLUMNS)


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's prediction error by day and platform to detect model drift."""
    inputs = Inputs(spark, data_dir)
    feed, destination = _get_feed_and_destination(inputs, "daily_error")
    monitoring.watch_daily_error(
        feed, inputs.saved_weights, destination
    ).awaitTermination()
    return destination.read()


def stream_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track model coverage and running counts of invalid and out-of-range values per segment."""
    inputs = Inputs(spark, data_dir)
    feed, destination = _get_feed_and_destination(inputs, "feed_diagnostics")
    weights = inputs.saved_weights
    ranges = fit_count_ranges(inputs.train)
    monitoring.watch_coverage(feed, weights, ranges, destination).awaitTermination()
    return destination.read().select(
        *SEGMENT_COLUMNS, "has_model", "n_rows", "n_unusable", "n_below", "n_above"
    )


def _get_feed_and_destination(
    inputs: Inputs, table_name: str
) -> tuple[DataFrame, Destination]:
    feed = read_feed(inputs.spark, inputs.path("post_feed"))
    return feed, Destination(Warehouse.scratch(inputs.spark), table_name)
