"""Test that each stream matches its batch result regardless of batching, restarts and replays."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from reachwise.operators.merging import MergeRule
from reachwise.operators.ranges import fit_count_ranges, fit_ranges
from reachwise.operators.trends import trending_thresholds
from reachwise.queries import streams_sql
from reachwise.queries.inputs import Inputs
from reachwise.schema import POST_FEED_SCHEMA, WEIGHTS_SCHEMA
from reachwise.sources import buckets
from reachwise.sources.warehouse import Warehouse
from reachwise.streaming import gains, monitoring, posts
from reachwise.streaming.feed import read_feed
from reachwise.streaming.sinks import Destination, KeyedTable
from reachwise.streaming.weights import track_weights
from tests.helpers import assert_same_rows, collect_column, frame, run_sql

# Stream name -> (job, builder of its static inputs, reader of its output table).
STREAMS = {
    "import_posts": (posts.land_deliveries, lambda _: [], Destination.read),
    "upsert_posts": (
        posts.track_current_counts,
        lambda _: [],
        lambda destination: posts.current_counts(destination).read(),
    ),
    "prepare_features": (
        posts.prepare_arrivals,
        lambda inputs: [inputs.state],
        Destination.read,
    ),
    "score_posts": (
        posts.score_arrivals,
        lambda inputs: [
            inputs.saved_weights,
            inputs.medians,
            fit_ranges(inputs.featured(inputs.train)),
        ],
        Destination.read,
    ),
    "segment_weights": (
        track_weights,
        lambda inputs: [inputs.medians],
        Destination.read,
    ),
    "trending_alerts": (
        posts.raise_alerts,
        lambda inputs: [trending_thresholds(inputs.featured(inputs.train))],
        lambda destination: posts.get_alerts_table(destination).read(),
    ),
    "engagement_gains": (
        gains.track_gains,
        lambda inputs: [inputs.saved_weights],
        lambda destination: gains.get_daily_gains_table(destination).read(),
    ),
    "daily_error": (
        monitoring.watch_daily_error,
        lambda inputs: [inputs.saved_weights],
        Destination.read,
    ),
    "diagnostics": (
        monitoring.watch_coverage,
        lambda inputs: [inputs.saved_weights, fit_count_ranges(inputs.train)],
        Destination.read,
    ),
}


class StreamHarness:
    """Run a streaming job while incrementally copying feed files into its source directory."""

    def __init__(self, spark, name, data_dir, work_dir):
        self.spark, self.folder = spark, work_dir
        self.job, build_static_inputs, self.read = STREAMS[name]
        self.fixed = build_static_inputs(Inputs(spark, data_dir))
        self.waiting = sorted(Path(data_dir, "post_feed.parquet").iterdir())
        self.expected = run_sql(
            data_dir, getattr(streams_sql, f"STREAM_{name.upper()}")
        )
        (work_dir / "feed").mkdir()

    def destination(self):
        return Destination(
            Warehouse(self.spark, str(self.folder / "warehouse")), "result"
        )

    def run(self, new_files):
        for _ in range(new_files):
            shutil.copy(self.waiting.pop(), self.folder / "feed")
        feed = read_feed(self.spark, str(self.folder / "feed"), files_per_batch=1)
        self.job(feed, *self.fixed, self.destination()).awaitTermination()

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between write and commit."""
        commits_dir = self.folder / "warehouse/checkpoints/result/commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()

    def check(self):
        result_df = self.read(self.destination())
        assert_same_rows(result_df.select(*self.expected.column_names), self.expected)


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_and_replays_are_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 30)
    harness = StreamHarness(spark, name, awkward_dir, tmp_path)
    harness.run(new_files=2)
    harness.forget_last_commit()
    harness.run(new_files=1)
    harness.run(new_files=0)
    harness.check()


@pytest.mark.parametrize("failing_table", ["result_sums", "result"])
def test_weights_recover_from_failure_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch, failing_table
):
    harness = StreamHarness(spark, "segment_weights", awkward_dir, tmp_path)
    original_write = Warehouse.write

    def failing_write(warehouse, name, *args, **kwargs):
        if name == failing_table:
            raise OSError("stopped")
        original_write(warehouse, name, *args, **kwargs)

    harness.run(new_files=1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "write", failing_write)
        harness.run(new_files=1)
    harness.run(new_files=1)
    harness.check()


@pytest.mark.parametrize("name", ["import_posts", "daily_error"])
def test_failure_before_recording_ids_creates_no_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def failing_merge(*_):
        raise OSError("stopped")

    harness = StreamHarness(spark, name, awkward_dir, tmp_path)
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "merge", failing_merge)
            harness.run(new_files=1)
        harness.run(new_files=0)
    harness.run(new_files=1)
    harness.check()


def test_deduplicates_boundary_ids_across_skewed_and_empty_batches(
    spark, warehouse, tmp_path
):
    boundary_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    batches = [
        boundary_ids + [63] * 5000,
        [],
        boundary_ids + [-2, 62, 65],
        [62, 127, 127],
    ]
    feed_dir = str(tmp_path / "feed")
    destination = Destination(warehouse, "raw")
    for ids in batches:
        batch_df = frame(
            spark, POST_FEED_SCHEMA.toNullable(), [{"delivery_id": i} for i in ids]
        )
        batch_df.write.mode("append").parquet(feed_dir)
        query = posts.land_deliveries(read_feed(spark, feed_dir), destination)
        query.awaitTermination()
    assert sorted(collect_column(destination.read(), "delivery_id")) == sorted(
        set().union(*batches)
    )
    assert query.lastProgress.stateOperators == []


def test_weights_are_recomputed_when_medians_change(spark, awkward_dir, tmp_path):
    harness = StreamHarness(spark, "segment_weights", awkward_dir, tmp_path)
    (medians,) = harness.fixed
    harness.fixed = [dict.fromkeys(medians, 5.0)]
    harness.run(new_files=2)
    harness.fixed = [medians]
    harness.run(new_files=1)
    harness.check()


def test_stream_with_trigger_interval_stays_active(spark, warehouse, tiny_dir):
    destination = Destination(warehouse, "raw", interval="1 second")
    query = posts.land_deliveries(
        read_feed(spark, f"{tiny_dir}/post_feed.parquet"), destination
    )
    try:
        query.processAllAvailable()
        assert (
            query.isActive
            and warehouse.tables() == ["raw"]
            and not destination.read().isEmpty()
        )
    finally:
        query.stop()


def test_small_merges_do_not_rewrite_large_table(spark, warehouse):
    def make_batch(n_rows, version):
        return spark.range(n_rows).selectExpr(
            "md5(string(id)) AS key", f"{version} AS version"
        )

    table = KeyedTable(warehouse, "latest", MergeRule("key", ("version",)))
    versions = warehouse.versions("latest", "keyed")
    for batch_df in (make_batch(20_000, 1), make_batch(30, 2), make_batch(50, 0)):
        table.merge(batch_df)
    assert len(versions.current()) == 3
    assert dict(table.read().groupBy("version").count().collect()) == {1: 19_970, 2: 30}
    table.merge(make_batch(25_000, 0))
    assert len(versions.current()) == 1
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 5000,
        1: 19_970,
        2: 30,
    }


def test_late_arriving_measurement_corrects_subsequent_daily_gains(
    spark, warehouse, tmp_path
):
    def run_batch(*deliveries) -> list[tuple]:
        base_row = {"post_id": "p", "comments": 0, "shares": 0}
        rows = [
            base_row
            | {
                "delivery_id": delivery_id,
                "measured_at": datetime(2024, 3, day),
                "likes": likes,
            }
            for delivery_id, day, likes in deliveries
        ]
        frame(spark, POST_FEED_SCHEMA.toNullable(), rows).write.mode("append").parquet(
            feed_dir
        )
        empty_weights = frame(spark, WEIGHTS_SCHEMA, [])
        gains.track_gains(
            read_feed(spark, feed_dir), empty_weights, destination
        ).awaitTermination()
        exprs = ("n_days", "likes_gain", "round(engagement_per_day, 6)")
        return (
            gains.get_daily_gains_table(destination)
            .read()
            .orderBy("measured_day")
            .selectExpr(*exprs)
            .collect()
        )

    feed_dir = str(tmp_path / "feed")
    destination = Destination(warehouse, "gains")
    first_day_row = (None,) * 3
    assert run_batch((1, 1, 100), (2, 5, 500), (3, 6, -1)) == [
        first_day_row,
        (4, 400, 33),
    ]
    assert run_batch((4, 3, 900), (5, 3, 700)) == [
        first_day_row,
        (2, 600, 99),
        (2, -200, -33),
    ]
