"""Helpers for building small DataFrames and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reachwise.frames import create_local_dataframe

TABLES = (
    "train_posts",
    "test_posts",
    "base_posts",
    "post_lines",
    "post_feed",
    "saved_weights",
    "legacy_weights",
)

FEATURE_SCHEMA = (
    "platform string, post_type string, "
    "likes_log_log double, comments_log_log double, shares_log_log double, reach_log double"
)


def frame(spark, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples, single-column scalars, or dicts (missing keys are null)."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def normalize_row(row):
        if isinstance(row, dict):
            return [row.get(name) for name in schema.names]
        return row if isinstance(row, (tuple, list)) else [row]

    return create_local_dataframe(spark, map(normalize_row, rows), schema)


def collect_column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    rows = df.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not a key"
    return by_key


def run_sql(data_dir: str, sql: str):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Compare two Spark or Arrow tables, ignoring row order, with a tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for left, right in zip(
        _collect_sorted_rows(actual), _collect_sorted_rows(expected)
    ):
        for name in left:
            a, b = left[name], right[name]
            both_floats = isinstance(a, float) and isinstance(b, float)
            matches = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else a == b
            )
            assert matches, f"{name} is {a!r:.200}, not {b!r:.200}, in {left!r:.1000}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_usage(spark):
    """Yield job, task, input and shuffle metrics for the enclosed block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics.n_jobs = len(job_ids)
    attempts = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in attempts)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in attempts)
    metrics.most_tasks = max(
        (stage.numCompleteTasks() for stage in attempts), default=0
    )
    metrics.read_rows = sum(stage.inputRecords() for stage in attempts)


def _collect_sorted_rows(table) -> list[dict]:
    double_cols = [field.name for field in table.schema if field.type == "double"]
    other_cols = [name for name in table.column_names if name not in double_cols]

    def sort_key(row):
        values = [row[name] for name in other_cols]
        values += [
            row[name] and float(f"{round(row[name], 9):.7g}") for name in double_cols
        ]
        return [(value is not None, value) for value in values]

    return sorted(table.to_pylist(), key=sort_key)
