"""Ingest posts into the warehouse and export them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reachwise.frames import union_all
from reachwise.functions.text import parse_timestamp
from reachwise.operators.merging import LATEST_MEASUREMENT, MergeRule
from reachwise.operators.preparation import TIMESTAMP_COLUMN, nan_to_null
from reachwise.operators.sampling import add_row_ids, split_train_test
from reachwise.schema import (
    POST_FEED_SCHEMA,
    POSTS_SCHEMA,
    SEED,
    SEGMENT_COLUMNS,
    conform_to_schema,
)
from reachwise.sources.files import read_csv, write_csv
from reachwise.sources.lines import parse_lines
from reachwise.sources.scratch import scratch_scope
from reachwise.sources.warehouse import (
    DATA_SOURCES,
    DATA_TYPES,
    MissingInputError,
    Warehouse,
    get_stage_table_name,
)

QUARANTINE_TABLE = "quarantined_lines"
UNASSIGNED_TABLE = "unassigned_data_raw"

_LINE = ("line_id", "dataset")
_FAULT = ("file_name", "reason", "csv_text")
_MERGE_RULE_WITH_ORIGIN = MergeRule(
    LATEST_MEASUREMENT.key, LATEST_MEASUREMENT.order, sticky=("imported",)
)


def split_table(source: str) -> str:
    """Return the name of the table that stages the train or test split before import."""
    return f"{source}_split"


@scratch_scope()
def split_posts(
    warehouse: Warehouse, posts: DataFrame, train_percent: float = 70, seed: int = SEED
) -> None:
    """Randomly split posts into train and test sets of exact sizes, and write both."""
    table_names = {source: split_table(source) for source in DATA_SOURCES}
    split = split_train_test(posts, train_percent, seed).replace(
        table_names, subset="dataset"
    )
    warehouse.write_divided(
        split, "dataset", dict.fromkeys(table_names.values(), posts.columns)
    )


def store_posts(
    warehouse: Warehouse,
    name: str,
    posts: DataFrame,
    mode: str = "replace",
    bucket_by: str | None = None,
) -> None:
    """Write raw posts in the format all jobs expect: with IDs, parsed timestamps and no NaN.

    Stable IDs are generated if there is no ``post_id`` column. String timestamps are parsed, and
    ``bad_timestamp`` flags those that fail to parse.
    """
    if "post_id" not in posts.columns:
        posts = add_row_ids(posts)
    if (
        TIMESTAMP_COLUMN in posts.columns
        and posts.schema[TIMESTAMP_COLUMN].dataType == StringType()
    ):
        raw_ts = F.col(TIMESTAMP_COLUMN)
        parsed_ts = parse_timestamp(raw_ts)
        is_malformed = raw_ts.isNotNull() & parsed_ts.isNull()
        posts = posts.withColumns(
            {TIMESTAMP_COLUMN: parsed_ts, "bad_timestamp": is_malformed.cast("int")}
        )
    warehouse.write(name, nan_to_null(posts), mode, bucket_by=bucket_by)


def import_lines(warehouse: Warehouse, lines: DataFrame) -> list[str]:
    """Overwrite the raw tables with the valid lines of an export, and quarantine the rest.

    Lines assigned to neither train nor test go to a separate table. Returns the raw table names.
    """
    raw_tables = {s: get_stage_table_name(s, "raw") for s in DATA_SOURCES}
    is_valid = F.col("reason").isNull()
    destination = F.when(~is_valid, QUARANTINE_TABLE)
    for source, name in raw_tables.items():
        destination = destination.when(F.col("dataset") == source, name)
    routed = parse_lines(lines).select(
        *_LINE,
        *(F.when(is_valid, F.col(name)).alias(name) for name in POSTS_SCHEMA.names),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in _FAULT),
        destination.otherwise(UNASSIGNED_TABLE).alias("destination"),
    )
    table_columns = dict.fromkeys(
        [*raw_tables.values(), UNASSIGNED_TABLE], [*_LINE, *POSTS_SCHEMA.names]
    )
    warehouse.write_divided(
        routed, "destination", {**table_columns, QUARANTINE_TABLE: [*_LINE, *_FAULT]}
    )
    return list(table_columns)


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Validate an export without importing it, overwriting only the quarantine table."""
    invalid_lines = parse_lines(lines).filter("reason IS NOT NULL")
    warehouse.write(QUARANTINE_TABLE, invalid_lines.select(*_LINE, *_FAULT))


def init_current_posts(warehouse: Warehouse, name: str, posts: DataFrame) -> None:
    """Deduplicate posts and write the initial table that ``merge_feed`` upserts into."""
    initial_posts = nan_to_null(conform_to_schema(posts, POSTS_SCHEMA)).selectExpr(
        "*",
        "bigint(NULL) AS delivery_id",
        "cast(NULL AS timestamp_ntz) AS measured_at",
        "true AS imported",
    )
    warehouse.write(name, _with_action(_MERGE_RULE_WITH_ORIGIN.winners(initial_posts)))


def merge_feed(warehouse: Warehouse, name: str, feed: DataFrame) -> None:
    """Upsert the feed into the stored posts, keeping the latest measurement of each post.

    ``action`` is the row's status since the initial load: ``kept``, ``updated`` or ``inserted``.
    """
    columns = [*POSTS_SCHEMA.names, "delivery_id", "measured_at"]
    existing = warehouse.read(name).selectExpr(
        *columns, "action != 'inserted' AS imported"
    )
    updates = nan_to_null(conform_to_schema(feed, POST_FEED_SCHEMA)).selectExpr(
        *columns, "false AS imported"
    )
    warehouse.write(
        name, _with_action(_MERGE_RULE_WITH_ORIGIN.merge(existing, updates))
    )


def export_csv(warehouse: Warehouse, name: str, posts: DataFrame) -> str:
    """Overwrite the named export with ``posts`` as CSV files, and return the output directory."""
    with warehouse.versions(name, "exports").writing() as path:
        write_csv(nan_to_null(posts), f"{path}/csv")
    return f"{path}/csv"


def read_export(
    warehouse: Warehouse, name: str, schema: StructType = POSTS_SCHEMA
) -> DataFrame:
    """Read the latest version of the named export."""
    version = warehouse.versions(name, "exports").latest()
    if version is None:
        raise MissingInputError(f"There is no export {name!r} in {warehouse.root.path}")
    return read_csv(warehouse.spark, f"{version.path}/csv", schema)


def describe_stages(warehouse: Warehouse) -> DataFrame:
    """Return row, post and segment counts, with one row per existing raw or processed table."""
    existing_tables = set(warehouse.tables())
    stages = [
        (s, t)
        for s in DATA_SOURCES
        for t in DATA_TYPES
        if get_stage_table_name(s, t) in existing_tables
    ]
    if not stages:
        raise MissingInputError(f"There are no stage tables in {warehouse.root.path}")
    return union_all(_describe_stage(warehouse, *stage) for stage in stages)


def _describe_stage(warehouse: Warehouse, source: str, data_type: str) -> DataFrame:
    df = warehouse.read_stage(source, data_type)
    segment_keys = ", ".join(SEGMENT_COLUMNS)
    # Count posts separately, since two distinct counts in one aggregation would multiply the rows.
    n_posts = df.selectExpr("count(DISTINCT post_id)").scalar()
    counts = df.selectExpr(
        "count(*) AS n_rows",
        f"count(DISTINCT {segment_keys}) AS n_segments",
        f"count(*) - count({segment_keys}) AS n_null_key_rows",
    )
    return counts.select(
        F.lit(get_stage_table_name(source, data_type)).alias("table_name"),
        F.lit(source).alias("data_source"),
        F.lit(data_type).alias("data_type"),
        "n_rows",
        n_posts.alias("n_posts"),
        "n_segments",
        "n_null_key_rows",
    )


def _with_action(posts: DataFrame) -> DataFrame:
    action = (
        "if(delivery_id IS NULL, 'kept', if(imported, 'updated', 'inserted')) AS action"
    )
    return posts.selectExpr("*", action).drop("imported")
