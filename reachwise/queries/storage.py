"""Split, import, upsert, export and save queries. Each reads its result back from storage."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.frames import union_all
from reachwise.operators.scoring import (
    COEFFICIENTS,
    EngagementModel,
    scoring_coefficients,
)
from reachwise.plans import ingest
from reachwise.plans.preparation import prepare_held_out_set, prepare_training_set
from reachwise.queries.inputs import Inputs
from reachwise.schema import BASE_POSTS_SCHEMA, SEGMENT_COLUMNS, conform_to_schema
from reachwise.session import run_in_parallel
from reachwise.sources.models import MODEL_FORMS, load_weights, save_model
from reachwise.sources.warehouse import DATA_SOURCES, Warehouse, get_stage_table_name

POPULAR_POSTS_SQL = "SELECT * FROM train_data_raw WHERE likes > 100"


def split_base_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a reproducible random 70/30 train/test split of the base posts."""
    posts = Inputs(spark, data_dir).table("base_posts")
    warehouse = Warehouse.scratch(spark)
    ingest.split_posts(warehouse, posts)
    return union_all(
        warehouse.read(ingest.split_table(source)).withColumn("dataset", F.lit(source))
        for source in DATA_SOURCES
    )


def import_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV export lines into typed raw tables, quarantining malformed lines."""
    lines = Inputs(spark, data_dir).table("post_lines")
    warehouse = Warehouse.scratch(spark)
    return union_all(map(warehouse.read, ingest.import_lines(warehouse, lines)))


def import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined CSV line with its first validation error, for the data provider."""
    lines = Inputs(spark, data_dir).table("post_lines")
    warehouse = Warehouse.scratch(spark)
    ingest.quarantine_lines(warehouse, lines)
    return warehouse.read(ingest.QUARANTINE_TABLE)


def import_base_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store posts that lack IDs and real timestamps so reports can reference individual rows."""
    posts = Inputs(spark, data_dir).table("base_posts")
    warehouse = Warehouse.scratch(spark)
    ingest.store_posts(
        warehouse, "base_data_raw", conform_to_schema(posts, BASE_POSTS_SCHEMA)
    )
    return warehouse.read("base_data_raw")


def append_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to one table in each write mode. The final table contains the train and test posts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    write_posts = partial(ingest.store_posts, warehouse, "posts")
    write_posts(inputs.test, "replace")
    write_posts(inputs.train, "replace")
    write_posts(inputs.test, "append")
    with suppress(FileExistsError):
        write_posts(inputs.train, "fail")
    return warehouse.read("posts")


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored training posts, keeping the latest row per post."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feed = inputs.table("post_feed")
    table_name = get_stage_table_name("train", "raw")
    ingest.init_current_posts(warehouse, table_name, inputs.train)
    ingest.merge_feed(warehouse, table_name, feed)
    return warehouse.read(table_name)


def remeasured_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training posts bucketed by ``post_id`` and return those present in the feed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feed = inputs.table("post_feed")
    table_name = get_stage_table_name("train", "raw")
    ingest.store_posts(warehouse, table_name, inputs.train, bucket_by="post_id")
    return warehouse.read_matching(table_name, feed.select("post_id"))


def export_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train and test sets to CSV directories that round-trip losslessly."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def export_and_read(source: str) -> DataFrame:
        ingest.export_csv(warehouse, source, inputs.table(f"{source}_posts"))
        return ingest.read_export(warehouse, source).select(
            F.lit(source).alias("dataset"), "*"
        )

    return union_all(
        run_in_parallel(
            spark, [partial(export_and_read, source) for source in DATA_SOURCES]
        )
    )


def query_stored_posts(
    spark: SparkSession, data_dir: str, sql: str = POPULAR_POSTS_SQL
) -> DataFrame:
    """Run SQL against the raw training table; by default, select posts with over 100 likes."""
    posts = Inputs(spark, data_dir).train
    warehouse = Warehouse.scratch(spark)
    ingest.store_posts(warehouse, get_stage_table_name("train", "raw"), posts)
    return warehouse.sql(sql)


def stage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw and processed train and test tables and return row counts for reconciliation."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw_tables = {
        get_stage_table_name("train", "raw"): inputs.train,
        get_stage_table_name("test", "raw"): inputs.test,
    }
    run_in_parallel(
        spark,
        [
            partial(ingest.store_posts, warehouse, *table)
            for table in raw_tables.items()
        ],
    )
    prepare_training_set(warehouse, warehouse.read_stage("train", "raw"))
    prepare_held_out_set(warehouse, warehouse.read_stage("test", "raw"))
    return ingest.describe_stages(warehouse)


def save_load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current and legacy models, then reload their coefficients from table and CSV."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    metric_columns = ["r_squared", "n_samples"]

    def load_coefficients(model_name: str, model_format: str) -> DataFrame:
        loaded = scoring_coefficients(
            load_weights(warehouse, model_name, model_format),
            [*SEGMENT_COLUMNS, *metric_columns],
        )
        source_columns = [
            F.lit(model_name).alias("model_name"),
            F.lit(model_format).alias("loaded_from"),
        ]
        return loaded.select(
            *source_columns,
            *SEGMENT_COLUMNS,
            *COEFFICIENTS,
            "intercept",
            *metric_columns,
        )

    def save_and_load(model_name: str) -> DataFrame:
        save_model(
            warehouse,
            EngagementModel(inputs.table(f"{model_name}_weights")),
            model_name,
        )
        return union_all(
            load_coefficients(model_name, model_format) for model_format in MODEL_FORMS
        )

    jobs = [partial(save_and_load, model_name) for model_name in ("saved", "legacy")]
    return union_all(run_in_parallel(spark, jobs))
