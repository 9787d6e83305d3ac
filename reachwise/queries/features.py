"""Preprocessing and feature engineering queries."""

from pyspark.sql import DataFrame, SparkSession

from reachwise.operators import preparation
from reachwise.operators.quantiles import estimate_medians
from reachwise.plans.preparation import (
    learn_preparation,
    prepare_held_out_set,
    prepare_training_set,
)
from reachwise.queries.inputs import Inputs
from reachwise.schema import (
    CATEGORICAL_COLUMNS,
    FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    PROCESSED_COLUMNS,
    SEGMENT_COLUMNS,
)
from reachwise.sources.models import STATE_TABLE
from reachwise.sources.warehouse import Warehouse


def prepare_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed training table and save the fitted preprocessing state for reuse."""
    raw = Inputs(spark, data_dir).train
    warehouse = Warehouse.scratch(spark)
    prepare_training_set(warehouse, raw)
    return warehouse.read_stage("train").select(*PROCESSED_COLUMNS)


def prepare_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed test table using the saved training state to avoid data leakage."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw = inputs.test
    learn_preparation(warehouse, inputs.train)
    prepare_held_out_set(warehouse, raw)
    return warehouse.read_stage("test").select(*PROCESSED_COLUMNS)


def preparation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved training medians, age scaling parameters and categories, one entry per row."""
    raw = Inputs(spark, data_dir).train
    warehouse = Warehouse.scratch(spark)
    learn_preparation(warehouse, raw)
    return warehouse.read(STATE_TABLE)


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians in a single pass using fixed-size sketches."""
    return estimate_medians(Inputs(spark, data_dir).train, NUMERIC_COLUMNS)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the raw training posts: medians for numeric columns and ``"None"`` for strings."""
    posts = Inputs(spark, data_dir).train
    return preparation.fill_all_missing(posts, preparation.fit_medians(posts))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode test posts as bit strings using the training categories."""
    inputs = Inputs(spark, data_dir)
    encoded = preparation.add_category_flags(
        inputs.test, preparation.fit_categories(inputs.train)
    )
    flag_columns = [f"{column}_flags" for column in CATEGORICAL_COLUMNS]
    unseen_count_expr = " + ".join(
        f"int(NOT contains({name}, '1'))" for name in flag_columns
    )
    return encoded.selectExpr(
        "post_id", *flag_columns, f"{unseen_count_expr} AS n_unseen"
    )


def sparse_category_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode test posts as sparse vector indices to support high-cardinality columns."""
    inputs = Inputs(spark, data_dir)
    columns = [*CATEGORICAL_COLUMNS, "influencer_id", "campaign_id"]
    categories = preparation.fit_categories(inputs.train, columns)
    encoded = preparation.add_category_vector(
        inputs.test.select("post_id", *columns), categories
    )
    vectors = encoded.select("post_id", f"{preparation.CATEGORY_VECTOR_COLUMN}.*")
    return vectors.selectExpr("post_id", "size", "array_join(indices, ',') AS indices")


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour, weekday and weekend flag from timestamp strings; null if parsing fails."""
    posts = Inputs(spark, data_dir).table("base_posts")
    timestamps = posts.selectExpr(
        *SEGMENT_COLUMNS, "post_timestamp timestamp_text", "post_timestamp posted_at"
    )
    return preparation.add_calendar_features(timestamps, "posted_at")


def prepare_impression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for predicting impressions, fitting and applying preprocessing on the unsplit posts."""
    posts = Inputs(spark, data_dir).table("base_posts")
    state = preparation.fit_preparation_state(posts, categories=())
    return preparation.prepare(posts, state, target="impressions").select(
        *CATEGORICAL_COLUMNS,
        *FEATURE_COLUMNS,
        "impressions_log",
        "age_scaled",
        "engagement_rate",
        "engagement_density",
        "raw_age_density",
    )
