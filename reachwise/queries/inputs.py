"""Input table loading and preprocessing steps shared by the queries."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reachwise.operators.preparation import (
    AGE_COLUMN,
    Medians,
    PreparationState,
    add_engagement_density,
    add_features,
    drop_negative,
    fill_missing,
    fit_medians,
    fit_preparation_state,
    prepare_modelling_rows,
)
from reachwise.operators.ranges import clip_to_ranges, fit_count_ranges
from reachwise.operators.scoring import SCORE_COLUMN, score_linear
from reachwise.operators.trends import label_trending, label_trending_by_columns
from reachwise.schema import COUNT_COLUMNS, SEGMENT_COLUMNS, require_columns
from reachwise.session import run_in_parallel
from reachwise.sources.files import require_path
from reachwise.sources.folder import Folder

MEASURES = (*COUNT_COLUMNS, "reach")


class Inputs:
    """Reader for a directory of ``<name>.parquet`` tables that caches fitted preprocessing state.

    ``fill`` lists the columns to impute; medians are computed only for those columns.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, fill: Sequence[str] = MEASURES
    ):
        self.spark = spark
        self.fill = fill
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.path(name)).exists()

    def table(self, name: str) -> DataFrame:
        """Read a table as stored. Raises ``MissingInputError`` if it does not exist."""
        return self.spark.read.parquet(require_path(self.spark, self.path(name)))

    @cached_property
    def train(self) -> DataFrame:
        return self.table("train_posts")

    @cached_property
    def test(self) -> DataFrame:
        return self.table("test_posts")

    @cached_property
    def saved_weights(self) -> DataFrame:
        return self.table("saved_weights")

    @cached_property
    def medians(self) -> Medians:
        """Training set medians of the columns to impute."""
        return fit_medians(self.train, self.fill)

    @cached_property
    def state(self) -> PreparationState:
        """Training set medians and the age scaling parameters needed for engagement density."""
        return fit_preparation_state(
            self.train, [*self.fill, AGE_COLUMN], categories=()
        )

    def featured(self, posts: DataFrame) -> DataFrame:
        """Impute and add features to all posts. Hidden (negative) counts yield null features."""
        require_columns(posts, [*SEGMENT_COLUMNS, *self.fill])
        return add_features(fill_missing(posts, self.medians))

    def usable(self, posts: DataFrame) -> DataFrame:
        """Impute missing values, drop posts with hidden (negative) counts and add features."""
        require_columns(posts, [*SEGMENT_COLUMNS, *MEASURES])
        return prepare_modelling_rows(posts, self.medians)

    def usable_with_density(self, posts: DataFrame) -> DataFrame:
        """Return the usable posts with the engagement density feature used by forest models."""
        require_columns(posts, [*SEGMENT_COLUMNS, *MEASURES, AGE_COLUMN])
        return add_engagement_density(
            prepare_modelling_rows(posts, self.state.medians), self.state.age
        )

    def labelled_train(self) -> DataFrame:
        """Return the usable training posts with an ``is_trending`` label."""
        return label_trending(self.usable(self.train), log_of="reach")

    def scored_test(self) -> DataFrame:
        """Score usable test posts with the saved weights, clipping counts to the training ranges."""
        require_columns(self.test, [*SEGMENT_COLUMNS, *MEASURES])
        train = self.train
        medians, ranges, weights = run_in_parallel(
            self.spark,
            [
                lambda: self.medians,
                lambda: fit_count_ranges(train),
                lambda: self.saved_weights,
            ],
        )
        valid_posts = drop_negative(fill_missing(self.test, medians), MEASURES)
        return score_linear(add_features(clip_to_ranges(valid_posts, ranges)), weights)

    def labelled_test(self) -> DataFrame:
        """Return the scored test posts with ``actual_trending`` and ``predicted_trending`` labels."""
        label_columns = {
            "reach_log": "actual_trending",
            SCORE_COLUMN: "predicted_trending",
        }
        return label_trending_by_columns(self.scored_test(), label_columns)
