"""Column names and table layouts shared by the whole library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEGMENT_COLUMNS = ("platform", "post_type")
CATEGORICAL_COLUMNS = (*SEGMENT_COLUMNS, "sentiment")
COUNT_COLUMNS = ("likes", "comments", "shares")
NUMERIC_COLUMNS = (
    *COUNT_COLUMNS,
    "impressions",
    "reach",
    "engagement_rate_reported",
    "audience_age",
)
FEATURE_COLUMNS = tuple(f"{count}_log_log" for count in COUNT_COLUMNS)
ZSCORE_COLUMNS = tuple(f"{count}_zscore" for count in COUNT_COLUMNS)
WEIGHT_COLUMNS = ("alpha_likes", "beta_comments", "gamma_shares")
SLOPE_COLUMNS = ("alpha_raw", "beta_raw", "gamma_raw")
FIT_COLUMNS = (*WEIGHT_COLUMNS, *SLOPE_COLUMNS, "intercept", "r_squared", "n_samples")
MODEL_COLUMNS = (*FIT_COLUMNS, "model_type", "target_col")
PROCESSED_COLUMNS = (
    "post_id",
    *SEGMENT_COLUMNS,
    *FEATURE_COLUMNS,
    "reach_log",
    "engagement_rate",
    "engagement_density",
)

MISSING_TEXT = "None"
MIN_SAMPLES = 10
SEED = 42

_TEXT = StringType()
_COUNT = LongType()
_REAL = DoubleType()
_TIME = TimestampNTZType()


def _layout(**types: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in types.items()])


POSTS_SCHEMA = _layout(
    post_id=_TEXT,
    platform=_TEXT,
    post_type=_TEXT,
    post_content=_TEXT,
    post_timestamp=_TIME,
    likes=_COUNT,
    comments=_COUNT,
    shares=_COUNT,
    impressions=_COUNT,
    reach=_COUNT,
    engagement_rate_reported=_REAL,
    audience_age=_COUNT,
    audience_gender=_TEXT,
    audience_location=_TEXT,
    audience_interests=_TEXT,
    campaign_id=_TEXT,
    sentiment=_TEXT,
    influencer_id=_TEXT,
)

BASE_POSTS_SCHEMA = _layout(
    platform=_TEXT,
    post_type=_TEXT,
    sentiment=_TEXT,
    likes=_COUNT,
    comments=_COUNT,
    shares=_COUNT,
    reach=_COUNT,
    impressions=_COUNT,
    audience_age=_COUNT,
    post_timestamp=_TEXT,
)

POST_LINES_SCHEMA = _layout(
    line_id=_COUNT, dataset=_TEXT, file_name=_TEXT, csv_text=_TEXT
)

POST_FEED_SCHEMA = StructType(
    [*_layout(delivery_id=_COUNT, received_at=_TIME, measured_at=_TIME), *POSTS_SCHEMA]
)

WEIGHTS_SCHEMA = _layout(
    **dict.fromkeys(SEGMENT_COLUMNS, _TEXT),
    **dict.fromkeys((*WEIGHT_COLUMNS, *SLOPE_COLUMNS, "intercept", "r_squared"), _REAL),
    n_samples=_COUNT,
    model_type=_TEXT,
    target_col=_TEXT,
)


def extend_schema(frame: DataFrame, columns: str) -> StructType:
    """The layout of ``frame`` followed by further columns, written as in SQL."""
    return StructType([*frame.schema, *StructType.fromDDL(columns)])


def require_columns(frame: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` naming every absent column, before any job has started."""
    present = set(frame.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def conform_to_schema(frame: DataFrame, layout: StructType) -> DataFrame:
    """Check the names and types of ``frame`` against ``layout`` and select those columns."""
    require_columns(frame, layout.names)
    found = frame.schema
    wrong = [
        f"{field.name} is {found[field.name].dataType.simpleString()}, "
        f"not {field.dataType.simpleString()}"
        for field in layout
        if found[field.name].dataType != field.dataType
    ]
    if wrong:
        raise ValueError(f"Wrong column types: {'; '.join(wrong)}")
    return frame.select(*layout.names)
