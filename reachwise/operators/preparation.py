"""Transform raw posts into model features.

Fitting the state takes a few aggregations. Applying it is a projection with the fitted values as
literals, so it needs no shuffle and also supports streaming DataFrames.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from reachwise.functions.features import (
    calendar_parts,
    interactions_per,
    log_count,
    log_log,
    total_interactions,
)
from reachwise.functions.statistics import standard_deviation, mean
from reachwise.functions.text import parse_timestamp
from reachwise.operators.lookup import Lookup, computed
from reachwise.operators.quantiles import RankSearch, quantiles
from reachwise.operators.ranges import Range, Ranges
from reachwise.operators.ranking import with_running_sums
from reachwise.schema import (
    CATEGORICAL_COLUMNS,
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    MISSING_TEXT,
    PROCESSED_COLUMNS,
    SEGMENT_COLUMNS,
    require_columns,
)
from reachwise.session import run_in_parallel

AGE_COLUMN = "audience_age"
TIMESTAMP_COLUMN = "post_timestamp"
CATEGORY_VECTOR_COLUMN = "category_vector"
# Categories are one-hot encoded as either separate indicator columns or a single sparse vector.
ENCODINGS = ("columns", "vector")

Medians = Mapping[str, float | None]
# Categorical column -> category value -> indicator column name.
Indicators = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class AgeScale:
    """Mean and population standard deviation of imputed ages; both ``None`` if there are none."""

    mean: float | None
    scale: float | None


@dataclass(frozen=True)
class PreparationState:
    """Preprocessing parameters fitted on training posts and applied unchanged to new posts.

    ``categories`` is the DataFrame returned by ``fit_categories``.
    """

    medians: Medians
    age: AgeScale | None = None
    categories: DataFrame | None = None

    @cached_property
    def indicators(self) -> Indicators:
        return {} if self.categories is None else indicator_names(self.categories)


def fit_preparation_state(
    posts: DataFrame,
    numbers: Sequence[str] | None = None,
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
    accuracy: int | None = None,
) -> PreparationState:
    """Fit the medians, age scale and categories, skipping absent categorical columns."""

    def fit_numeric_stats() -> tuple[Medians, AgeScale | None]:
        medians = fit_medians(posts, numbers, accuracy)
        return medians, (
            fit_age_scale(posts, medians[AGE_COLUMN]) if AGE_COLUMN in medians else None
        )

    present_columns = [column for column in categories if column in posts.columns]
    if not present_columns:
        return PreparationState(*fit_numeric_stats())
    (medians, age_scale), category_counts = run_in_parallel(
        posts.sparkSession,
        [fit_numeric_stats, lambda: fit_categories(posts, present_columns)],
    )
    return PreparationState(medians, age_scale, category_counts)


def fit_medians(
    posts: DataFrame, columns: Sequence[str] | None = None, accuracy: int | None = None
) -> Medians:
    """Compute each column's median, or ``None`` if it is empty. Defaults to all numeric columns."""
    if columns is None:
        columns = _columns_of_type(posts, NumericType)
    rows = (
        quantiles(posts, columns, [0.5], accuracy=accuracy).frame.collect()
        if columns
        else []
    )
    return dict.fromkeys(columns) | {row.column_name: row.quantile for row in rows}


def fit_medians_and_ranges(
    posts: DataFrame, columns: Sequence[str]
) -> tuple[Medians, Ranges]:
    """Compute medians as in ``fit_medians``, plus feature ranges from the same scan of raw posts.

    Each feature increases with its count, so its range starts at the smallest non-negative
    (not hidden) count.
    """
    position = F.expr("if(fraction = 0, n_negative, fraction * (n_values - 1))")
    search_columns = list(dict.fromkeys([*columns, *COUNT_COLUMNS]))
    quantiles_df = (
        RankSearch.start(posts, search_columns, [0, 0.5, 1], position=position)
        .quantiles()
        .frame
    )
    rows = quantiles_df.withColumn("feature", log_log("quantile")).collect()
    medians = {row.column_name: row.quantile for row in rows if row.fraction == 0.5}
    bounds = {(row.column_name, row.fraction): row.feature for row in rows}
    ranges = (
        Range(bounds.get((count, 0)), bounds.get((count, 1))) for count in COUNT_COLUMNS
    )
    return {column: medians.get(column) for column in columns}, dict(
        zip(FEATURE_COLUMNS, ranges)
    )


def fit_age_scale(posts: DataFrame, median: float | None) -> AgeScale:
    """Fit the age scale after imputation. Constant ages get scale 1, so they standardize to 0."""
    ages = fill_missing(posts.select(AGE_COLUMN), {AGE_COLUMN: median})
    mean_age, stddev = ages.agg(
        mean(AGE_COLUMN), standard_deviation(AGE_COLUMN, population=True)
    ).first()
    return AgeScale(mean_age, 1.0 if stddev == 0 else stddev)


def fit_categories(
    posts: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Count ``n_rows`` per ``column_name`` and distinct ``entry``, with no cardinality limit."""
    require_columns(posts, columns)
    values = posts.fillna(MISSING_TEXT).unpivot(
        [], list(columns), "column_name", "entry"
    )
    return computed(
        values.groupBy("column_name", "entry").agg(F.expr("count(*) AS n_rows"))
    )


def nan_to_null(posts: DataFrame) -> DataFrame:
    """Replace NaN with null, because Spark orders NaN above every number."""
    float_columns = _columns_of_type(posts, (FloatType, DoubleType))
    return posts.withColumns(
        {c: F.expr(f"if(isnan(`{c}`), NULL, `{c}`)") for c in float_columns}
    )


def fill_missing_segments(posts: DataFrame) -> DataFrame:
    """Fill a null platform or post type with ``MISSING_TEXT``, so that every post has a segment."""
    require_columns(posts, SEGMENT_COLUMNS)
    return posts.fillna(dict.fromkeys(SEGMENT_COLUMNS, MISSING_TEXT))


def fill_missing(
    posts: DataFrame, medians: Medians, text_columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Impute numeric columns (as doubles) with medians, ``text_columns`` with ``MISSING_TEXT``."""
    numeric_columns = [column for column in posts.columns if column in medians]
    cast_df = posts.withColumns(
        {c: F.expr(f"nanvl(double(`{c}`), NULL)") for c in numeric_columns}
    )
    fill_values = {
        column: medians[column]
        for column in numeric_columns
        if medians[column] is not None
    }
    fill_values |= {
        column: MISSING_TEXT for column in posts.columns if column in text_columns
    }
    return cast_df.fillna(fill_values) if fill_values else cast_df


def fill_all_missing(posts: DataFrame, medians: Medians) -> DataFrame:
    """Impute missing values in the ``medians`` columns and in every string column."""
    return fill_missing(posts, medians, _columns_of_type(posts, StringType))


def drop_negative(posts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or negative (-1 marks a hidden count)."""
    require_columns(posts, columns)
    return posts.filter(" AND ".join(f"`{column}` >= 0" for column in columns))


def filter_usable_rows(processed_df: DataFrame) -> DataFrame:
    """Keep processed rows that are valid for modelling. The log transforms preserve count signs."""
    return drop_negative(processed_df, [*FEATURE_COLUMNS, "reach_log"])


def add_features(posts: DataFrame, target: str | None = "reach") -> DataFrame:
    """Add the log-log features, ``<target>_log`` and ``engagement_rate``, where inputs exist."""
    present_columns = set(posts.columns)
    features = {
        name: log_log(count)
        for count, name in zip(COUNT_COLUMNS, FEATURE_COLUMNS)
        if count in present_columns
    }
    if target in present_columns:
        features[f"{target}_log"] = log_count(target)
    if present_columns >= {*COUNT_COLUMNS, "reach"}:
        features["engagement_rate"] = interactions_per("reach")
    return posts.withColumns(features)


def prepare_modelling_rows(
    posts: DataFrame, medians: Medians, target: str | None = "reach"
) -> DataFrame:
    """Apply the minimal preprocessing for fitting: impute, drop hidden counts and add features."""
    count_columns = [*COUNT_COLUMNS, target] if target else COUNT_COLUMNS
    return add_features(
        drop_negative(fill_missing(posts, medians), count_columns), target
    )


def add_engagement_density(posts: DataFrame, age_scale: AgeScale | None) -> DataFrame:
    """Add ``age_scaled`` and the ratios of interactions to scaled and raw audience age.

    ``engagement_density`` divides by the scaled age plus one, so it is negative for young
    audiences. It falls back to raw age without a scale, and to total interactions without ages.
    """
    if AGE_COLUMN in posts.columns and age_scale is not None:
        scaled_age = (F.col(AGE_COLUMN) - F.lit(age_scale.mean)) / F.lit(
            age_scale.scale
        )
        posts = posts.withColumn("age_scaled", scaled_age)
    if not set(COUNT_COLUMNS) <= set(posts.columns):
        return posts
    if AGE_COLUMN not in posts.columns:
        return posts.withColumn("engagement_density", total_interactions())
    return posts.withColumns(
        {
            "engagement_density": interactions_per(
                AGE_COLUMN if age_scale is None else "age_scaled"
            ),
            "raw_age_density": interactions_per(AGE_COLUMN),
        }
    )


def add_calendar_features(
    posts: DataFrame, column: str = TIMESTAMP_COLUMN
) -> DataFrame:
    """Add hour, weekday and weekend flag, first parsing a string column as timestamps."""
    require_columns(posts, [column])
    if column in _columns_of_type(posts, StringType):
        posts = posts.withColumn(column, parse_timestamp(F.col(column)))
    return posts.withColumns(calendar_parts(column))


def indicator_names(categories: DataFrame) -> Indicators:
    """Assign a unique indicator column name to each category, returned in code point order.

    Spark column names are case-insensitive, so collisions such as ``Video`` and ``VIDEO`` get a
    numeric suffix. The most frequent spelling keeps the base name. The categories become part of
    the schema, so this is the only step that collects them; ``add_category_vector`` avoids that.
    """
    used_names: set[str] = set()

    def reserve_unique_name(base_name: str) -> str:
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        return name

    names = {}
    for column, entry, _ in sorted(
        categories.collect(), key=lambda row: (-row.n_rows, *row)
    ):
        slug = re.sub(r"[^a-z0-9]+", "_", entry.strip().lower())
        names.setdefault(column, {})[entry] = reserve_unique_name(f"{column}_{slug}")
    return {column: dict(sorted(names[column].items())) for column in sorted(names)}


def one_hot(posts: DataFrame, indicators: Indicators) -> DataFrame:
    """Add a 0/1 indicator column per fitted category. Unseen values encode as all zeros."""
    require_columns(posts, indicators)
    # SQL strings are much faster to build than Column objects; hex makes any text safe to embed.
    flags = {
        name: f"int(coalesce(`{column}`, '{MISSING_TEXT}') = string(X'{entry.encode().hex()}'))"
        for column, names in indicators.items()
        for entry, name in names.items()
    }
    passthrough = (f"`{name}`" for name in posts.columns if name not in flags)
    return posts.selectExpr(
        *passthrough, *(f"{flag} AS `{name}`" for name, flag in flags.items())
    )


def add_category_flags(
    posts: DataFrame,
    categories: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Add ``<column>_flags``, a one-hot string of the fitted categories in code point order."""
    require_columns(posts, columns)
    unit_counts = categories.withColumn("n", F.lit(1))
    ranked_df = with_running_sums(
        unit_counts, ["column_name"], F.expr("left(entry, 2)"), ["entry"], ["n"]
    )
    positions = Lookup.of(ranked_df.select("column_name", "entry", "n_so_far"))
    cardinalities = dict(categories.groupBy("column_name").count().collect())
    for column in columns:
        lookup = positions.narrowed(
            lambda df: df.filter(F.col("column_name") == column)
        )
        keyed_df = posts.withColumn("entry", F.coalesce(column, F.lit(MISSING_TEXT)))
        prefix = F.expr("coalesce(lpad('1', int(n_so_far), '0'), '')")
        flags = F.rpad(prefix, cardinalities.get(column, 0), "0").alias(
            f"{column}_flags"
        )
        posts = lookup.attach_to(keyed_df, ["entry"]).select(*posts.columns, flags)
    return posts


def index_categories(categories: DataFrame) -> DataFrame:
    """Assign each (``column_name``, ``entry``) a zero-based ``position`` in code point order."""
    sort_keys = ["column_name", "entry"]
    categories = Lookup.of(categories).frame
    if categories.isLocal():
        array_df = categories.coalesce(1).agg(
            F.sort_array(F.collect_list(F.struct(*sort_keys)))
        )
        return array_df.select(F.posexplode(array_df[0])).selectExpr(
            "col.*", "pos AS position"
        )
    helper_columns = {"range": F.spark_partition_id(), "n": F.lit(1)}
    partitioned_df = computed(
        categories.repartitionByRange(*sort_keys).withColumns(helper_columns)
    )
    ranked_df = with_running_sums(partitioned_df, [], F.col("range"), sort_keys, ["n"])
    return ranked_df.selectExpr(*sort_keys, "int(n_so_far - 1) AS position")


def add_category_vector(posts: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_vector``, a sparse vector of all one-hot indicators.

    The struct holds the vector ``size`` and the ascending ``indices`` of its ones, as assigned by
    ``index_categories``. Unseen values get no index. The categories stay in a DataFrame, so there
    is no cardinality limit.
    """
    positions = Lookup.of(index_categories(categories))
    cardinalities = dict(positions.frame.groupBy("column_name").count().collect())
    present_columns = [name for name in sorted(cardinalities) if name in posts.columns]
    indexed_df = posts
    for name in present_columns:
        lookup_columns = (
            F.col("entry").alias("_entry"),
            F.col("position").alias(f"_at_{name}"),
        )
        lookup_df = positions.frame.filter(F.col("column_name") == name).select(
            *lookup_columns
        )
        # Even if the full category table is large, most per-column lookups can be broadcast.
        lookup = (
            Lookup(lookup_df, small=True) if positions.small else Lookup.of(lookup_df)
        )
        keyed_df = indexed_df.withColumn(
            "_entry", F.coalesce(name, F.lit(MISSING_TEXT))
        )
        indexed_df = lookup.attach_to(keyed_df, ["_entry"])
    indices = F.array_compact(
        F.array(*(f"_at_{name}" for name in present_columns))
    ).cast("array<int>")
    vector = F.struct(
        F.lit(sum(cardinalities.values())).alias("size"), indices.alias("indices")
    )
    return indexed_df.select(
        *posts.drop(CATEGORY_VECTOR_COLUMN).columns,
        vector.alias(CATEGORY_VECTOR_COLUMN),
    )


def as_ml_vector(column: str = CATEGORY_VECTOR_COLUMN) -> Column:
    """Convert a category vector to an MLlib ``SparseVector`` via JSON, the only in-JVM option."""
    size = F.col(column)["size"]
    indices = F.col(column)["indices"]
    ones = F.array_repeat(F.lit(1.0), F.size(indices))
    fields = {"type": F.lit(0), "size": size, "indices": indices, "values": ones}
    sparse = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(sparse)), StructType().add("vector", VectorUDT())
    ).vector


def prepare(
    posts: DataFrame,
    state: PreparationState,
    target: str | None = "reach",
    encoding: str = "columns",
) -> DataFrame:
    """Apply every preparation step whose input columns exist. No rows are dropped."""
    if encoding not in ENCODINGS:
        raise ValueError(f"The encoding is one of {ENCODINGS}, not {encoding!r}")
    if TIMESTAMP_COLUMN in posts.columns:
        posts = add_calendar_features(posts)
    features_df = add_engagement_density(
        add_features(fill_all_missing(posts, state.medians), target), state.age
    )
    if encoding == "vector" and state.categories is not None:
        return add_category_vector(features_df, state.categories)
    indicators = {
        column: names
        for column, names in state.indicators.items()
        if column in posts.columns
    }
    return one_hot(features_df, indicators)


def select_model_columns(prepared_df: DataFrame, state: PreparationState) -> DataFrame:
    """Select the training and validation columns: ID, segment, features, targets and indicators."""
    present_columns = set(prepared_df.columns)
    if CATEGORY_VECTOR_COLUMN in present_columns:
        indicators = [CATEGORY_VECTOR_COLUMN]
    else:
        indicators = [n for names in state.indicators.values() for n in names.values()]
    return prepared_df.select(
        *(c for c in [*PROCESSED_COLUMNS, *indicators] if c in present_columns)
    )


def _columns_of_type(df: DataFrame, data_type: type | tuple[type, ...]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]
