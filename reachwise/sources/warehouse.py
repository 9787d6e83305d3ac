"""Named Parquet tables under one root folder."""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachwise.frames import create_local_dataframe
from reachwise.operators.lookup import Lookup, join_lookup
from reachwise.schema import conform_to_schema, require_columns
from reachwise.session import run_in_parallel
from reachwise.sources.buckets import Buckets, get_pruned_data_paths
from reachwise.sources.folder import Folder
from reachwise.sources.scratch import create_scratch_folder
from reachwise.sources.versions import Version, VersionedFolder

WRITE_MODES = ("replace", "append", "fail")
DATA_SOURCES = ("train", "test")
DATA_TYPES = ("raw", "processed")

_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_STREAM_SINK_LOG = "_spark_metadata"
_SCHEMA_FILE = "_layout.json"


class MissingInputError(FileNotFoundError):
    """A table, model or file that a job needs does not exist."""


def get_stage_table_name(source: str, data_type: str) -> str:
    """Return the name of the raw or processed table for the train or test set."""
    if source not in DATA_SOURCES or data_type not in DATA_TYPES:
        raise ValueError(f"A stage is one of {DATA_SOURCES} with one of {DATA_TYPES}")
    return f"{source}_data_{data_type}"


def read_versions(
    spark: SparkSession, versions: Sequence[Version], near: DataFrame | None = None
) -> DataFrame:
    """Read the rows that ``write_version`` stored in the given versions.

    If ``near`` is given, prune the buckets that cannot contain any of its keys.
    """
    version_folders = [Folder(spark, version.path) for version in versions]
    paths = get_pruned_data_paths(version_folders, near)
    schema = _read_stored_schema(version_folders[-1])
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


def write_version(
    target: VersionedFolder,
    df: DataFrame,
    *,
    append: bool = False,
    tag: str = "",
    buckets: Buckets | None = None,
) -> None:
    """Write ``df`` as the next version of ``target``."""
    with target.writing(append=append, tag=tag) as path:
        folder = Folder(df.sparkSession, path)
        if buckets:
            buckets.write(df, folder)
        else:
            df.write.parquet(f"{path}/rows")
        (folder / _SCHEMA_FILE).write_text(df.schema.json())


class Warehouse:
    """Storage for a project's tables, models and exports. Every write is atomic.

    If ``database`` is set, each table that is written is also published there (see ``publish``).
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        if database is not None and not _IDENTIFIER_PATTERN.fullmatch(database):
            raise ValueError(f"A database is a lower-case identifier, not {database!r}")
        self.spark = spark
        self.root = Folder(spark, root)
        self.database = database
        self._folders: dict[str, VersionedFolder] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def versions(self, name: str, area: str = "tables") -> VersionedFolder:
        """Return the versioned folder of a table, or of an item in an area such as ``models``."""
        if not _IDENTIFIER_PATTERN.fullmatch(name):
            raise ValueError(f"A name is a lower-case identifier, not {name!r}")
        relative_path = f"{area}/{name}"
        if relative_path not in self._folders:
            self._folders[relative_path] = VersionedFolder(self.root / relative_path)
        return self._folders[relative_path]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name).current()) or self._is_stream_sink(name)

    def tables(self) -> list[str]:
        """List the names of the tables found in storage."""
        names = (self.root / "tables").names()
        return [
            name
            for name in names
            if _IDENTIFIER_PATTERN.fullmatch(name) and self.exists(name)
        ]

    def read(self, name: str) -> DataFrame:
        table = self.versions(name)
        if versions := table.current():
            return read_versions(self.spark, versions)
        if self._is_stream_sink(name):
            return self.spark.read.parquet(table.folder.path)
        raise MissingInputError(f"There is no table {name!r} in {self.root.path}")

    def read_stage(self, source: str, data_type: str = "processed") -> DataFrame:
        return self.read(get_stage_table_name(source, data_type))

    def read_matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a table and semi-join it to ``keys_df``, using all its columns as join keys.

        If the table is bucketed by one of the join keys, only the matching buckets are read.
        """
        if not (versions := self.versions(name).current()):
            return join_lookup(
                self.read(name), keys_df.distinct(), keys_df.columns, "left_semi"
            )
        schema = self._layout(name, keys_df.columns)
        cast_keys = (
            keys_df[column].cast(schema[column].dataType) for column in keys_df.columns
        )
        key_lookup = Lookup.of(keys_df.select(*cast_keys).distinct())
        pruned_df = read_versions(self.spark, versions, key_lookup.frame)
        return key_lookup.attach_to(pruned_df, keys_df.columns, "left_semi").select(
            *schema.names
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "replace",
        *,
        tag: str = "",
        bucket_by: str | None = None,
    ) -> None:
        """Write a table. If it exists, ``mode`` determines whether to replace, append or fail.

        ``bucket_by`` buckets the rows by that column to speed up ``read_matching``, at the cost of
        a count and a shuffle on write. Appends reuse the table's bucket key.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"The mode is one of {WRITE_MODES}, not {mode!r}")
        self._refuse_stream_sink(name)
        if mode == "fail" and self.exists(name):
            raise FileExistsError(f"The table {name!r} already exists")
        append = mode == "append" and self.exists(name)
        if append:
            df = conform_to_schema(df, self._layout(name, df.columns))
            stored_buckets = Buckets.of(self._latest_write(name))
            if bucket_by not in (
                None,
                stored_key := stored_buckets and stored_buckets.key,
            ):
                raise ValueError(f"The table {name!r} is not bucketed by {bucket_by}")
            bucket_by = stored_key
        require_columns(df, [bucket_by] if bucket_by else [])
        buckets = Buckets.sized(bucket_by, df.count()) if bucket_by else None
        write_version(self.versions(name), df, append=append, tag=tag, buckets=buckets)
        self._keep_published(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables in parallel."""
        run_in_parallel(
            self.spark, [partial(self.write, *table) for table in tables.items()]
        )

    def write_divided(
        self,
        df: DataFrame,
        table_col: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Replace several tables in one pass, routing each row to the table named in ``table_col``.

        ``columns_by_table`` lists each table's columns. All other data columns should be null in
        that table's rows.
        """
        for name in columns_by_table:
            self._refuse_stream_sink(name)
        staging = (self.root / "staging").make(uuid.uuid4().hex)
        try:
            df.write.partitionBy(table_col).parquet(f"{staging.path}/rows")
            for name, columns in columns_by_table.items():
                partition_path, schema = (
                    f"rows/{table_col}={name}",
                    df.select(*columns).schema,
                )
                if not (staging / partition_path).exists():
                    self.write(name, create_local_dataframe(self.spark, [], schema))
                    continue
                with self.versions(name).writing() as path:
                    staging.hand_over(partition_path, f"{path}/rows")
                    (Folder(self.spark, path) / _SCHEMA_FILE).write_text(schema.json())
                self._keep_published(name)
        finally:
            staging.remove()

    def superseded(self) -> list[str]:
        """List replaced and incomplete writes in all areas, which a retention policy may delete."""
        entries = (
            (area, name)
            for area in self.root.names()
            for name in (self.root / area).names()
        )
        valid_entries = (
            (area, name)
            for area, name in entries
            if _IDENTIFIER_PATTERN.fullmatch(name)
        )
        return [
            path
            for area, name in valid_entries
            for path in self.versions(name, area).superseded()
        ]

    def sql(self, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a Spark SQL query over the stored tables, with optional ``:name`` parameters.

        Table names are scoped to this query and shadow session views of the same name.
        An unknown table or invalid SQL raises Spark's ``AnalysisException``.
        """
        referenced_tables = sorted(
            set(re.findall(r"\w+", query.lower())).intersection(self.tables())
        )
        views = {name: f"{name}_{uuid.uuid4().hex}" for name in referenced_tables}
        if views:
            ctes = ", ".join(
                f"`{name}` AS (TABLE {view})" for name, view in views.items()
            )
            query = f"WITH {ctes} ({query.rstrip().removesuffix(';')}\n)"
        try:
            for name, view in views.items():
                self.read(name).createTempView(view)
            return self.spark.sql(query, args=dict(args or {}))
        finally:
            for view in views.values():
                self.spark.catalog.dropTempView(view)

    def publish(self, names: Sequence[str] | None = None) -> None:
        """Register tables (all by default) as views in this warehouse's Spark catalog database.

        Each table appears once, with its current contents, to ``spark.table``, SQL and
        ``spark.catalog``, and to other applications if the catalog is shared. An existing view of
        the same name is replaced.
        """
        if self.database is None:
            raise ValueError("The warehouse has no database to publish its tables in")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for name in self.tables() if names is None else names:
            columns, table = ", ".join(
                map(_quote_identifier, self.read(name).columns)
            ), self.versions(name)
            paths = [f"{version.path}/rows" for version in table.current()] or [
                table.folder.path
            ]
            union_sql = " UNION ALL ".join(
                f"SELECT {columns} FROM parquet.{_quote_identifier(p)}" for p in paths
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS {union_sql}"
            )

    def _keep_published(self, name: str) -> None:
        if self.database:
            self.publish([name])

    def _latest_write(self, name: str) -> Folder:
        return Folder(self.spark, self.versions(name).latest().path)

    def _layout(self, name: str, required: Sequence[str]) -> StructType:
        schema = _read_stored_schema(self._latest_write(name))
        if missing_columns := sorted(set(required) - set(schema.names)):
            raise ValueError(
                f"The table {name!r} has no columns {', '.join(missing_columns)}"
            )
        return schema

    def _refuse_stream_sink(self, name: str) -> None:
        if self._is_stream_sink(name):
            raise FileExistsError(f"The table {name!r} is written by a stream")

    def _is_stream_sink(self, name: str) -> bool:
        return (self.versions(name).folder / _STREAM_SINK_LOG).exists()


def _read_stored_schema(version_folder: Folder) -> StructType:
    if (schema_file := version_folder / _SCHEMA_FILE).exists():
        return StructType.fromJson(json.loads(schema_file.read_text()))
    return version_folder.spark.read.parquet(f"{version_folder.path}/rows").schema


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
