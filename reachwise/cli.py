"""The command line: ``python -m reachwise --warehouse <folder> <command>``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from reachwise.operators.correlation import correlation_report
from reachwise.operators.forests import DEFAULT_FOREST, ForestSettings
from reachwise.operators.preparation import ENCODINGS
from reachwise.operators.scoring import EngagementModel
from reachwise.plans import ingest
from reachwise.plans.stages import STAGES, RunSettings, run_stages
from reachwise.plans.validation import diagnose_saved
from reachwise.queries import all_queries
from reachwise.schema import COUNT_COLUMNS, SEED
from reachwise.session import build_session
from reachwise.sources.files import FILE_FORMATS, read_posts, read_weights
from reachwise.sources.models import save_model
from reachwise.sources.warehouse import (
    DATA_SOURCES,
    WRITE_MODES,
    Warehouse,
    get_stage_table_name,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print its result. Returns the exit status."""
    options = _build_parser().parse_args(arguments)
    warehouse = Warehouse(
        build_session(options.master), options.warehouse, options.database
    )
    try:
        result = options.command(warehouse, options)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"reachwise: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)
    else:
        print(result)
    return 0


def _run(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Split, import, prepare, train and validate, going on from the stages already done."""
    forest = ForestSettings(
        n_trees=options.trees, max_depth=options.depth, seed=options.seed
    )
    settings = RunSettings(
        options.base,
        options.format,
        options.train_percent,
        options.seed,
        forest,
        options.encoding,
    )
    return run_stages(warehouse, settings, options.stage, resume=not options.redo)


def _load(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Store files of posts that are already split as a raw table."""
    name = get_stage_table_name(options.source, "raw")
    hints = {
        name: vars(options)[name]
        for name in ("single_lines", "strict_quotes", "json_fields")
    }
    posts = read_posts(warehouse.spark, options.path, options.format, **hints)
    ingest.store_posts(warehouse, name, posts, options.mode, options.bucket_by)
    return name


def _adopt(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Make a weights table from elsewhere the saved model."""
    weights = read_weights(warehouse.spark, options.path, options.format)
    return save_model(warehouse, EngagementModel(weights))


def _correlate(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Correlate columns of a raw table with another one."""
    pairs = [(column, options.against) for column in options.columns]
    return correlation_report(warehouse.read_stage(options.source, "raw"), pairs)


def _diagnose(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Check the saved model against the processed test table."""
    return diagnose_saved(warehouse)


def _tables(warehouse: Warehouse, _: argparse.Namespace) -> str:
    """List the stored tables."""
    return "\n".join(warehouse.tables())


def _publish(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Show all stored tables in the catalog database that --database names."""
    warehouse.publish()
    return warehouse.spark.sql(f"SHOW VIEWS IN `{warehouse.database}`")


def _superseded(warehouse: Warehouse, _: argparse.Namespace) -> str:
    """List the folders of replaced and unfinished writes, which are safe to delete."""
    return "\n".join(warehouse.superseded())


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables."""
    return warehouse.sql(options.text)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Export a stored table as CSV and print its folder."""
    return ingest.export_csv(warehouse, options.table, warehouse.read(options.table))


def _query(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables and store its result under the same name."""
    warehouse.write(
        options.name, all_queries()[options.name](warehouse.spark, options.data_dir)
    )
    return warehouse.read(options.name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reachwise")
    parser.add_argument(
        "--warehouse", required=True, help="folder of the tables and models"
    )
    parser.add_argument(
        "--database", help="catalog database in which to publish the tables"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--rows", type=int, default=50, help="rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(command=action)
        return added

    run = command(_run)
    run.add_argument("--base", help="file or folder of the unsplit posts")
    run.add_argument("--format", choices=FILE_FORMATS, default=RunSettings.base_format)
    run.add_argument("--stage", choices=STAGES, help="run only this stage")
    run.add_argument("--redo", action="store_true", help="run finished stages again")
    run.add_argument("--train-percent", type=float, default=RunSettings.train_percent)
    run.add_argument("--trees", type=int, default=DEFAULT_FOREST.n_trees)
    run.add_argument("--depth", type=int, default=DEFAULT_FOREST.max_depth)
    run.add_argument("--seed", type=int, default=SEED)
    run.add_argument("--encoding", choices=ENCODINGS, default=RunSettings.encoding)

    load = command(_load)
    load.add_argument("source", choices=DATA_SOURCES)
    load.add_argument("path")
    load.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    load.add_argument("--mode", choices=WRITE_MODES, default="replace")
    load.add_argument(
        "--single-lines", action="store_true", help="no CSV record spans lines"
    )
    load.add_argument(
        "--strict-quotes", action="store_true", help="CSV is quoted as in RFC 4180"
    )
    load.add_argument("--bucket-by", help="key column by which rows will be looked up")
    load.add_argument(
        "--json-fields", nargs="+", help="the fields to read, which saves a scan"
    )

    adopt = command(_adopt)
    adopt.add_argument("path")
    adopt.add_argument("--format", choices=FILE_FORMATS, default="csv")

    correlate = command(_correlate)
    correlate.add_argument("columns", nargs="*", default=list(COUNT_COLUMNS))
    correlate.add_argument("--against", default="reach")
    correlate.add_argument("--source", choices=DATA_SOURCES, default="train")

    query = command(_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")

    command(_diagnose)
    command(_tables)
    command(_publish)
    command(_superseded)
    command(_sql).add_argument("text")
    command(_export).add_argument("table")
    return parser
