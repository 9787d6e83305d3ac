"""Resumable pipeline runner for all stages, from splitting the base data to model validation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachwise.frames import create_local_dataframe, union_all
from reachwise.operators.forests import DEFAULT_FOREST, ForestSettings
from reachwise.operators.scoring import EngagementModel
from reachwise.plans.ingest import split_posts, split_table, store_posts
from reachwise.plans.preparation import prepare_held_out_set, prepare_training_set
from reachwise.plans.training import train
from reachwise.plans.validation import METRICS_TABLE, validate_saved
from reachwise.schema import SEED
from reachwise.sources.files import read_posts
from reachwise.sources.folder import Folder
from reachwise.sources.models import STATE_TABLE, load_weights, model_versions
from reachwise.sources.versions import Version, compute_input_tag
from reachwise.sources.warehouse import (
    DATA_SOURCES,
    MissingInputError,
    Warehouse,
    read_versions,
    get_stage_table_name,
    write_version,
)

STAGES = (
    "split",
    "import_train",
    "import_test",
    "preprocess_train",
    "preprocess_test",
    "train",
    "test",
)

# Stage inputs and outputs that are not warehouse tables.
_BASE, _MODEL = "base data", "saved model"
_RECORD = "stage string, n_rows long, model_type string, r_squared double"

Quality = tuple[str, float | None]


@dataclass(frozen=True)
class RunSettings:
    """Base data location and configuration for a pipeline run."""

    base_path: str | None = None
    base_format: str = "parquet"
    train_percent: float = 70.0
    seed: int = SEED
    forest: ForestSettings = DEFAULT_FOREST
    encoding: str = "vector"


@dataclass(frozen=True)
class _Stage:
    """A pipeline stage. ``work`` receives the first input in ``reads`` as a DataFrame."""

    work: Callable[[DataFrame], Quality | None]
    reads: tuple[str, ...]
    writes: tuple[str, ...]
    settings: tuple = ()


def run_stages(
    warehouse: Warehouse,
    settings: RunSettings,
    stage: str | None = None,
    *,
    resume: bool = True,
) -> DataFrame:
    """Run all stages in order, or one named stage, and return a summary row per stage.

    Without a base path, a full run starts from the raw tables. Each completed stage records a
    fingerprint of its inputs. With ``resume``, a stage is skipped if its inputs are unchanged and
    its outputs exist, so an interrupted run continues where it stopped and rerunning a stage
    invalidates its downstream stages.
    """
    if stage is None:
        names = (
            STAGES if settings.base_path else STAGES[STAGES.index("preprocess_train") :]
        )
    elif stage in STAGES:
        names = (stage,)
    else:
        raise ValueError(f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}")
    run = _PipelineRun(warehouse, settings)
    return union_all(
        read_versions(warehouse.spark, [run.complete(name, resume)]) for name in names
    )


class _PipelineRun:
    def __init__(self, warehouse: Warehouse, settings: RunSettings):
        self.warehouse = warehouse
        self.settings = settings
        train_split, test_split = map(split_table, DATA_SOURCES)
        train_raw, test_raw = (
            get_stage_table_name(source, "raw") for source in DATA_SOURCES
        )
        train_processed, test_processed = (
            get_stage_table_name(source, "processed") for source in DATA_SOURCES
        )
        self.stages = {
            "split": _Stage(
                lambda df: split_posts(
                    warehouse, df, settings.train_percent, settings.seed
                ),
                reads=(_BASE,),
                writes=(train_split, test_split),
                settings=(float(settings.train_percent), settings.seed),
            ),
            "import_train": _Stage(
                lambda df: store_posts(warehouse, train_raw, df),
                reads=(train_split,),
                writes=(train_raw,),
            ),
            "import_test": _Stage(
                lambda df: store_posts(warehouse, test_raw, df),
                reads=(test_split,),
                writes=(test_raw,),
            ),
            "preprocess_train": _Stage(
                lambda df: prepare_training_set(warehouse, df, settings.encoding),
                reads=(train_raw,),
                writes=(train_processed, STATE_TABLE),
                settings=(settings.encoding,),
            ),
            "preprocess_test": _Stage(
                lambda df: prepare_held_out_set(warehouse, df, settings.encoding),
                reads=(test_raw, STATE_TABLE),
                writes=(test_processed,),
                settings=(settings.encoding,),
            ),
            "train": _Stage(
                self._train,
                reads=(train_processed,),
                writes=(_MODEL,),
                settings=(settings.forest,),
            ),
            "test": _Stage(
                self._test, reads=(test_processed, _MODEL), writes=(METRICS_TABLE,)
            ),
        }

    def complete(self, name: str, resume: bool) -> Version:
        """Run a stage unless it is up to date, and return its latest run log entry."""
        stage = self.stages[name]
        run_log = self.warehouse.versions(name, "stages")
        fingerprints = {artifact: self._stamp(artifact) for artifact in stage.reads}
        if missing := [
            artifact
            for artifact, fingerprint in fingerprints.items()
            if fingerprint is None
        ]:
            raise MissingInputError(
                f"The stage {name} finds no {' and no '.join(missing)}"
            )
        input_tag = compute_input_tag(fingerprints, stage.settings)
        last_run = run_log.latest()
        if (
            resume
            and last_run
            and last_run.tag == input_tag
            and all(map(self._stamp, stage.writes))
        ):
            return last_run

        input_df = self._rows(stage.reads[0])
        quality = stage.work(input_df) or (None, None)
        summary = (name, input_df.count(), *quality)
        schema = StructType.fromDDL(_RECORD)
        write_version(
            run_log,
            create_local_dataframe(self.warehouse.spark, [summary], schema),
            tag=input_tag,
        )
        return run_log.latest()

    def _stamp(self, artifact: str) -> str | None:
        """Return a fingerprint for change detection, or ``None`` if the artifact does not exist."""
        if artifact == _BASE:
            base = self.settings.base_path and Folder(
                self.warehouse.spark, self.settings.base_path
            )
            if not base or not base.exists():
                return None
            return f"{base.path} {base.size_in_bytes()} {base.modified_at()}"
        versions = (
            model_versions(self.warehouse)
            if artifact == _MODEL
            else self.warehouse.versions(artifact)
        )
        latest = versions.latest()
        return latest and latest.token

    def _rows(self, artifact: str) -> DataFrame:
        if artifact != _BASE:
            return self.warehouse.read(artifact)
        return read_posts(
            self.warehouse.spark, self.settings.base_path, self.settings.base_format
        )

    def _train(self, _: DataFrame) -> Quality:
        weights = train(self.warehouse, settings=self.settings.forest)
        return tuple(weights.agg(F.first("model_type"), F.avg("r_squared")).first())

    def _test(self, _: DataFrame) -> Quality:
        metrics = validate_saved(self.warehouse).first()
        return EngagementModel(load_weights(self.warehouse)).family(), metrics.r_squared
