import shutil
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from reachwise.operators.forests import ForestSettings
from reachwise.operators.metrics import build_scorecard
from reachwise.plans import stages
from reachwise.plans.stages import STAGES, RunSettings, run_stages
from reachwise.queries.weights import linear_weights
from reachwise.sources.warehouse import MissingInputError, Warehouse
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def settings(tiny_dir):
    return RunSettings(f"{tiny_dir}/base_posts.parquet", forest=ForestSettings(5, 4))


@pytest.fixture(scope="module")
def finished(spark, settings, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    run_stages(warehouse, settings)
    return warehouse


def get_latest_stage_versions(warehouse):
    return {stage: warehouse.versions(stage, "stages").latest() for stage in STAGES}


def test_interrupted_run_resumes_with_same_result(
    spark, warehouse, settings, finished, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stages, "prepare_held_out_set", raise_interrupt)
        run_stages(warehouse, settings)
    versions_before = get_latest_stage_versions(warehouse)
    resumed = run_stages(Warehouse(spark, warehouse.root.path), settings)
    assert [
        stage
        for stage in STAGES
        if get_latest_stage_versions(warehouse)[stage] != versions_before[stage]
    ] == list(STAGES[4:])
    assert_same_rows(resumed, run_stages(finished, settings))


def test_changed_setting_reruns_stage_and_downstream_stage(warehouse, settings):
    for percent in (70, 50):
        for stage in STAGES[:2]:
            report = run_stages(
                warehouse, replace(settings, train_percent=percent), stage
            )
        assert (
            report.first().n_rows
            == warehouse.read_stage("train", "raw").count()
            == 3 * percent
        )
    versions_before = get_latest_stage_versions(warehouse)
    run_stages(warehouse, settings, "import_train", resume=False)
    assert (
        get_latest_stage_versions(warehouse) != versions_before
        and warehouse.read_stage("train", "raw").count() == 150
    )


def test_rejects_unknown_stages_and_missing_inputs(warehouse, settings):
    with pytest.raises(ValueError, match="Unknown stage"):
        run_stages(warehouse, settings, "deploy")
    with pytest.raises(MissingInputError, match="train_data_processed"):
        run_stages(warehouse, settings, "train")
    with pytest.raises(MissingInputError, match="no base data"):
        run_stages(warehouse, RunSettings(f"{settings.base_path}.absent"))
    with pytest.raises(MissingInputError, match="no train_data_raw"):
        run_stages(warehouse, RunSettings())


def test_stage_reruns_when_output_is_missing(warehouse, settings):
    run_stages(warehouse, settings, "split")
    shutil.rmtree(warehouse.versions("test_split").folder.path)
    run_stages(warehouse, settings, "split")
    assert warehouse.read("test_split").count() == 90
