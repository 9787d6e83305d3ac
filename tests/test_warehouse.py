from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PySparkException

from reachwise.session import run_in_parallel
from reachwise.sources import buckets
from reachwise.sources.scratch import (
    ScratchSlot,
    keeps_only_result,
    materialize,
    scratch_scope,
    shared_folder,
)
from reachwise.sources.warehouse import MissingInputError, Warehouse
from tests.helpers import collect_column


def ids(warehouse, name="numbers"):
    return sorted(collect_column(warehouse.read(name), "id"))


def test_write_modes(spark, warehouse):
    warehouse.write("numbers", spark.range(9), "append")
    warehouse.write("numbers", spark.range(2), "replace")
    warehouse.write("numbers", spark.range(3), "append")
    with pytest.raises(FileExistsError):
        warehouse.write("numbers", spark.range(5), "fail")
    assert ids(warehouse) == [0, 0, 1, 1, 2]
    warehouse.write("others", spark.range(0), "fail")
    assert Warehouse(spark, warehouse.root.path).tables() == ["numbers", "others"]


@pytest.mark.parametrize(
    "columns", [["string(id) AS id"], ["id", "1 AS extra"], ["id AS other"]]
)
def test_append_rejects_schema_mismatch(spark, warehouse, columns):
    warehouse.write("numbers", spark.range(1))
    with pytest.raises(ValueError):
        warehouse.write("numbers", spark.range(1).selectExpr(*columns), "append")


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, mode):
    warehouse.write("numbers", spark.range(2))
    failing_df = spark.range(99).selectExpr(
        "if(id = 98, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(PySparkException):
        warehouse.write("numbers", failing_df, mode)
    assert ids(warehouse) == [0, 1] and warehouse.versions("numbers").superseded() == []
    warehouse.write("numbers", warehouse.read("numbers").selectExpr("id + 5 AS id"))
    assert ids(warehouse) == [5, 6]


def test_cleanup_removes_old_versions_from_current_run_only(spark, warehouse):
    Warehouse(spark, warehouse.root.path).write("numbers", spark.range(1))
    previous_run_path = warehouse.versions("numbers").latest().path
    for size in range(2, 6):
        previous_df = warehouse.read("numbers")
        warehouse.write("numbers", spark.range(size))
        assert previous_df.count() == size - 1
    superseded = warehouse.versions("numbers").superseded()
    assert len(superseded) == 2 and superseded[0] == previous_run_path


def test_read_rejects_missing_tables_and_invalid_names(warehouse):
    assert warehouse.tables() == []
    with pytest.raises(MissingInputError, match="train_data_raw"):
        warehouse.read_stage("train", "raw")
    with pytest.raises(ValueError):
        warehouse.read_stage("validation")
    with pytest.raises(ValueError):
        warehouse.read("../elsewhere")


def test_sql_resolves_stored_tables_without_leaking_temp_views(spark, warehouse):
    warehouse.write("numbers", spark.range(5))
    result_df = warehouse.sql("SELECT id FROM Numbers WHERE id > :least", {"least": 2})
    assert sorted(collect_column(result_df, "id")) == [3, 4]
    for query in [
        "SELECT * FROM numbers JOIN unknown USING (id)",
        "SELEC id FROM numbers",
    ]:
        with pytest.raises(AnalysisException):
            warehouse.sql(query)
    assert not spark.catalog.tableExists("numbers")


def test_sql_ignores_temp_view_with_same_name(spark, warehouse):
    warehouse.write("numbers", spark.range(50).repartition(4))
    spark.range(1).createTempView("numbers")
    query = "WITH odd AS (FROM numbers SELECT * WHERE id % 2 = 1) TABLE odd ORDER BY id DESC; "
    assert collect_column(warehouse.sql(query), "id") == list(range(49, 0, -2))
    assert spark.table("numbers").count() == 1 and spark.catalog.dropTempView("numbers")


def test_manifest_lists_current_versions_for_external_readers(spark, warehouse):
    for mode in ("replace", "replace", "append"):
        Warehouse(spark, warehouse.root.path).write("numbers", spark.range(2), mode)
    table_dir = Path(warehouse.versions("numbers").folder.path)
    replaced, *current = sorted(
        path.name for path in table_dir.iterdir() if path.is_dir()
    )
    assert (table_dir / "_CURRENT").read_text().split() == current
    assert warehouse.superseded() == [str(table_dir / replaced)]


def test_write_divided_creates_all_tables_including_empty_ones(spark, warehouse):
    df = spark.range(5).selectExpr(
        "id", "-id AS minus", "if(id < 2, 'low', 'high') AS side"
    )
    warehouse.write_divided(
        df, "side", {"low": ["id"], "high": ["id", "minus"], "none": ["id"]}
    )
    assert [ids(warehouse, name) for name in ("low", "high", "none")] == [
        [0, 1],
        [2, 3, 4],
        [],
    ]
    assert (
        warehouse.read("low").columns == ["id"]
        and not (warehouse.root / "staging").names()
    )


def test_lookup_prunes_to_one_bucket_per_write_regardless_of_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    df = spark.range(1500).selectExpr("-id AS minus", "nullif(id, 0) AS id")
    warehouse.write("numbers", df, bucket_by="id")
    for size in (400, 50):
        warehouse.write("numbers", df.limit(size), "append")
    full_df = warehouse.read("numbers")
    assert (full_df.columns, full_df.count(), len(full_df.inputFiles())) == (
        df.columns,
        1950,
        21,
    )

    matched_df = warehouse.read_matching(
        "numbers", spark.range(2).selectExpr("int(7) AS id")
    )
    assert matched_df.collect() == [(-7, 7)] * 3 and len(matched_df.inputFiles()) == 3
    assert (
        warehouse.read_matching(
            "numbers", spark.range(1).selectExpr("-99 minus")
        ).count()
        == 2
    )
    assert warehouse.read_matching("numbers", spark.range(0)).isEmpty()
    with pytest.raises(ValueError, match="not bucketed by minus"):
        warehouse.write("numbers", df, "append", bucket_by="minus")


def test_catalog_registers_each_table_once_with_current_rows(spark, warehouse):
    warehouse.write("earlier", spark.range(9))
    catalog_warehouse = Warehouse(spark, warehouse.root.path, database="social")
    for size, mode in [(5, "replace"), (2, "replace"), (1, "append")]:
        catalog_warehouse.write("numbers", spark.range(size), mode)
    assert sorted(collect_column(spark.table("social.numbers"), "id")) == [0, 0, 1]
    catalog_warehouse.write_divided(
        spark.range(3).selectExpr("id", "'numbers' to"), "to", {"numbers": ["id"]}
    )
    catalog_warehouse.publish()
    assert [table.name for table in spark.catalog.listTables("social")] == [
        "earlier",
        "numbers",
    ]
    assert (
        spark.sql(
            "FROM social.earlier JOIN social.numbers USING (id) SELECT id"
        ).count()
        == 3
    )
    with pytest.raises(ValueError, match="no database"):
        warehouse.publish()


def test_scratch_tables_are_deleted_when_replaced_or_out_of_scope(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    intermediate_dfs = []

    @keeps_only_result
    def double_ids(df):
        intermediate_dfs.extend(
            run_in_parallel(spark, [lambda: materialize(df, "trial")])
        )
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    unscoped_df = materialize(spark.range(2), "trial")
    slot = ScratchSlot("trial")
    with scratch_scope():
        first_df = slot.store(double_ids(unscoped_df))
        second_df = slot.store(first_df)
        assert (
            sorted(collect_column(second_df, "id")) == [0, 2]
            and not exists_on_disk(first_df)
            and not exists_on_disk(*intermediate_dfs)
        )
    assert exists_on_disk(unscoped_df) and not exists_on_disk(second_df)


def test_scratch_data_is_stored_in_shared_folder(spark):
    shared_path = urlparse(shared_folder(spark)).path
    assert all(
        shared_path in path
        for path in materialize(spark.range(3), "trial").inputFiles()
    )
    assert Warehouse.scratch(spark).root.path.startswith(f"file:{shared_path}")


def make_stub_session(master, conf):
    """Return a SparkSession stub with only the attributes that `shared_folder` needs."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_except_in_local_mode():
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert shared_folder(make_stub_session("yarn", conf)) == "hdfs:///shared"
    assert shared_folder(make_stub_session("local[2]", conf)) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(make_stub_session(master, {}))
    assert Path(
        urlparse(shared_folder(make_stub_session("local[2]", {}))).path
    ).is_dir()
