from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from feedlake.plans.compaction import compact_day
from feedlake.session import TUNING, run_concurrently, setting, apply_default_tuning
from feedlake.sources.files import TempFolder
from feedlake.sources.scratch import materialize, create_scratch_folder


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_local_mode_falls_back_to_warehouse_dir(spark, monkeypatch):
    session = spark.newSession()
    warehouse_conf = {
        "spark.sql.warehouse.dir": spark.conf.get("spark.sql.warehouse.dir")
    }
    monkeypatch.setattr(session, "conf", warehouse_conf)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    assert create_scratch_folder(session, "rows").path.startswith(
        *warehouse_conf.values()
    )


def test_query_leaves_session_config_unchanged(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    compact_day(session, awkward_dir).collect()
    assert session.conf.getAll == original_conf


def test_temp_folder_does_not_delete_outside_its_path(folder):
    (folder / "kept.json").write_json({"é": 1})
    with TempFolder(folder, "work") as temp_folder:
        (temp_folder / "gone.json").write_json(2)
        with pytest.raises(ValueError, match="does not lie within"):
            temp_folder.remove_part("../kept.json")
    assert folder.glob("*") == ["kept.json"]
    assert (folder / "kept.json").read_json() == {"é": 1}


def test_move_raises_if_destination_exists(folder):
    (folder / "a.json").write_json(1)
    (folder / "b.json").write_json(2)
    with pytest.raises(FileExistsError):
        (folder / "a.json").move_to(folder / "b.json")


def test_config_is_restored_after_concurrent_overrides(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    original_value = spark.conf.get(key)

    def count_with_override():
        with setting(spark, key, "1k"):
            return spark.range(5).count()

    assert run_concurrently(spark, [count_with_override] * 12) == [5] * 12
    assert spark.conf.get(key) == original_value


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    original_value = spark.conf.get(key, None)
    with ExitStack() as first_override:
        first_override.enter_context(setting(spark, key, "2m"))
        with setting(spark, key, "1m"):
            first_override.close()
            assert spark.conf.get(key) == "1m"
    assert spark.conf.get(key, None) == original_value


def test_default_tuning_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.maxFields", "77")
    settings = {key: apply_default_tuning(session).conf.get(key) for key in TUNING}
    assert settings == TUNING | {"spark.sql.codegen.maxFields": "77"}
