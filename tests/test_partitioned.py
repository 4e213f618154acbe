from itertools import count
from pathlib import Path

from feedlake.sources.partitioned import PartitionedTable
from tests.building import data_files
from tests.comparing import assert_same_rows
from tests.crashing import InjectedCrash, crash_at_rename


def make_table(location):
    return PartitionedTable(
        location, "area int, part int, note string", ["area", "part"]
    )


def rows(spark, note, *folders):
    values = ", ".join(f"({area}, {part}, '{note}')" for area, part in folders)
    return spark.sql(f"VALUES {values} AS notes(area, part, note)")


def backup_files(location):
    return {
        path.name for path in Path(location.path).glob("_rewrites/*/old/*/*/part-*")
    }


def test_add_skips_existing_partitions(spark, folder):
    table = make_table(folder)
    table.add(rows(spark, "old", (1, 1)))
    added = table.add(rows(spark, "new", (1, 1), (1, 2), (2, 1)))
    assert (
        added == table.folders() == ["area=1/part=1", "area=1/part=2", "area=2/part=1"]
    )
    assert_same_rows(table.read(), [(1, 1, "old"), (1, 2, "new"), (2, 1, "new")])
    assert folder.glob("_*") == []


def test_replace_keeps_backups_only_for_partitions_with_files_from_other_writers(
    spark, folder
):
    make_table(folder).replace(rows(spark, "earlier run", (1, 1)))
    previous_run_files = {Path(name).name for name in data_files(folder)}
    table = make_table(folder)
    for note in ("first", "second", "third"):
        table.replace(rows(spark, note, (1, 1)))
    assert backup_files(folder) == previous_run_files

    make_table(folder).append(rows(spark, "another writer", (1, 1)))
    multi_writer_files = {Path(name).name for name in data_files(folder)}
    table.replace(rows(spark, "last", (1, 1)))
    assert backup_files(folder) == previous_run_files | multi_writer_files
    assert_same_rows(table.read(), [(1, 1, "last")])


def test_replace_is_atomic_after_crash_recovery(spark, folder):
    rows_before = [(1, 1, "old"), (1, 2, "old"), (2, 1, "old")]
    rows_after = [(1, 1, "new"), (1, 2, "old"), (1, 3, "new"), (3, 1, "new")]
    for n_renames in count():
        table = make_table(folder / str(n_renames))
        table.append(rows(spark, "old", (1, 1), (1, 2), (2, 1)))
        try:
            with crash_at_rename(n_renames):
                table.replace(
                    rows(spark, "new", (1, 1), (1, 3), (3, 1)), drop=["area=2/part=1"]
                )
            break
        except InjectedCrash:
            make_table(table.root).recover()
            assert_same_rows(table.read(), rows_after if n_renames else rows_before)
    assert_same_rows(table.read(), rows_after)
    assert n_renames == 7


def test_copy_in_shuffles_only_when_input_is_not_clustered_by_partition(spark, folder):
    for name, area_expr, n_files in (
        ("ordered", "id div 20", 16),
        ("scattered", "id % 8", 8),
    ):
        source_df = spark.range(0, 160, 1, 16).selectExpr(
            f"int({area_expr}) area", "1 part", "'' note"
        )
        table = make_table(folder / name)
        table.copy_in(source_df)
        assert_same_rows(table.read(), source_df)
        assert len(data_files(table.root)) == n_files
