"""Crash-safe writes to partitioned tables.

Spark's built-in overwrite deletes a partition before its replacement is in place. This module
stages new partitions and renames them into place, and never deletes files from an earlier run.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.session import setting, small_tasks
from feedlake.sources.files import Location, TempFolder
from feedlake.sources.tables import read_written

logger = logging.getLogger(__name__)

_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def parse_partition_value(path: str, column: str) -> str:
    """What a partition's name, such as 'world_id=1/date=2024-03-10', says of one column."""
    return dict(segment.split("=") for segment in path.split("/") if "=" in segment)[
        column
    ]


class PartitionedTable:
    """A table at `root` with the schema `columns`, partitioned by `partitions`.

    Files are sorted by `order` and written with the format-specific writer `options`.
    """

    def __init__(
        self,
        root: Location,
        columns: str | StructType,
        partitions: Sequence[str],
        order: Sequence[str] = (),
        file_format: str = "parquet",
        **options: str,
    ):
        self.root = root
        self._columns = columns
        self._partitions = list(partitions)
        self._sort_keys = list(dict.fromkeys([*partitions, *order]))
        self._format = file_format
        self._options = options
        self._rewrites = root / "_rewrites"
        self._own_files: set[str] = set()

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the table. If `folders` is given, only those partitions are listed and read."""
        return read_written(self.root, self._columns, folders, self._format)

    def folders(self, **partition_values: object) -> list[str]:
        """The names of the stored partitions, such as 'world_id=1/date=2024-03-10'.

        With `values` for some partition columns, the other folders are not even listed.
        """
        segments = (
            f"{name}={partition_values.get(name, '*')}" for name in self._partitions
        )
        return self.root.glob("/".join(segments))

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append `df` as new files. Set `clustered` if it is already partitioned for writing."""
        self._write(df, self.root, clustered)

    def copy_in(self, source_df: DataFrame) -> None:
        """Append a stored table's rows, shuffling only if needed to avoid many small files."""
        partition_key = F.struct(*self._partitions)
        task_id = F.spark_partition_id()
        output_files = source_df.select(
            partition_key.alias("folder"), task_id.alias("task")
        ).distinct()
        has_few_files = F.count("*") <= 2 * (
            F.count_distinct("folder") + F.count_distinct("task")
        )
        with small_tasks(source_df.sparkSession):
            self.append(source_df, clustered=output_files.agg(has_few_files).first()[0])

    def add(self, df: DataFrame, clustered: bool = False) -> list[str]:
        """Write whole partitions, skipping existing ones, and return all partition paths in `df`.

        Each partition is written atomically, and retrying after a crash is idempotent.
        """
        with TempFolder(self.root, "_incoming") as staging_dir:
            self._write(df, staging_dir, clustered)
            files = self._files_in(staging_dir)
            self._move_in(staging_dir)
        self._own_files |= files
        return sorted({file.rpartition("/")[0] for file in files})

    def replace(
        self, df: DataFrame, drop: Collection[str] = (), clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in `df` and drop those listed in `drop`.

        A manifest of the swap is written before any rename. A job that fails before then leaves
        the table unchanged; one that fails later is rolled forward by `recover`. Only one job may
        replace partitions at a time.

        Superseded partitions are kept under `_rewrites`, which Spark's readers ignore, to allow a
        rollback. They are deleted only if an earlier `replace` on this instance wrote all their
        files, as happens on each streaming trigger.
        """
        rewrite_dir = self._begin_rewrite()
        self._write(df, rewrite_dir / "new", clustered)
        self._finish_rewrite(rewrite_dir, drop)

    @contextmanager
    def replacing(self, df: DataFrame, drop: Collection[str] = ()) -> Iterator[None]:
        """Like `replace`, but defer the swap so the `with` block can still read the old partitions.

        If the block raises, the table is left unchanged.
        """
        rewrite_dir = self._begin_rewrite()
        self._write(df, rewrite_dir / "new", clustered=False)
        try:
            yield
        except Exception:
            rewrite_dir.remove()
            raise
        self._finish_rewrite(rewrite_dir, drop)

    def retire(self, folders: Collection[str]) -> None:
        """Drop the given partitions from the table, with the same guarantees as `replace`."""
        if folders:
            self._finish_rewrite(self._begin_rewrite(), folders)

    def recover(self) -> None:
        """Roll forward any interrupted `replace`. Jobs call this before reading the table."""
        for manifest_path in self._rewrites.glob("*/pending.json"):
            rewrite_dir = self._rewrites / manifest_path.partition("/")[0]
            logger.warning("completing the interrupted rewrite %s", rewrite_dir)
            self._swap(rewrite_dir)

    def _begin_rewrite(self) -> TempFolder:
        self.recover()
        return TempFolder(self._rewrites, datetime.now(UTC).strftime("%Y%m%dT%H%M%S"))

    def _finish_rewrite(self, rewrite_dir: TempFolder, drop: Collection[str]) -> None:
        new_files = self._files_in(rewrite_dir / "new")
        affected_partitions = {file.rpartition("/")[0] for file in new_files}.union(
            drop
        )
        existing_partitions = [
            path for path in sorted(affected_partitions) if (self.root / path).exists()
        ]
        (rewrite_dir / "pending.json").write_json(existing_partitions)
        self._swap(rewrite_dir)

        superseded_files = self._files_in(rewrite_dir / "old")
        if superseded_files <= self._own_files:
            rewrite_dir.remove()
        self._own_files = (self._own_files - superseded_files) | new_files

    def _swap(self, rewrite_dir: Location) -> None:
        backup_dir = rewrite_dir / "old"
        staging_dir = rewrite_dir / "new"
        for partition in (rewrite_dir / "pending.json").read_json():
            if not (backup_dir / partition).exists():
                (self.root / partition).move_to(backup_dir / partition)
            if (staging_dir / partition).exists():
                (staging_dir / partition).move_to(self.root / partition)
        self._move_in(staging_dir)
        (rewrite_dir / "pending.json").move_to(rewrite_dir / "done.json")

    def _move_in(self, staging_dir: Location) -> None:
        for partition in staging_dir.glob(self._pattern(1)):
            (staging_dir / partition).merge_into(
                self.root / partition, len(self._partitions) - 1
            )

    def _pattern(self, depth: int | None = None) -> str:
        return "/".join(f"{name}=*" for name in self._partitions[:depth])

    def _files_in(self, base_dir: Location) -> set[str]:
        return set(base_dir.glob(f"{self._pattern()}/*"))

    def _write(self, rows: DataFrame, target: Location, clustered: bool) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        clustered_df = rows if clustered else rows.hint("rebalance", *self._partitions)
        writer = clustered_df.sortWithinPartitions(*self._sort_keys).write
        # AQE coalesces shuffle partitions by size alone, ignoring the cost of creating each file.
        # A low minimum size stops one task writing many small partitions while other cores idle.
        with small_tasks(rows.sparkSession), setting(
            rows.sparkSession, _MIN_PARTITION_SIZE_KEY, "1k"
        ):
            writer.save(
                target.path, self._format, "append", self._partitions, **self._options
            )
