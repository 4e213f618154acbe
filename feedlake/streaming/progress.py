"""Streaming job state that persists between steps and across restarts."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedlake.sources.files import Location, TempFolder
from feedlake.sources.tables import empty_dataframe, read_written


class ProgressStore:
    """Stores the values and tables of the last committed step in `folder`.

    Each step writes its tables to its own subfolder and commits by writing a marker file. After a
    crash, the job therefore recovers the complete state of the last committed step.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        self._last: Location | None = None
        self.values: dict[str, Any] = {}
        markers = folder.glob("*/finished.json")
        if markers:
            self._last = folder / markers[-1].partition("/")[0]
            self.values = (folder / markers[-1]).read_json()

    @property
    def next_step(self) -> int:
        return self.values.get("step", 0) + 1

    def table(self, name: str, columns: str | StructType) -> DataFrame:
        """Read a table from the last committed step, or return an empty DataFrame if missing."""
        if self._last is None:
            return empty_dataframe(self._folder.spark, columns)
        return read_written(self._last / name, columns)

    def begin_step(self) -> TempFolder:
        """Return a new folder for the next step's tables."""
        return TempFolder(self._folder, f"{self.next_step:012d}")

    def finish_step(self, step_folder: TempFolder, **values: Any) -> None:
        """Commit `step_folder` and the updated `values` as the job's current state."""
        updated = {**self.values, **values, "step": self.next_step}
        (step_folder / "finished.json").write_json(updated)
        if isinstance(self._last, TempFolder):
            self._last.remove()
        self._last, self.values = step_folder, updated
