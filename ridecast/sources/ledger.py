"""Load tracking for tables that are partitioned by time rather than by load.

A new load is append-only. A rerun, whether a correction or a retry after a failure, first deletes the
rows from the previous attempt. Detecting a rerun takes one file lookup, regardless of the history size.
"""

from collections.abc import Collection
from urllib.parse import quote

from pyspark.sql.functions import col

from ridecast.sources.files import Folder
from ridecast.sources.warehouse import TableSpec, Warehouse


class LoadLedger:
    """Tracks the loads into a set of tables that have a ``load_key`` column."""

    def __init__(self, warehouse: Warehouse, *specs: TableSpec):
        self._warehouse, self._specs = warehouse, specs
        self._name = f"{specs[0].name}_loads"

    def has_begun(self, load_key: str) -> bool:
        return (self._markers() / quote(load_key, safe="")).exists()

    def note(self, load_keys: Collection[str]) -> None:
        marker_dir = self._markers()
        for key in load_keys:
            marker_dir.touch(quote(key, safe=""))

    def begin(self, load_keys: Collection[str]) -> None:
        """Delete rows from previous attempts of these loads and mark them as started. Call before appending."""
        if rerun_keys := [key for key in load_keys if self.has_begun(key)]:
            for spec in self._specs:
                self._warehouse.table(spec).delete_where(
                    col("load_key").isin(rerun_keys)
                )
        self.note(load_keys)

    def start_over(self) -> None:
        """Reset the load history. Call only after the loaded rows have been deleted."""
        self._warehouse.reserve_numbers(self._name, 1)

    def _markers(self) -> Folder:
        return (
            self._warehouse.folder
            / f"_{self._name}"
            / str(self._warehouse.next_number(self._name))
        )
