"""Base class for batch and streaming jobs that incrementally maintain a stored table."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from ordermill import scratch
from ordermill.session import run_concurrently
from ordermill.sources import files
from ordermill.sources.partitioned import KeyedTable, TableMetadata, PartitionedTable
from ordermill.sources.warehouse import Warehouse


class TableUpdate(NamedTuple):
    """Replaces the table rows matching `keys` with `rows`; a full overwrite if `keys` is None."""

    table: PartitionedTable
    keys: DataFrame | None
    rows: DataFrame


class IncrementalTable(ABC):
    """A stored table and its helper tables, updated in batches by a single writer.

    Two guarantees make the job safe to interrupt at any point. First, a batch stages all table
    updates and records them in a write-ahead journal before publishing any, so on restart it is
    either completed or has no effect. Second, applying a change is idempotent.

    `marks` holds any JSON-serializable job state to checkpoint with each batch.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: Sequence[str] = ()):
        self.spark = warehouse.spark
        self.stored = warehouse.table(name)
        self.table: PartitionedTable = KeyedTable(self.spark, self.stored.folder, key)
        self.marks: dict[str, Any] = {}
        self._helpers: dict[str, tuple[KeyedTable, Callable[[], DataFrame]]] = {}
        self._entry_no = 0

    @abstractmethod
    def starting_rows(self) -> DataFrame:
        """Return the table's initial rows, before any batch is applied."""

    @abstractmethod
    def revise(self, *changes: Any) -> list[TableUpdate]:
        """Compute the updates for a batch, at most one per table."""

    def helper(
        self,
        name: str,
        key: Sequence[str],
        build_initial_df: Callable[[], DataFrame],
        table_cls: type[KeyedTable] = KeyedTable,
    ) -> KeyedTable:
        """Register a helper table for job state. `build_initial_df` must return materialized rows."""
        table = table_cls(self.spark, self.stored.state_folder(name), key)
        self._helpers[name] = table, build_initial_df
        return table

    def start(self) -> None:
        """Recover an interrupted batch, or initialize all tables on the first run.

        A table without a journal, such as one just overwritten by a refresh, is rebuilt because
        it may not match the job's initial state.
        """
        if not self._load():
            with scratch.scope(self.spark):
                self._create()
        elif any(
            table.layout.staged or table.layout.emptied
            for table in self._tables().values()
        ):
            self._publish()

    def apply(self, *changes: Any) -> None:
        """Apply one batch of changes to the table."""
        self.start()
        with scratch.scope(self.spark):
            self._commit(self.revise(*changes))
        tables_to_rebucket = [
            table for table in self._tables().values() if table.grow()
        ]
        self._commit(
            [TableUpdate(table, None, table.read()) for table in tables_to_rebucket]
        )

    def current(self) -> DataFrame:
        """Read the currently published table."""
        return self.stored.read()

    def _tables(self) -> dict[str, PartitionedTable]:
        return {"table": self.table} | {
            name: table for name, (table, _) in self._helpers.items()
        }

    def _create(self) -> None:
        def create_helper(
            table: KeyedTable, build_initial_df: Callable[[], DataFrame]
        ) -> None:
            table.create(build_initial_df())

        # Create the main table first, since the helper tables are stored inside its directory.
        self._create_table()
        run_concurrently(
            self.spark,
            *[partial(create_helper, *spec) for spec in self._helpers.values()],
        )
        self.marks = {}
        self._save()

    def _create_table(self) -> None:
        self.table.create(scratch.materialize(self.starting_rows()))

    def _commit(self, updates: list[TableUpdate]) -> None:
        if updates:
            run_concurrently(
                self.spark, *[partial(table.stage, *args) for table, *args in updates]
            )
            self._save()
            self._publish()

    def _publish(self) -> None:
        run_concurrently(
            self.spark, *[table.publish for table in self._tables().values()]
        )
        self._save()

    def _save(self) -> None:
        """Write the next journal entry, alternating between two files so one is always intact."""
        self._entry_no += 1
        entry = {
            "entry_no": self._entry_no,
            "marks": self.marks,
            "layouts": {
                name: asdict(table.layout) for name, table in self._tables().items()
            },
        }
        path = self.stored.state_folder(f"journal-{self._entry_no % 2}.json")
        files.write_text(self.spark, path, json.dumps(entry))

    def _load(self) -> bool:
        """Restore state from the latest journal entry. Return False if there is none."""
        paths = files.glob_paths(self.spark, self.stored.state_folder("journal-?.json"))
        if not paths:
            return False
        entries = [json.loads(files.read_text(self.spark, path)) for path in paths]
        latest_entry = max(entries, key=lambda entry: entry["entry_no"])
        if latest_entry["layouts"].keys() != self._tables().keys():
            raise ValueError(
                f"another job keeps {self.stored.folder}; refresh it to hand it over"
            )
        self._entry_no, self.marks = latest_entry["entry_no"], latest_entry["marks"]
        for name, table in self._tables().items():
            table.layout = TableMetadata(**latest_entry["layouts"][name])
        return True
