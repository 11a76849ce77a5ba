"""Fault injection: crash a job after it writes its state but before it writes its output table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ordermill.sources.partitioned import PartitionedTable


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(table: PartitionedTable, step: str) -> Iterator[None]:
    """Make the table's `stage` or `publish` step fail in the block; helper tables are unaffected."""

    def raise_crash(*_):
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, step, raise_crash)
        yield
