"""Fault injection for simulating a job failure during a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType

import pytest

from stowline.sources.folders import SUCCESS_MARKER
from stowline.sources.sinks import write_table


@contextmanager
def stop_during_write(module: ModuleType, number: int) -> Iterator[None]:
    """Inject a failure into the module's n-th write and assert that the block raises it.

    The failed write leaves data files but no success marker.
    """
    written_tables = []

    def failing_write(df, output_dir, table_name):
        written_df = write_table(df, output_dir, table_name)
        written_tables.append(table_name)
        if len(written_tables) == number:
            Path(output_dir, table_name, SUCCESS_MARKER).unlink()
            raise RuntimeError("made-up power cut")
        return written_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "write_table", failing_write)
        with pytest.raises(Exception, match="made-up power cut"):
            yield
