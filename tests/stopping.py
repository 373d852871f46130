"""Fault injection that interrupts an incremental table update at each possible crash point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from slotwise.sources import dated

FAILURE_POINTS = [
    "torn staged note",
    "half published",
    "torn published note",
    "after publishing",
]


@contextmanager
def stopped(stop: str) -> Iterator[None]:
    """Make table updates in this context raise ``InterruptedError`` at the given failure point."""
    original_write_note = dated.write_note
    original_replace_dates = dated.replace_dates

    def failing_write_note(spark, path: str, content: object) -> None:
        original_write_note(spark, path, content)
        marker_path = Path(path)
        if stop == f"torn {marker_path.stem} note":
            marker_path.write_bytes(marker_path.read_bytes()[:5])
            raise InterruptedError(stop)
        if stop == "after publishing" and marker_path.stem == "published":
            raise InterruptedError(stop)

    def failing_replace_dates(df, path: str) -> None:
        original_replace_dates(df.limit(1), path)
        raise InterruptedError(stop)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dated, "write_note", failing_write_note)
        if stop == "half published":
            patch.setattr(dated, "replace_dates", failing_replace_dates)
        yield
