"""Write small job reports as tables alongside the job output, and log them."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from slotwise.sources.tables import TableFolder

logger = logging.getLogger("slotwise")

_MAX_LOGGED_ROWS = 100


def publish_reports(
    folder: TableFolder, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write and log small report tables, and return the stored tables by name."""
    stored_reports = folder.write_all(reports)
    for name, report in stored_reports.items():
        log_report(name, report)
    return stored_reports


def log_report(name: str, report: DataFrame) -> None:
    """Log a small report table. The DataFrame is evaluated only if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s\n%s", name, _format_table(report))


def _format_table(report: DataFrame) -> str:
    rows = [
        [_format_cell(value) for value in row] for row in report.take(_MAX_LOGGED_ROWS)
    ]
    lines = [report.columns, *rows]
    widths = [max(map(len, column)) for column in zip(*lines, strict=True)]
    return "\n".join(
        "  "
        + "  ".join(cell.rjust(width) for cell, width in zip(line, widths, strict=True))
        for line in lines
    )


def _format_cell(value: object) -> str:
    if isinstance(value, list):
        return ", ".join(map(_format_cell, value))
    if isinstance(value, float):
        return f"{value:.4f}"
    return "-" if value is None else str(value)
