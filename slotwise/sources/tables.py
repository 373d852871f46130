"""I/O for directories of named tables, stored as Parquet or CSV with a header row."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DecimalType, IntegralType, StructType

from slotwise.session import run_concurrently
from slotwise.sources.files import glob_exists, exists, join_path

FORMATS = ("parquet", "csv")

# RFC 4180 quoting: embedded quotes are doubled and backslashes are treated as literals.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_WRITE_OPTIONS = {
    "parquet": _SUCCESS_MARKER_OPTIONS,
    "csv": {
        **_SUCCESS_MARKER_OPTIONS,
        **_CSV_DIALECT,
        "emptyValue": "",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
}


@dataclass(frozen=True)
class TableFolder:
    """A directory with one subdirectory per table."""

    spark: SparkSession
    path: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown table format {self.format!r}; use one of {FORMATS}"
            )

    def has(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker and data files in this format."""
        marker_path, data_glob = (
            join_path(self.path, name, part)
            for part in ("_SUCCESS", f"*.{self.format}")
        )
        return exists(self.spark, marker_path) and glob_exists(self.spark, data_glob)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Without a ``schema``, all CSV columns are read as strings.

        If a CSV table has no subdirectory and ``schema`` is given, fall back to a single
        ``NAME.csv`` file written by an external tool.
        """
        path = join_path(self.path, name)
        if self.has(name):
            return self.spark.read.load(
                path, self.format, schema, **_READ_OPTIONS[self.format]
            )
        allow_single_file = (
            self.format == "csv" and schema and not exists(self.spark, path)
        )
        if allow_single_file and exists(self.spark, f"{path}.csv"):
            return _read_csv_file(self.spark, f"{path}.csv", _as_struct(schema))
        raise FileNotFoundError(
            f"the {self.format} table {path} is missing or half-written"
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, even if ``df`` is empty, and read it back."""
        df.write.save(
            join_path(self.path, name),
            self.format,
            "overwrite",
            **_WRITE_OPTIONS[self.format],
        )
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently and read them back."""
        write_actions = (partial(self.write, name, df) for name, df in tables.items())
        return dict(
            zip(tables, run_concurrently(self.spark, *write_actions), strict=True)
        )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame from literals, evaluated without a Python worker."""
    struct_type = _as_struct(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    records_col = from_json(lit(records_json), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(inline(records_col))


def _read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, accepting any line ending and integers formatted like ``12.0``.

    pandas uses that format for integer columns that contain nulls.
    """
    read_schema = StructType()
    for field in schema:
        is_integer = isinstance(field.dataType, IntegralType)
        read_schema.add(field.name, DecimalType(19) if is_integer else field.dataType)
    options = {
        key: value for key, value in _READ_OPTIONS["csv"].items() if key != "lineSep"
    }
    return spark.read.load(path, "csv", read_schema, **options).to(schema)


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
