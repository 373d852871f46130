"""Utilities for distributing this package to Spark executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from slotwise.sources.files import join_path, resolve_hadoop_path
from slotwise.sources.scratch import get_application_folder

_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the package importable in tasks, even if it is not installed on the executors.

    Do nothing if it was imported from an archive, since spark-submit has already distributed it.
    """
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    with _shipping_lock:
        if app_id in _shipped_to or not package_dir.is_dir():
            return
        zip_path = join_path(
            get_application_folder(spark), f"{package_dir.name}-{app_id}.zip"
        )
        fs, hadoop_path = resolve_hadoop_path(spark, zip_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(_zip_package(package_dir))
        finally:
            stream.close()
        spark.sparkContext.addPyFile(fs.makeQualified(hadoop_path).toUri().toString())
        _shipped_to.add(app_id)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for py_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                py_file.relative_to(package_dir.parent).as_posix(), py_file.read_bytes()
            )
    return buffer.getvalue()
