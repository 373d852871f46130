"""Named queries over the raw tables, each a function of ``(spark, source, config)``.

``source`` is a folder of Parquet tables, or ``database:NAME``. Queries that write output use a new
folder under ``spark.checkpoint.dir``; to choose the output path, call the job in
:mod:`slotwise.plans` or :mod:`slotwise.streaming` instead.
"""

from datetime import date

from slotwise.config import Config

DEFAULT_CONFIG = Config(today=date(2025, 5, 1), carrier="AAA")
