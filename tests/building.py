"""Helpers for building small test tables. All names and codes are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slotwise.functions.dates import format_day
from slotwise.queries import DEFAULT_CONFIG
from slotwise.session import run_concurrently
from slotwise.sources.schemas import RAW_SCHEMAS

CONFIG = DEFAULT_CONFIG
TODAY = CONFIG.today

# For tests of job handoff and resumption, where model quality is irrelevant.
SMALL_MODEL_CONFIG = replace(
    CONFIG,
    capacity_model=replace(CONFIG.capacity_model, max_trees=2),
    completion_model=replace(CONFIG.completion_model, max_trees=2),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``TODAY``."""
    return TODAY + timedelta(days=offset)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from sequences in column order, or dicts (missing columns are null)."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_source(folder: Path, **tables: list) -> str:
    """Write all ten raw tables; those not given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_event(event_date: date = TODAY, **overrides: object) -> dict:
    """Build an impression event for campaign 1 in zone 1, uploaded on the event date."""
    return {
        "dt": format_day(event_date),
        "event_timestamp": f"{format_day(event_date)}120000",
        "event_type": "i",
        "advertiser_is_test": 0,
        "icao_airline": "AAA",
        "tail_number": "T1",
        "campaign_id": 1,
        "zone_id": 1,
        "campaign_name": "Spring",
        "zone_name": "Home_1",
        "campaign_revenue_type": "paid",
        "campaign_goal_type": "consideration",
        "campaign_type": "banner",
        **overrides,
    }


def make_campaign(campaign_id: int, **overrides: object) -> dict:
    """Build an approved paid banner campaign for advertiser 1, halfway through its 20-day run."""
    return {
        "id": campaign_id,
        "advertiser_id": 1,
        "name": f"Campaign {campaign_id}",
        "start_date": day(-10),
        "end_date": day(10),
        "revenue_type": "Paid",
        "goal_type": "Consideration",
        "type": "banner",
        "workflow_status": "approved",
        **overrides,
    }


def make_simple_catalog(
    campaigns: list[dict], plans: Iterable[Sequence] = ()
) -> dict[str, list]:
    """Build catalog tables in which each campaign books zone 1 through one ad group."""
    campaign_ids = [row["id"] for row in campaigns]
    return {
        "campaigns": campaigns,
        "advertisers": [(1, "Advertiser", 0, "20250101")],
        "campaign_settings": list(plans),
        "zones": [{"id": 1, "name": "Home_1"}],
        "adgroups": [(campaign_id, campaign_id) for campaign_id in campaign_ids],
        "adgroup_include_zones": [(campaign_id, 1) for campaign_id in campaign_ids],
    }


def run_named_actions(
    spark: SparkSession, actions: Mapping[Hashable, Callable]
) -> dict:
    """Run actions concurrently, since jobs on tiny tables mostly wait, and return results by name."""
    return dict(zip(actions, run_concurrently(spark, *actions.values()), strict=True))


def index_by_key(rows: DataFrame | Iterable, *keys: str) -> dict:
    """Index rows by a unique key: a scalar for one column, a tuple for a composite key."""
    rows = rows.collect() if isinstance(rows, DataFrame) else list(rows)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} do not identify a row"
    return rows_by_key
