"""Tests for reading raw tables in any layout, stored tables, and the shared scratch folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from slotwise.queries import catalog, monitoring, streams, traffic
from slotwise.session import run_concurrently
from slotwise.sources.files import exists
from slotwise.sources.raw import read_log, read_sources, get_source_fingerprint
from slotwise.sources.schemas import RAW_SCHEMAS
from slotwise.sources.scratch import (
    materialize,
    scratch_scope,
    ensure_checkpoint_folder,
)
from slotwise.sources.tables import TableFolder
from tests.building import (
    make_campaign,
    day,
    make_event,
    make_simple_catalog,
    write_source,
)
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def source(tmp_path) -> str:
    events = [make_event(day(offset)) for offset in range(-3, 3)]
    tables = make_simple_catalog([make_campaign(1)], [(1, 20.0, None)])
    return write_source(tmp_path / "raw", ad_events=events, **tables)


def test_log_partitioned_by_upload_date_uses_partition_pruning(spark, source, tmp_path):
    partitioned_source = str(tmp_path / "partitioned")
    read_log(spark, source).write.partitionBy("dt").parquet(
        f"{partitioned_source}/ad_events.parquet"
    )
    plan = (
        traffic.zone_daily(spark, partitioned_source)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "20250501" in plan.split("PartitionFilters: [")[1].split("]")[0]
    for query in (
        traffic.scoped_events,
        traffic.zone_daily,
        streams.stream_event_ingest,
    ):
        assert_matches_sql(query(spark, partitioned_source), source, query.__name__)


def test_database_source_accepts_string_date_columns(spark, source):
    raw_tables = read_sources(spark, source)
    for name in RAW_SCHEMAS:
        raw_tables[name].createOrReplaceGlobalTempView(name)
    string_columns = {
        "start_date": col("start_date").cast("string"),
        "created": lit("not a date"),
    }
    raw_tables["campaigns"].withColumns(string_columns).createOrReplaceGlobalTempView(
        "campaigns"
    )
    for query in (catalog.campaigns_cleaned, monitoring.campaign_pacing):
        assert_matches_sql(query(spark, "database:global_temp"), source, query.__name__)


def test_source_fingerprint_changes_only_when_files_change(spark, tmp_path):
    source = write_source(tmp_path / "odd name %20", ad_events=[make_event()])
    original_fingerprint = get_source_fingerprint(spark, source)
    assert get_source_fingerprint(spark, source) == original_fingerprint
    write_source(Path(source), ad_events=[make_event(zone_id=2)])
    assert get_source_fingerprint(spark, source) != original_fingerprint


def test_reading_table_without_success_marker_raises(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    folder.write("numbers", spark.range(3))
    Path(tmp_path, "numbers", "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="half-written"):
        folder.read("numbers")


def test_reads_single_external_csv_file_with_schema(spark, tmp_path):
    lines = [
        "id,name,day",
        '12.0,"Comma, ""quote""",2025-05-01',
        "9223372036854775807,,",
        "",
    ]
    Path(tmp_path, "rows.csv").write_bytes("\r\n".join(lines).encode())
    df = TableFolder(spark, str(tmp_path), "csv").read(
        "rows", "id bigint, name string, day date"
    )
    assert_same_rows(
        df.collect(), [(12, 'Comma, "quote"', day(0)), (2**63 - 1, None, None)]
    )


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "earlier")
    with pytest.raises(InterruptedError), scratch_scope(spark, "block"):
        (inner_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inner")
        )
        raise InterruptedError
    assert not any(exists(spark, path) for path in inner_df.inputFiles())
    assert outer_df.count() == materialize(outer_df, "later").count() == 3


def test_cluster_without_shared_checkpoint_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf=conf))


@pytest.mark.parametrize(
    ("master", "warehouse"), [("local[2]", "file:/w"), ("yarn", "hdfs:/w")]
)
def test_checkpoint_folder_falls_back_to_shared_warehouse(master, warehouse):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse}
    )
    assert ensure_checkpoint_folder(session) == f"{warehouse}/slotwise-scratch"
