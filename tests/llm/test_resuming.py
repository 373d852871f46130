"""Test pipeline checkpointing and resumption using stub stages."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from slotwise.sources.scratch import get_application_folder, materialize
from tests.building import make_arrow_table


class StubPipeline:
    """Three stub stages that each append their name to the text and materialize a scratch table."""

    def __init__(self) -> None:
        self.started, self.failing = "", None
        self.listed = [(name, partial(self._append, name)) for name in "abc"]

    def _append(self, name: str, spark, docs, source: str):
        self.started += name
        if name == self.failing:
            raise InterruptedError(name)
        return materialize(
            docs.withColumn("text", concat("text", lit(name))), "appended"
        )


@pytest.fixture
def stages(monkeypatch) -> StubPipeline:
    pipeline = StubPipeline()
    monkeypatch.setattr(corpus_pipeline, "STAGES", pipeline.listed)
    return pipeline


def write_corpus(output_dir: Path, text: str) -> str:
    pq.write_table(
        make_arrow_table("text string", [(text,)]), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", []),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_run_cleans_up_stage_scratch_tables(spark, stages, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, "-")).first().text == "-abc"
    )
    assert not list(Path(get_application_folder(spark)).rglob("appended-*"))


def test_resume_reruns_only_incomplete_corrupt_or_stale_stages(spark, stages, tmp_path):
    def resume_pipeline() -> tuple[str, str]:
        stages.started = ""
        return (
            corpus_pipeline.run_with_checkpoints(spark, source, str(checkpoint_dir))
            .first()
            .text,
            stages.started,
        )

    source = write_corpus(tmp_path, "-")
    checkpoint_dir = tmp_path / "workspace"
    stages.failing = "b"
    with pytest.raises(InterruptedError):
        resume_pipeline()
    stages.failing = None
    assert resume_pipeline() == ("-abc", "bc")
    assert resume_pipeline() == ("-abc", "")

    next(checkpoint_dir.glob("b-*/_SUCCESS")).unlink()
    assert resume_pipeline() == ("-abc", "bc")

    write_corpus(tmp_path, "changed-")
    assert resume_pipeline() == ("changed-abc", "abc")
