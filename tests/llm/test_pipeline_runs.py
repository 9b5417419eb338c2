"""Tests for pipeline scratch cleanup and checkpoint recovery, using three stub stages."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from tests.support import column
from watchfloor.sources.scratch import materialize

STAGE_NAMES = ["first", "second", "third"]


class RecordingStages:
    """Stub stages that each drop one id via a scratch table and record their runs and file reads."""

    def __init__(self):
        self.ran = []
        self.files_read = []
        self.failing = None

    def named(self, name):
        def run_stage(spark, docs, sf_dir):
            scratch_df = materialize(
                docs.filter(col("doc_id") > STAGE_NAMES.index(name)), "working"
            )
            self.ran.append(name)
            self.files_read += docs.inputFiles() + scratch_df.inputFiles()
            failure_check = assert_true(
                col("doc_id").isNull() | lit(name != self.failing)
            )
            return scratch_df.filter(failure_check.isNull())

        return name, run_stage


def write_inputs(folder, row_count):
    for table in ("documents", "labels"):
        pq.write_table(
            pa.table({"doc_id": range(row_count)}), Path(folder, f"{table}.parquet")
        )


@pytest.fixture
def stages(monkeypatch):
    recorder = RecordingStages()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(recorder.named, STAGE_NAMES))
    )
    return recorder


@pytest.fixture
def inputs(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("inputs"))
    write_inputs(folder, 5)
    return folder


@pytest.fixture
def resume(spark, stages, inputs, tmp_path):
    """Provide a resumable pipeline runner that returns the executed stage names and output ids."""

    def run_pipeline():
        stages.ran.clear()
        last_checkpoint = corpus_pipeline.run_resumable(spark, inputs, str(tmp_path))[
            -1
        ]
        ids = column(spark.read.parquet(last_checkpoint.folder), "doc_id", "doc_id")
        assert last_checkpoint.rows == len(ids)
        return stages.ran, ids

    return run_pipeline


def test_run_deletes_intermediate_files(spark, stages, inputs):
    assert column(corpus_pipeline.run(spark, inputs), "doc_id", "doc_id") == [3, 4]
    paths = [Path.from_uri(uri) for uri in stages.files_read]
    assert len(paths) >= 2 * len(STAGE_NAMES)
    assert [path for path in paths if path.exists()] == [
        Path(inputs, "documents.parquet")
    ]


def test_resumes_from_failed_stage(stages, resume):
    stages.failing = "second"
    with pytest.raises(SparkRuntimeException):
        resume()
    stages.failing = None
    assert resume() == (STAGE_NAMES[1:], [3, 4])
    assert resume() == ([], [3, 4])


def test_truncated_marker_reruns_its_stage_and_downstream_stages(resume, tmp_path):
    resume()
    marker = tmp_path / "second.json"
    marker.write_text(marker.read_text()[:20])
    assert resume() == (STAGE_NAMES[1:], [3, 4])


def test_changed_input_reruns_all_stages(inputs, resume):
    resume()
    write_inputs(inputs, 6)
    assert resume() == (STAGE_NAMES, [3, 4, 5])
