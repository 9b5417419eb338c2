"""Tests for reading log files and JSON logs. All corrupt bytes and malformed lines are synthetic."""

import gzip
from random import Random
from types import SimpleNamespace

import pytest

from tests import naive, samples
from tests.support import assert_same_rows, create_df, rows
from watchfloor.operators.normalize import parse_and_normalize
from watchfloor.plans.etl import quarantine, run_etl
from watchfloor.plans.ingest import ingest_to_json, parse_files, preview_files
from watchfloor.session import SPLIT_BYTES
from watchfloor.sources import file_splits, files
from watchfloor.sources.json_logs import read_json_logs
from watchfloor.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

VALID_JSON_LINE = (
    '{"timestamp":"2026-01-01T00:00:00Z","message":"m","ip":"192.0.2.1","user":"kim"}'
)
JSON_LINES = {
    VALID_JSON_LINE: None,
    f" \t{VALID_JSON_LINE} ": None,
    VALID_JSON_LINE.replace("{", '{"severity":"3","pid":41,"tags":"logout",'): None,
    VALID_JSON_LINE.replace(
        "{", '{"severity":2.0,"tags":[1,null,"a",["b"]],"raw":{"a":[true]},'
    ): None,
    VALID_JSON_LINE.replace(
        "{", '{"severity":4294967296,"Message":null,"hostname":"\\u00e9\\t",'
    ): None,
    VALID_JSON_LINE.replace(
        "{", '{"severity":{"message":"inner"},"tags":{"ip":["x"]},'
    ): None,
    VALID_JSON_LINE.replace("}", ',"severity":[1,{"ip":"inner"}],"tags":7}'): None,
    VALID_JSON_LINE.replace("{", '{"severity":"","tags":"",'): None,
    VALID_JSON_LINE.replace("{", '{"severity":true,"_fault":"x","process":"}{",'): None,
    VALID_JSON_LINE.replace('"m"', "null"): "no_message",
    "{}": "no_message",
    VALID_JSON_LINE.replace("01-01", "13-01"): "bad_timestamp",
    '{"message":"","timestamp":1766570400}': "bad_timestamp",
    VALID_JSON_LINE[:-1]: "malformed",
    VALID_JSON_LINE[:-1].replace("{", '{"severity":"3",'): "malformed",
    VALID_JSON_LINE + VALID_JSON_LINE: "malformed",
    VALID_JSON_LINE + " trailing": "malformed",
    VALID_JSON_LINE + ',"more":1': "malformed",
    VALID_JSON_LINE + "}": "malformed",
    VALID_JSON_LINE + "]": "malformed",
    VALID_JSON_LINE + ",1]": "malformed",
    VALID_JSON_LINE.replace('"', "'"): "malformed",
    VALID_JSON_LINE.replace('"m"', "NaN"): "malformed",
    f"[{VALID_JSON_LINE}]": "malformed",
    "null": "malformed",
    '""': "malformed",
    "plain text": "malformed",
    " ": "malformed",
}


def json_folder(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "day.json").write_text(
        "\n".join([*JSON_LINES, "", " \t"]), encoding="utf-8"
    )
    return str(input_dir)


def test_preserves_line_numbers_across_splits_with_arbitrary_bytes(
    spark, configure, tmp_path
):
    configure({SPLIT_BYTES.key: 700})
    rng = Random(5)
    fragments = [b"\n", b"\r", b"\r\n", b" ", b"word", b"\x0b", "é 日🙂".encode()]
    fragments += [
        bytes([byte])
        for byte in b"\x00\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    ]
    sizes = {"empty.log": 0, "a+b c%20.log": 30, "större.log": 2500}
    contents = {
        name: b"".join(rng.choices(fragments, k=size)) for name, size in sizes.items()
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    numbered_lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "place": position,
            "raw_line": line.strip(),
        }
        for name, content in contents.items()
        for position, (line_no, line) in enumerate(naive.file_lines(content), 1)
    ]
    for job, position_col, expected_lines in (
        (parse_files, "line_no", numbered_lines),
        (
            preview_files,
            "place",
            [line for line in numbered_lines if line["place"] <= 5],
        ),
    ):
        columns = ("file_name", position_col, "raw_line")
        expected = [{name: line[name] for name in columns} for line in expected_lines]
        assert_same_rows(job(spark, str(tmp_path)).select(*columns), expected)


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_reads_each_line_exactly_once_for_any_split_size(tmp_path, monkeypatch, size):
    monkeypatch.setattr(file_splits, "BLOCK_BYTES", 2)
    monkeypatch.setattr(file_splits, "BATCH_BYTES", 3)
    content = b"".join(Random(size).choices([b"\r", b"\n", b"a", b"longer"], k=300))
    (tmp_path / "a.log").write_bytes(content)
    (file,) = file_splits.list_files(tmp_path.as_uri())
    splits = (
        file_splits.read_range(file, offset, offset + size)
        for offset in range(0, file.size, size)
    )
    assert [
        line for split in splits for batch in split for line in batch
    ] == content.splitlines()


def test_reads_all_files_and_reports_corrupt_files(spark, tmp_path):
    log_dir = tmp_path / "my logs"
    output_dir = f"{tmp_path}/out"
    log_dir.mkdir()
    for name, content in {
        **samples.EDGE_CASE_FILES,
        "_SUCCESS": b"x",
        ".b.crc": b"x",
    }.items():
        (log_dir / name).write_bytes(content)
    parsed_df = parse_files(spark, str(log_dir), output_dir).select(
        "file_name", "line_no", "raw_line"
    )
    expected = [
        (name, *numbered_line)
        for name in samples.EDGE_CASE_FILES
        for numbered_line in ((1, "one"), (2, "two"))
    ]
    assert sorted(parsed_df.collect()) == sorted(expected)
    corrupt_files_df = spark.read.parquet(f"{output_dir}/damaged_files").select(
        "path", "lines_read"
    )
    assert dict(corrupt_files_df.collect()) == dict.fromkeys(samples.CORRUPT_FILES, 2)
    assert preview_files(spark, str(log_dir)).count() == len(expected)
    assert quarantine(spark, str(log_dir), output_dir).count() == len(expected)


def test_decompresses_rotated_logs(spark, tmp_path):
    (tmp_path / "auth.log.2.gz").write_bytes(
        gzip.compress(b"\nFeb 1 00:00:00 lab cron: ran")
    )
    (line,) = rows(parse_files(spark, str(tmp_path)))
    assert (line["line_no"], line["log_format"]) == (2, "AUTH_LOG")


def test_json_reader_tolerates_type_mismatches_and_malformed_lines(spark, tmp_path):
    records_df = read_json_logs(spark, json_folder(tmp_path)).drop("file_name")
    assert rows(records_df) == list(map(naive.json_record, JSON_LINES))


def test_etl_loads_or_quarantines_every_json_line_idempotently(spark, tmp_path):
    input_dir = json_folder(tmp_path)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        tables, quarantined_df = run_etl(spark, input_dir, output_dir), quarantine(
            spark, input_dir, output_dir
        )

    expected_quarantined = [
        {"payload": line, "reason": reason}
        for line, reason in JSON_LINES.items()
        if reason
    ]
    assert_same_rows(quarantined_df.select("payload", "reason"), expected_quarantined)
    valid_count = len(JSON_LINES) - len(expected_quarantined)
    assert [row["attempts_5min"] for row in rows(tables.features)] == [
        valid_count
    ] * valid_count
    assert [row["total_events"] for row in rows(tables.ip_aggregates)] == [valid_count]


def test_records_round_trip_through_json(spark, tmp_path):
    edge_case = {"line_id": -1, "line": 'Feb 1 00:00:00 lab p: \t"q" \\ \x01   日本 🙂'}
    lines_df = create_df(
        spark,
        "syslog_lines",
        [
            *samples.generate_syslog_lines(),
            samples.generate_syslog_lines()[0] | edge_case,
        ],
    )
    expected_df = parse_and_normalize(lines_df).drop("source_host", "received_at")
    assert_same_rows(ingest_to_json(lines_df, str(tmp_path)), expected_df)


def test_materialize_writes_to_shared_scratch_folder(spark):
    path, *_ = materialize(spark.range(1), "test").inputFiles()
    assert (spark.conf.get(CHECKPOINT_DIR_KEY, None) or "/watchfloor-") in path


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    outer_dir = create_scratch_folder(spark, "outer")
    with scratch_scope(spark):
        inner_dir = create_scratch_folder(spark, "inner")
    files.remove_managed_folder(spark, str(tmp_path))
    assert [
        files.exists(spark, path) for path in (inner_dir, outer_dir, str(tmp_path))
    ] == [False, True, True]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
