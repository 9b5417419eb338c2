"""Tests for parsing, normalization and cleaning. All log lines, valid or malformed, are synthetic."""

from datetime import datetime
from random import Random

import pytest

from tests import naive
from tests.support import assert_same_rows, column, create_df, physical_plan, rows
from watchfloor.operators.clean import clean, get_rejected_records
from watchfloor.operators.normalize import normalize, parse_and_normalize
from watchfloor.operators.parse import parse_lines

ARRIVAL_TIME = datetime(2026, 3, 8, 2, 30, 0, 120)
VALID_LINES = [
    "<34>Feb  9 21:04:55 lab-3 su: 'su root' refused for kim on tty2",
    '<165>1 2026-02-09T21:04:55Z lab-3 portal 88 EV1 [a@1 k="v"][b@1] user rené logged out',
    "<13>1 - lab-3 portal - - -",
    "Feb 19 03:00:01 lab-4 sshd[410]: Failed password for invalid user kim from 192.0.2.44 port 22",
]
FUZZ_FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0 　﻿<>[]:-._0179٣²𝟗aTſİı𝐀é́$\\", "9" * 20]


def create_lines_df(spark, lines):
    input_rows = [
        {"line_id": i, "received_at": ARRIVAL_TIME, "line": line}
        for i, line in enumerate(lines)
    ]
    return create_df(spark, "syslog_lines", input_rows)


def fuzz_lines(lines, count, seed):
    rng, results = Random(seed), []
    for line in rng.choices(lines, k=count):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos] + rng.choice(FUZZ_FRAGMENTS) + line[pos + rng.randrange(2) :]
            )
        results.append(line)
    return results


def test_parses_fields_for_each_log_format(spark):
    rfc3164, rfc5424, minimal, auth = rows(
        parse_lines(create_lines_df(spark, VALID_LINES)), "line_id"
    )
    assert (rfc3164["log_format"], rfc3164["facility"], rfc3164["severity_label"]) == (
        "RFC3164",
        4,
        "CRITICAL",
    )
    assert (rfc3164["time_text"], rfc3164["process"], rfc3164["pid"]) == (
        "Feb  9 21:04:55",
        "su",
        None,
    )
    assert (rfc5424["log_format"], rfc5424["message"]) == (
        "RFC5424",
        "[b@1] user rené logged out",
    )
    assert (minimal["time_text"], minimal["pid"], minimal["message"]) == ("-", "-", "")
    assert (auth["log_format"], auth["facility"], auth["severity"]) == (
        "AUTH_LOG",
        None,
        6,
    )
    assert auth["parsed_at"] == "2026-03-08T02:30:00.000120"


def test_drops_blank_lines_and_keeps_unknown_formats(spark):
    (record,) = rows(
        parse_lines(create_lines_df(spark, [None, "", " 　\t", " -- MARK -- "]))
    )
    assert (record["raw_line"], record["log_format"]) == ("-- MARK --", "UNKNOWN")
    assert (record["message"], record["severity"], record["severity_label"]) == (
        None,
        None,
        "UNKNOWN",
    )


def test_parsing_fuzzed_lines_matches_reference_regexes(spark):
    lines = fuzz_lines(VALID_LINES, 6000, seed=1)
    parsed_df = parse_lines(create_lines_df(spark, lines)).select(*naive.LINE_FIELDS)
    assert_same_rows(parsed_df, map(naive.line_fields, lines))


def test_fuzzed_messages_match_reference_ip_username_and_tags(spark):
    messages = [
        "Failed password for kim from 192.0.2.44",
        "SESSION OPENED BY root at 1.2.3.4.5",
        "nmap 7.94.0.1000 saw a virus near 999.1.1.1",
        "pseudo user  ab; su - x",
    ]
    fuzzed_messages = fuzz_lines(messages, 6000, seed=2)
    parsed_df = create_df(
        spark, "parsed_logs", [{"message": text} for text in fuzzed_messages]
    )
    expected = [
        {"message": text, **naive.message_fields(text)} for text in fuzzed_messages
    ]
    assert_same_rows(
        normalize(parsed_df).select("message", "ip", "username", "tags"), expected
    )


def test_extracts_fields_from_end_of_very_long_line(spark):
    line = f"{VALID_LINES[2]} {'at frame ' * 100_000} Trojan sent by kim from 192.0.2.7"
    (record,) = rows(parse_and_normalize(create_lines_df(spark, [line])))
    assert (record["ip"], record["username"], record["tags"]) == (
        "192.0.2.7",
        "kim",
        ["malware"],
    )


def test_normalizes_timestamps_to_iso_strings(spark):
    parsed_at = "2026-01-02T03:04:05"
    cases = {
        "Dec 24 10:00:00": "2026-12-24T10:00:00Z",
        "Mar  1 1:2:3": "2026-03-01T1:2:3Z",
        "oct 123 10:00:00": "2026-01-123T10:00:00Z",
        "OCT 11 10:00:00": "OCT 11 10:00:00",
        "1766570400": "1766570400",
        "-": "-",
        "": parsed_at,
        None: parsed_at,
    }
    input_rows = [
        {"parsed_id": i, "time_text": text, "parsed_at": parsed_at}
        for i, text in enumerate(cases)
    ]
    normalized_df = normalize(create_df(spark, "parsed_logs", input_rows))
    assert column(normalized_df, "event_time", "parsed_id") == list(cases.values())


def test_unknown_format_gets_defaults_and_passes_cleaning(spark):
    (event,) = rows(clean(parse_and_normalize(create_lines_df(spark, ["??"]))))
    assert (event["event_time"], event["message"], event["tags"]) == (
        ARRIVAL_TIME,
        "",
        [],
    )
    assert (event["hostname"], event["process"], event["severity"]) == (
        "unknown",
        "unknown",
        6,
    )


def test_parses_valid_timestamps_to_utc(spark):
    cases = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2024-02-29 23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2026-01-01T00:00:00.000001+05:30": datetime(2025, 12, 31, 18, 30, 0, 1),
        "1969-12-31T23:00:00-00:30": datetime(1969, 12, 31, 23, 30),
    }
    input_rows = [
        {"record_id": i, "event_time": text, "message": ""}
        for i, text in enumerate(cases)
    ]
    cleaned_df = clean(create_df(spark, "log_records", input_rows))
    assert column(cleaned_df, "event_time", "record_id") == list(cases.values())


def test_rejects_invalid_records_with_reason(spark):
    invalid_times = [
        None,
        "",
        "-",
        "1766570400",
        "2026-01-01",
        "T12:30:00",
        "2026-01-01T1:2:3Z",
    ]
    invalid_times += [
        f"2026-{suffix}"
        for suffix in ("02-29T00:00:00", "13-01T00:00:00", "01-01T24:00:00")
    ]
    invalid_times += [
        f"2026-01-01T00:00:{suffix}"
        for suffix in ("60", "00.1234567", "00 UTC", "00\n", "00z")
    ]
    invalid_times += ["2026-01-01T00:00:00+18:01"]
    input_rows = [
        {"record_id": i, "event_time": text, "message": ""}
        for i, text in enumerate(invalid_times)
    ]
    records_df = create_df(spark, "log_records", [*input_rows, {"record_id": 99}])
    assert clean(records_df).count() == 0
    reasons = column(get_rejected_records(records_df), "reason", "record_id")
    assert reasons == ["bad_timestamp"] * len(invalid_times) + ["no_message"]


@pytest.mark.parametrize(
    "step, times", [("regexp_replace(", 1), ("Exchange", 0), ("Python", 0)]
)
def test_line_regex_runs_once_without_shuffle_or_python_udf(spark, capsys, step, times):
    lines_df = spark.range(1).selectExpr("string(id) AS line")
    assert (
        physical_plan(clean(parse_and_normalize(lines_df)), capsys).count(step) == times
    )
