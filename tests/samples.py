"""Small random datasets with a hot IP key, late-arriving events and edge-case values.

All IP addresses, usernames and messages are synthetic.
"""

import bz2
import gzip
import lzma
from datetime import datetime, timedelta
from random import Random

from tests import naive

START_TIME = datetime(2023, 12, 31, 23, 30)
HOT_IP = "203.0.113.9"
HISTORY = [
    {"ip": HOT_IP, "brute_force_count": 7, "event_times": ["b", "a", "not a time"]},
    {
        "ip": "192.0.2.1",
        "brute_force_count": None,
        "event_times": list(map(str, range(100))),
    },
    {"ip": "192.0.2.200", "brute_force_count": 1, "event_times": None},
]

# Each file contains the lines "one" and "two". Any corruption is synthetic.
_TWO_LINES = b"one\ntwo\n"
EDGE_CASE_FILES = {
    **dict.fromkeys(
        ["_a.log", ".a.log", "a-10:00.log", "a[1]*.log", "plain.gz"], _TWO_LINES
    ),
    "marked.log": b"\xef\xbb\xbf" + _TWO_LINES,
    "sound.bz2": bz2.compress(_TWO_LINES),
    "sound.xz": lzma.compress(_TWO_LINES),
    "cut.gz": gzip.compress(_TWO_LINES)[:-6],
    "trailing.gz": gzip.compress(_TWO_LINES) + b"rubbish",
}
CORRUPT_FILES = ["cut.gz", "plain.gz", "trailing.gz"]

_IPS = [HOT_IP] * 4 + [None, None, "", "192.0.2.1", "192.0.2.2", "198.51.100.3"]
_USERS = [None, "", "root", "Root", "zoë", *(f"user{i}" for i in range(12))]
_TAGS = [
    None,
    [],
    ["brute_force"],
    ["brute_force"] * 2,
    ["BRUTE_FORCE"],
    ["privilege_esc"],
]
_TAGS += [["login_success", None], ["login_success", "brute_force"]]
# Arrival delays in seconds, including negative values and values near the lateness threshold.
_DELAYS = [0] * 12 + [
    1,
    299,
    300,
    301,
    599.5,
    600,
    600.5,
    2000,
    -45,
    -1500,
    -30_000_000,
]
_INVALID_TIMES = [None, "", "-", "2025-13-01T00:00:00Z"]


def records(count: int = 400, seed: int = 1) -> list[dict]:
    """Generate ``log_records`` rows in arrival order, spanning midnight."""
    rng = Random(seed)
    arrival_time = START_TIME
    rows = []
    for i in range(count):
        arrival_time += timedelta(seconds=rng.choice([0, 0, 0, 0.25, 1, 7, 20, 150]))
        event_time = arrival_time - timedelta(seconds=rng.choice(_DELAYS))
        is_valid = rng.random() > 0.05
        rows.append(
            {
                "record_id": 3 * i,
                "event_time": (
                    event_time.isoformat() if is_valid else rng.choice(_INVALID_TIMES)
                ),
                "hostname": rng.choice([None, "gate", "web-1", "web-2"]),
                "ip": rng.choice(_IPS),
                "username": rng.choice(_USERS),
                "message": rng.choice([None, "", *["something happened"] * 20]),
                "severity": rng.choice([None, 0, 3, 6, 7, 99]),
                "parsed_at": arrival_time.isoformat(),
                "tags": rng.choice(_TAGS),
            }
        )
    return rows


def clean_records(raw_records: list[dict]) -> list[dict]:
    """Drop invalid records, parse event times and default null severity to 6."""
    return [
        record
        | {
            "event_time": datetime.fromisoformat(record["event_time"]),
            "severity": 6 if record["severity"] is None else record["severity"],
        }
        for record in raw_records
        if record["message"] is not None and record["event_time"] not in _INVALID_TIMES
    ]


def is_late(event: dict) -> bool:
    """Return whether a record from ``clean_records`` arrived more than ten minutes late."""
    return datetime.fromisoformat(event["parsed_at"]) - event["event_time"] > timedelta(
        minutes=10
    )


def generate_syslog_lines(count: int = 300, seed: int = 2) -> list[dict]:
    """Generate ``syslog_lines`` rows in arrival order, including a few blank or malformed lines."""
    rng, rows = Random(seed), []
    for event in clean_records(records(count, seed)):
        action = rng.choice(
            ["Failed password"] * 4 + ["Accepted password", "sudo", "lookup"]
        )
        message = (
            f"{action} for {event['username'] or '?'} from {event['ip'] or 'console'}"
        )
        priority = rng.choice([34, 38, 38, 86])
        header = f"<{priority}>1 {event['event_time'].isoformat()}Z gate sshd 7 - -"
        rows.append(
            {
                "line_id": event["record_id"],
                "source_host": "gate",
                "received_at": datetime.fromisoformat(event["parsed_at"]),
                "line": rng.choice([None, " ", "??", *[f"{header} {message}"] * 40]),
            }
        )
    return rows


def generate_parsed_logs() -> list[dict]:
    """Generate ``parsed_logs`` rows from the non-blank lines of ``generate_syslog_lines``."""
    return [
        {
            "parsed_id": line["line_id"],
            "parsed_at": line["received_at"].isoformat(),
            "severity_label": "INFO",
            **naive.line_fields(line["line"]),
        }
        for line in generate_syslog_lines()
        if (line["line"] or "").strip()
    ]


def feature_rows(count: int = 600, seed: int = 3) -> list[dict]:
    """Generate feature rows for three days of normal traffic, with some null features."""
    rng, rows = Random(seed), []
    for i in range(count):
        event_time = START_TIME + timedelta(days=3) * i / count
        is_failure = rng.random() < 0.2
        attempts = 1 + int(rng.expovariate(0.1 if is_failure else 1))
        rows.append(
            {
                "event_id": 5 * i,
                "event_time": event_time,
                "ip": rng.choice(_IPS),
                "tags": ["brute_force"] if is_failure else rng.choice([None, []]),
                "severity": rng.choice([None, 2, 4, 5, *[6] * 12]),
                "attempts_5min": attempts,
                "distinct_users_5min": rng.randint(0, attempts),
                "avg_severity_5min": rng.choice([None, 4.5, 5.25, *[6.0] * 8]),
                "brute_force_flag": int(is_failure),
                "privilege_flag": 0,
                "hour_of_day": event_time.hour,
                "is_night": int(not 7 <= event_time.hour <= 21),
                "has_ip": int(rng.random() < 0.8),
            }
        )
    return rows


def alerts(count: int = 200, seed: int = 4) -> list[dict]:
    """Generate unordered ``stored_alerts`` rows with tied timestamps, nulls and retry duplicates."""
    rng = Random(seed)
    timestamps = [
        None,
        "2026-01-01T10:00:00",
        "2026-01-01T10:00:00.000",
        "2026-01-01T10:00:00.5",
    ]
    rows = [
        {
            "alert_id": i,
            "alert_time": rng.choice([*timestamps, f"2026-01-01T09:{i % 60:02}:00"]),
            "ip": rng.choice([*_IPS, f"192.0.2.{i % 20}"]),
            "username": rng.choice(_USERS),
            "message": rng.choice([None, "", 'a "quoted"\tword', "🙂" * 60]),
            "risk_level": rng.choice([None, "high", "INFO", "LOW", "HIGH", "CRITICAL"]),
            "final_score": rng.choice([None, 0.2, 0.65, 1.0]),
            "mitre_tags": rng.choice(
                [None, [], ["T1110", "T1110"], ["T1548", "T1110.003"]]
            ),
        }
        for i in range(count)
    ]
    rows += rng.choices(rows, k=count // 4) + [rows[1]] * count
    rng.shuffle(rows)
    return rows
