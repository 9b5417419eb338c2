"""Naive row-by-row reference implementations used to verify the operators."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np

from watchfloor.functions.messages import TAG_PHRASES
from watchfloor.schemas import RECORD_FIELDS
from watchfloor.sources.json_logs import JSON_FIELD_NAMES

_BSD_PATTERN = r"(\w{3}\s+\d+\s+\d+:\d+:\d+)\s+(\S+)\s+(\S+?)(?:\[(\d+)\])?:\s+(.+)"
# Log format patterns in match order, written in Python ``re`` syntax.
FORMAT_PATTERNS = {
    "RFC5424": r"<(\d+)>1\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+\S+\s+(?:\[.*?\]|-)\s*(.*)",
    "RFC3164": rf"<(\d+)>{_BSD_PATTERN}",
    "AUTH_LOG": f"(){_BSD_PATTERN}",
}
VERBATIM_FIELDS = ("time_text", "hostname", "process", "pid", "message")
LINE_FIELDS = ("raw_line", "log_format", *VERBATIM_FIELDS, "facility", "severity")


def line_fields(line: str) -> dict:
    """Parse a log line into ``LINE_FIELDS``."""
    values = [line.strip(), "UNKNOWN", *[None] * 7]
    matches = {
        name: re.match(pattern, line.strip())
        for name, pattern in FORMAT_PATTERNS.items()
    }
    if name := next(filter(matches.get, matches), None):
        priority, *verbatim = matches[name].groups()
        facility, severity = divmod(int(priority), 8) if priority else (None, 6)
        values[1:] = (
            name,
            *verbatim,
            facility if len(priority) <= 18 else None,
            severity,
        )
    return dict(zip(LINE_FIELDS, values))


def message_fields(message: str) -> dict:
    """Extract the IP address, username and tags from a message."""
    ips = re.findall(r"\b(?:\d{1,3}\.){3}\d{1,3}\b", message)
    usernames = re.findall(r"(?i)(?:for|user|by)\s+(\w+)", message)
    tags = [
        tag
        for tag, phrases in TAG_PHRASES.items()
        if re.findall("|".join(phrases), message, re.I)
    ]
    return {"ip": [*ips, None][0], "username": [*usernames, None][0], "tags": tags}


def file_lines(content: bytes) -> list[tuple[int, str]]:
    """Return the 1-based line number and text of each non-blank line."""
    lines = re.split(r"\r\n|\r|\n", content.decode(errors="replace"))
    return [(line_no, line) for line_no, line in enumerate(lines, 1) if line.strip()]


def json_record(line: str) -> dict:
    """Parse a JSON line into the 13 record fields."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def to_text(value: object) -> str | None:
        is_text = value is None or isinstance(value, str)
        return value if is_text else json.dumps(value, separators=(",", ":"))

    try:
        parsed = dict(json.loads(line, parse_constant=reject_constant).items())
    except (ValueError, AttributeError):
        parsed = {}
    severity = parsed.get("severity")
    tags = parsed.get("tags")
    return {
        name: to_text(parsed.get(JSON_FIELD_NAMES.get(name, name)))
        for name in RECORD_FIELDS.names
    } | {
        "severity": (
            severity if type(severity) is int and abs(severity) < 2**31 else None
        ),
        "tags": list(map(to_text, tags)) if isinstance(tags, list) else None,
    }


def window_features(events: list[dict]) -> list[dict]:
    """Return each event's ``record_id`` and 5-minute window features, computed by brute force."""

    def truncate_to_second(event: dict) -> datetime:
        return event["event_time"].replace(microsecond=0)

    results = []
    for event in events:
        start, end = truncate_to_second(event) - timedelta(
            seconds=300
        ), truncate_to_second(event)
        window = [
            e
            for e in events
            if e["ip"] == event["ip"] and start <= truncate_to_second(e) <= end
        ]
        results.append(
            {
                "record_id": event["record_id"],
                "attempts_5min": len(window),
                "distinct_users_5min": len({e["username"] for e in window} - {None}),
                "avg_severity_5min": sum(e["severity"] for e in window) / len(window),
            }
        )
    return results


def replay_history(
    initial_state: list[dict], records: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Replay records in arrival order; return each record's prior per-IP counts and the final state."""
    failure_counts = Counter(
        {row["ip"]: row["brute_force_count"] or 0 for row in initial_state}
    )
    event_times = defaultdict(
        list, {row["ip"]: list(row["event_times"] or []) for row in initial_state}
    )
    prior_counts = []
    for record in sorted(records, key=lambda record: record["record_id"]):
        ip = record["ip"]
        prior_counts.append(
            {
                "record_id": record["record_id"],
                "brute_force_store_count": failure_counts[ip] if ip else None,
                "total_events_seen": (
                    min(100, len(event_times.get(ip, []))) if ip else None
                ),
            }
        )
        if ip and "brute_force" in (record["tags"] or []):
            failure_counts[ip] += 1
        if ip and record["event_time"]:
            event_times[ip].append(record["event_time"])
    final_state = [
        {
            "ip": ip,
            "brute_force_count": failure_counts[ip],
            "event_times": event_times[ip][-100:],
        }
        for ip in {*failure_counts, *event_times}
    ]
    return prior_counts, final_state


def isolation_scores(
    train_points: np.ndarray, test_points: np.ndarray, seed: int = 7
) -> np.ndarray:
    """Return raw scores for ``test_points`` from an independently implemented 100-tree isolation forest."""
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(train_points))

    def expected_depth(n: int) -> float:
        return (
            2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def compute_depths(
        sample: np.ndarray, points: np.ndarray, remaining_depth: int
    ) -> np.ndarray:
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if not remaining_depth or not len(varying_features):
            return np.full(len(points), expected_depth(len(sample)))
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        depths = np.ones(len(points))
        for compare in (np.less_equal, np.greater):
            mask = compare(points[:, feature], threshold)
            depths[mask] += compute_depths(
                sample[compare(sample[:, feature], threshold)],
                points[mask],
                remaining_depth - 1,
            )
        return depths

    max_depth = math.ceil(math.log2(sample_size))
    samples = (rng.choice(train_points, sample_size, replace=False) for _ in range(100))
    mean_depth = np.mean(
        [compute_depths(sample, test_points, max_depth) for sample in samples], axis=0
    )
    return -(2 ** (-mean_depth / expected_depth(sample_size)))
