"""Small synthetic test tables covering the edge cases found in real logs.

The data is skewed: one account has over a third of the events. Timestamps are coarse-grained,
giving many ties and gaps of exactly 2 and 24 hours, and they span a daylight saving time
transition. Every nullable column contains nulls, and some text is deliberately corrupted.
"""

import csv
import datetime as dt
import io
import random

import numpy as np

from gatesight.model.trees import grow_tree
from gatesight.plans.attacks import STEP_MINUTES
from gatesight.schema import FEATURES
from gatesight.sources.feeds import FEEDS, Feed
from tests.support import START, time_at

USERS = ["svc_backup"] * 7 + [
    "ana",
    "ana",
    "Ana",
    "ana ",
    "007",
    "zoë",
    "😀",
    "\uff5e",
    " ",
    "bo",
]
APPS = ["mail", "wiki", "contracts, legal"]
PATHS = [
    '/a, "b".txt',
    "C:\\temp\\",
    "/caf\u00e9",
    "/cafe\u0301",
    " padded ",
    "two\nlines",
    "mail",
]
WATCHED_PATHS = [f"/vault/{n}" for n in range(6)]

_TIME_FORMATS = {
    "vpn": "%Y-%m-%d %H:%M:%S",
    "app": "%m/%d/%Y %H:%M:%S",
    "file": "%Y%m%dT%H%M%SZ",
}


def events(count: int = 600, seed: int = 1) -> list[dict]:
    """Generate event store rows, including late arrivals and a few activity bursts."""
    rng = random.Random(seed)
    rows = [_generate_event(rng) for _ in range(count)]
    for user in ("ana", "svc_backup"):
        for step in range(9):
            base_event = {
                "user_id": user,
                "event_ts": time_at(days=4, hours=23, minutes=10 * step + 1),
            }
            status = "fail" if step < 8 else "success"
            rows.append(
                base_event
                | {"source": "app", "resource": APPS[step % 2], "status": status}
            )
            rows.append(
                base_event
                | {"source": "file", "resource": f"/new/{step}", "action": "delete"}
            )
    rows += [dict(row) for row in rng.sample(rows, count // 20)]
    rng.shuffle(rows)
    for i, row in enumerate(rows):
        delay = dt.timedelta(days=rng.choice([1] * 8 + [3, 9]))
        load_ts = min((row["event_ts"] or START) + delay, time_at(days=16))
        row.update(event_id=7 * i - 50, load_date=load_ts.date())
    return rows


def generate_feature_rows(
    count: int = 500, seed: int = 2, days_back: int = 0
) -> list[dict]:
    """Generate rows for a feature table or archive, with tied feature values and scores."""
    rng = random.Random(seed)
    rows = []
    for row in events(count, seed):
        if row["user_id"] is None or row["event_ts"] is None:
            continue
        multiplier = 4 if row.get("is_anomaly") else 1
        features = {
            "hour_deviation": rng.choice(
                [0.0, 2.0, 2.25, multiplier * rng.expovariate(1)]
            ),
            "access_count_ratio": rng.choice(
                [1.0, 3.0, multiplier * rng.expovariate(1)]
            ),
            "distinct_resources_ratio": float(rng.randrange(9)),
            "bytes_ratio": rng.choice(
                [1.0, 1.0, 6.5, -0.001, multiplier * rng.lognormvariate(0, 2)]
            ),
            "geo_change_score": rng.choice([0.0] * 12 + [1.0, 2.0]),
            "failed_attempt_count": multiplier * rng.choice([0, 0, 0, 1, 5]),
            "is_first_time_resource": rng.choice([0, 0, 0, 1]),
            "is_rare_action": rng.choice([0.0, 0.9, rng.random()]),
        }
        score = rng.choice(
            [0.4, 0.45, 0.6, 1.0, rng.uniform(0.2, 0.8), rng.uniform(0.2, 0.8)]
        )
        rows.append(
            row
            | {name: _maybe_null(rng, value) for name, value in features.items()}
            | {"event_ts": row["event_ts"] - dt.timedelta(days=days_back)}
            | {"event_hour": row["event_ts"].hour}
            | {"anomaly_score": score, "predicted_anomaly": rng.random() < score / 2}
        )
    return rows


def generate_feed_rows(
    feed: Feed, feed_events: list[dict], seed: int = 3
) -> list[dict]:
    """Convert one source's events to its raw schema, corrupting some timestamps and user IDs."""
    rng = random.Random(seed)
    rows = []
    for event in feed_events:
        if event["source"] != feed.source:
            continue
        time = event["event_ts"] and event["event_ts"].strftime(
            _TIME_FORMATS[feed.source]
        )
        if time and rng.random() < 0.06:
            time = rng.choice(
                ["", time[:-3], f"{time} +02", f" {time}", f"{time}\n", "soon"]
            )
        user = "" if rng.random() < 0.02 else event["user_id"]
        details = {
            feed_col: event.get(event_col)
            for feed_col, event_col in feed.details.items()
        }
        rows.append({feed.user_column: user, feed.time_column: time} | details)
    return rows


def forest_nodes(tree_count: int = 12) -> list[dict]:
    """Generate a small forest whose thresholds often equal values from `generate_feature_rows`."""
    rng = np.random.default_rng(4)
    return [
        node
        | {
            "tree_no": tree_no,
            "threshold": round(node["threshold"], 1) if "feature" in node else None,
        }
        for tree_no in range(tree_count)
        for node in grow_tree(
            rng.exponential(0.7, (256, len(FEATURES))), list(FEATURES), rng
        )
    ]


def generate_all_tables() -> dict[str, list[dict]]:
    """Generate rows for every standard table, keyed by table name."""
    stored_events = events()
    feed_events = events(250, seed=5) + stored_events[:40] + [stored_events[41]] * 120
    feeds = {feed.table: generate_feed_rows(feed, feed_events) for feed in FEEDS}
    return feeds | {
        "feed_lines": [
            line for feed in FEEDS for line in _to_raw_lines(feed, feeds[feed.table])
        ],
        "access_events": stored_events,
        "feature_rows": generate_feature_rows(),
        "scored_archive": generate_feature_rows(700, seed=6, days_back=23),
        "forest_nodes": forest_nodes(),
        "user_directory": [
            {"user_id": "svc_backup", "persona": "service", "home_country": "JP"},
            {"user_id": "ana", "persona": "clerk", "home_country": "NA"},
            {"user_id": "007"},
            {"user_id": "idle", "persona": "clerk"},
        ],
        "attack_schedule": _build_attack_schedule(),
        "watched_resources": [
            {"resource": path, "owner_area": None if path[-1] == "0" else "legal"}
            for path in WATCHED_PATHS
        ],
        "analyst_views": _build_dashboard_views(),
    }


def _generate_event(rng: random.Random) -> dict:
    source = rng.choice(["vpn", "app", "file"])
    details = {
        "vpn": {
            "country": rng.choice(["NA", "NA", "NL", "nl"]),
            "ip": "10.0.0.1",
            "session_minutes": -1,
        },
        "app": {
            "resource": rng.choice(APPS),
            "action": "auth",
            "status": rng.choice(["fail", "fail", "success", "FAIL"]),
        },
        "file": {
            "resource": rng.choice(PATHS + WATCHED_PATHS),
            "action": rng.choice(["read", "read", "READ", "delete"]),
            "bytes": rng.choice([0, -1, 40, 700, int(rng.lognormvariate(8, 4))]),
        },
    }[source]
    attack = rng.choice([None] * 30 + list(STEP_MINUTES))
    common_fields = {
        "user_id": (
            rng.choice(USERS) if rng.random() < 0.95 else f"guest{rng.randrange(12)}"
        ),
        "event_ts": time_at(
            days=rng.randrange(16),
            hours=rng.choice([0, 2, 9, 11, 23]),
            seconds=rng.choice([0, 0, 0, 1, 1800, 3599]),
        ),
        "is_anomaly": attack is not None,
        "anomaly_type": attack or "none",
    }
    return {"source": source} | {
        name: _maybe_null(rng, v) for name, v in (common_fields | details).items()
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _to_raw_lines(feed: Feed, rows: list[dict]) -> list[dict]:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(feed.columns))
    writer.writeheader()
    writer.writerows(rows)
    writer.writeheader()
    malformed_lines = [
        "",
        " ",
        'a,b,"cut',
        'a,b"c,d,1,1,True,x',
        "a,b,c,N/A,nan,null,None",
        "a,b,c,1,1,yes,x",
    ]
    return [
        {
            "file_name": f"{feed.source}.csv",
            "line_no": line_no,
            "feed": feed.source,
            "raw_line": line,
        }
        for line_no, line in enumerate(
            buffer.getvalue().splitlines() + malformed_lines, start=1
        )
    ]


def _build_attack_schedule() -> list[dict]:
    feasible_targets = [
        ("svc_backup", 3),
        ("ana", 15),
        ("bo", 7),
        ("bo", 7),
        ("guest1", 2),
    ]
    infeasible_targets = [("idle", 2), (None, 2), ("ana", 40)]
    entries = [
        (pattern, user, time_at(days=day).date())
        for pattern in STEP_MINUTES
        for user, day in feasible_targets + infeasible_targets
    ]
    entries += [
        ("Off_Hours", "ana", START.date()),
        (None, "ana", START.date()),
        ("off_hours", "ana", None),
    ]
    return [
        {
            "entry_id": entry_id,
            "attack_pattern": pattern,
            "user_id": user,
            "attack_date": date,
        }
        for entry_id, (pattern, user, date) in enumerate(entries)
    ]


def _build_dashboard_views() -> list[dict]:
    start_date = dt.date(2025, 2, 10)
    end_date = dt.date(2025, 2, 14)
    settings = [
        {"selected_rank": 600},
        {"flagged_only": True, "selected_rank": 1},
        {"user_id": "svc_backup", "show_labels": False, "selected_rank": 3},
        {"user_id": "ana", "source": "file", "selected_rank": 5_000},
        {"source": "vpn", "min_score": 0.45, "selected_rank": 0},
        {"date_from": start_date, "date_to": end_date, "selected_rank": 2},
        {"date_from": end_date, "date_to": start_date, "selected_rank": 1},
        {"date_from": end_date, "min_score": 1.0},
        {"user_id": "nobody", "selected_rank": 1},
    ]
    return [
        {"view_id": view_id, "flagged_only": False, "show_labels": True} | view
        for view_id, view in enumerate(settings)
    ]
