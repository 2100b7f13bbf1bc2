"""Brute-force reference implementations of the features and scores, to validate Spark results."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np

from gatesight.schema import FEATURES

DAY = dt.timedelta(days=1)


def features(events: list[dict]) -> dict[int, dict]:
    """Compute the eight features for each event ID by scanning the user's full history."""
    valid_events = [
        e for e in events if e["user_id"] is not None and e["event_ts"] is not None
    ]
    histories, features_by_id = defaultdict(list), {}
    for event in sorted(valid_events, key=lambda e: (e["event_ts"], e["event_id"])):
        event = defaultdict(lambda: None, event)
        features_by_id[event["event_id"]] = _compute_event_features(
            event, histories[event["user_id"]]
        )
        histories[event["user_id"]].append(event)
    return features_by_id


def _compute_event_features(event: dict, history: list[dict]) -> dict:
    now = event["event_ts"]
    recent = [e for e in history if now - e["event_ts"] <= DAY]
    resources = {e["resource"] for e in history} - {None}
    file_sizes = [
        e["bytes"] for e in history if e["source"] == "file" and e["bytes"] is not None
    ]
    logins = [e for e in history if e["source"] == "vpn"]
    values = dict(zip(FEATURES, [0.0, 1.0, 1.0, 1.0, 0.0, 0, 0, 0.0]))

    if len(history) >= 5:
        hours = [e["event_ts"].hour for e in history]
        days = max(1, (now - history[0]["event_ts"]) / DAY)
        resources_today = {
            e["resource"] for e in history if e["event_ts"].date() == now.date()
        } - {None}
        hour_stddev = max(0.5, statistics.stdev(hours))
        values["hour_deviation"] = abs(now.hour - statistics.mean(hours)) / hour_stddev
        values["access_count_ratio"] = len(recent) / max(1, len(history) / days)
        values["distinct_resources_ratio"] = len(resources_today) / max(
            1, len(resources) / days
        )
    if (
        event["source"] == "file"
        and event["bytes"] is not None
        and len(file_sizes) >= 5
    ):
        values["bytes_ratio"] = event["bytes"] / max(1, statistics.mean(file_sizes))
    if event["source"] == "vpn" and logins:
        if len({event["country"], logins[-1]["country"]} - {None}) == 2:
            values["geo_change_score"] = (
                2.0 if now - logins[-1]["event_ts"] < DAY / 12 else 1.0
            )
    if event["action"] is not None and history:
        values["is_rare_action"] = sum(
            e["action"] != event["action"] for e in history
        ) / len(history)
    failures = [e for e in recent if e["source"] == "app" and e["status"] == "fail"]
    values["failed_attempt_count"] = len(failures)
    values["is_first_time_resource"] = int(event["resource"] not in resources | {None})
    return values


def to_feature_matrix(rows: list[dict]) -> np.ndarray:
    return np.array([[row[name] or 0.0 for name in FEATURES] for row in rows])


def scores(nodes: list[dict], rows: list[dict]) -> list[float]:
    """Compute each row's anomaly score by traversing every tree."""
    forest = {(node["tree_no"], node["node_no"]): node for node in nodes}
    roots = [node for node in nodes if node["node_no"] == 1]

    def path_length(node: dict, row: dict) -> float:
        if node.get("feature") is None:
            return _average_path_length(node["sample_count"])
        goes_right = (row[node["feature"]] or 0) > node["threshold"]
        return 1 + path_length(
            forest[node["tree_no"], 2 * node["node_no"] + goes_right], row
        )

    normaliser = _average_path_length(roots[0]["sample_count"])
    return [
        2 ** -(statistics.fmean(path_length(r, row) for r in roots) / normaliser)
        for row in rows
    ]


def compute_reference_scores(
    x_train: np.ndarray, x_test: np.ndarray, n_trees: int = 200, sample_size: int = 256
) -> np.ndarray:
    """Score rows with an isolation forest that shares no code or random draws with the library."""
    rng = np.random.default_rng(99)
    size = min(sample_size, len(x_train))

    def compute_depths(
        sample: np.ndarray, rows: np.ndarray, remaining_depth: int
    ) -> np.ndarray:
        columns = np.flatnonzero(np.ptp(sample, axis=0))
        if not remaining_depth or not len(columns):
            return np.full(len(rows), _average_path_length(len(sample)))
        column = rng.choice(columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        child_depths = np.empty(len(rows))
        for op in (np.less_equal, np.greater):
            mask = op(rows[:, column], threshold)
            child_depths[mask] = compute_depths(
                sample[op(sample[:, column], threshold)],
                rows[mask],
                remaining_depth - 1,
            )
        return child_depths + 1

    samples = (rng.choice(x_train, size, replace=False) for _ in range(n_trees))
    mean_depth = np.mean(
        [
            compute_depths(sample, x_test, math.ceil(math.log2(size)))
            for sample in samples
        ],
        axis=0,
    )
    return 2 ** (-mean_depth / _average_path_length(size))


def roc_auc(y_score, y_true) -> float:
    """Compute ROC AUC by comparing every positive row with every negative row."""
    y_score, y_true = np.array(y_score), np.array([bool(label) for label in y_true])
    return float((np.sign(y_score[y_true, None] - y_score[~y_true]).mean() + 1) / 2)


def assert_scores_agree(actual, expected) -> None:
    """Assert that scores agree within the tolerance expected of differently seeded forests."""
    ranks = [np.argsort(np.argsort(values)) for values in (actual, expected)]
    assert np.abs(np.array(actual) - expected).mean() <= 0.02
    assert np.corrcoef(ranks)[0, 1] >= 0.95


def _average_path_length(size: int) -> float:
    if size <= 2:
        return size - 1.0
    return 2 * (math.log(size - 1) + 0.5772156649015329) - 2 * (size - 1) / size
