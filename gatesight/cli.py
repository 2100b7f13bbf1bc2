"""Command-line interface. Each command's arguments are derived from its target's signature."""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from fractions import Fraction

from pyspark.sql import SparkSession

from gatesight.jobs import (
    backtest,
    baselines,
    dashboard,
    detect,
    end_to_end,
    features,
    ingest,
    retraining,
)
from gatesight.queries.catalog import QUERIES
from gatesight.session import start_session
from gatesight.sources.output import OutputDirectory, Tables
from gatesight.streaming import corrections, detector, monitors


def run_query(spark: SparkSession, query: str, data_dir: str, out_dir: str) -> Tables:
    """Run a named query over the standard tables in a data directory and write the result."""
    out = OutputDirectory(spark, out_dir)
    out.write(query, QUERIES[query](spark, data_dir))
    return out.tables


BATCH_COMMANDS = {
    "run": end_to_end.feeds_to_scores,
    "ingest": ingest.ingest_feeds,
    "ingest-sites": ingest.ingest_site_files,
    "merge": ingest.merge_feeds,
    "scan-lines": ingest.scan_lines,
    "export": ingest.export_feeds,
    "features": features.build_features,
    "refresh-features": features.refresh_features,
    "baselines": baselines.build_baselines,
    "update-baselines": baselines.update_baselines,
    "detect": detect.detect_anomalies,
    "train": detect.train_model,
    "score": detect.score_events,
    "score-load": detect.score_load,
    "attribute": detect.attribute_scores,
    "retrain": retraining.retrain_weekly,
    "dashboard": dashboard.refresh_dashboard,
    "investigate": dashboard.investigate,
    "investigate-view": dashboard.investigate_view,
    "plant": backtest.plant_attacks,
    "backtest": backtest.backtest,
    "query": run_query,
}

LIVE_COMMANDS = {
    "live": detector.FeedsToAlerts,
    "live-ingest": detector.Ingest,
    "live-features": detector.Features,
    "live-scoring": detector.Scoring,
    "live-corrections": corrections.AlertCorrections,
    "live-failed-sign-ins": monitors.FailedSignIns,
    "live-travel-alerts": monitors.TravelAlerts,
    "live-hourly-activity": monitors.HourlyActivity,
    "live-seen-resources": monitors.SeenResources,
    "live-top-events": monitors.TopEvents,
}

_DATE_OPTIONS = {"type": dt.date.fromisoformat}
_FLAG_OPTIONS = {"action": argparse.BooleanOptionalAction}

# Parameters exposed on the command line; all others keep their defaults.
_ARGUMENTS = {
    "raw_dir": {"help": "folder with vpn_logs.csv, app_logs.csv and file_logs.csv"},
    "data_dir": {"help": "folder with the standard Parquet tables"},
    "inbox": {"help": "folder in which the files arrive"},
    "out_dir": {"help": "folder for the tables that the job writes"},
    "lines_path": {"help": "table of unparsed CSV lines"},
    "events_path": {"help": "table of events"},
    "store_path": {"help": "the event store: events with ids and load dates"},
    "directory_path": {"help": "table of accounts"},
    "features_path": {"help": "table of measured events"},
    "scored_path": {"help": "table of scored events"},
    "views_path": {"help": "table of saved dashboard views"},
    "model_path": {"help": "a saved model, or a table of forest nodes"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stage": {"choices": end_to_end.STAGES, "help": "run only this stage"},
    "strict": {
        **_FLAG_OPTIONS,
        "help": "stop at a malformed time instead of quarantining its row",
    },
    "multiline": {**_FLAG_OPTIONS, "help": "allow line breaks inside quoted fields"},
    "missing_words": {"nargs": "+", "help": "words that stand for a missing value"},
    "load_date": {**_DATE_OPTIONS, "help": "the date of the load"},
    "through": {**_DATE_OPTIONS, "help": "the last load date to apply"},
    "weeks_per_step": {"type": int, "help": "weeks of loads to apply in one go"},
    "tree_count": {"type": int, "help": "trees in the forest"},
    "sample_size": {"type": int, "help": "rows that each tree is grown on"},
    "seed": {"type": int, "help": "seed of all random draws"},
    "contamination": {
        "type": Fraction,
        "help": "share of the events to flag, such as 0.01",
    },
    "cutoff": {
        "type": float,
        "help": "flag scores above this, instead of the model's cut-off",
    },
    "limit": {"type": int, "help": "length of the list"},
    "user_id": {"help": "only this user"},
    "source": {"help": "only this source: vpn, app or file"},
    "date_from": {**_DATE_OPTIONS, "help": "first UTC date; needs --date-to"},
    "date_to": {**_DATE_OPTIONS, "help": "last UTC date; needs --date-from"},
    "min_score": {"type": float, "help": "only scores of at least this"},
    "flagged_only": {**_FLAG_OPTIONS, "help": "only flagged events"},
    "show_labels": {**_FLAG_OPTIONS, "help": "include the anomaly type"},
    "selected_rank": {"type": int, "help": "the place, from 1, of the event to open"},
    "all_findings": {**_FLAG_OPTIONS, "help": "also rank and explain every match"},
    "view_id": {"type": int, "help": "the saved view"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print its output table names and show its reports."""
    args = vars(build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or start_session()
    command = args["command"]
    if command in LIVE_COMMANDS:
        _call_with_args(LIVE_COMMANDS[command], args, spark).start(
            args["every"]
        ).awaitTermination()
        return
    for name, table in _call_with_args(BATCH_COMMANDS[command], args, spark).items():
        print(f"wrote {name}")
        if name.endswith("_report"):
            table.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="gatesight", description="Find anomalies in access logs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, target in (BATCH_COMMANDS | LIVE_COMMANDS).items():
        doc = inspect.getdoc(target)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_arguments(subparser, target)
        if name in LIVE_COMMANDS:
            subparser.add_argument(
                "--every", help='such as "1 minute"; without, catch up and stop'
            )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if is_dataclass(parameter.default):
            _add_arguments(parser, type(parameter.default))
        elif name in _ARGUMENTS and parameter.default is parameter.empty:
            parser.add_argument(name, **_ARGUMENTS[name])
        elif name in _ARGUMENTS:
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(option, default=parameter.default, **_ARGUMENTS[name])


def _call_with_args(target: Callable, parsed_args: dict, *positional_args):
    kwargs = {}
    for name, parameter in inspect.signature(target).parameters.items():
        if is_dataclass(parameter.default):
            kwargs[name] = _call_with_args(type(parameter.default), parsed_args)
        elif name in _ARGUMENTS:
            kwargs[name] = parsed_args[name]
    return target(*positional_args, **kwargs)
