"""Jobs that evaluate detection by injecting synthetic attacks into a copy of the event store."""

from fractions import Fraction

from pyspark.sql import SparkSession

from gatesight.functions.draws import DEFAULT_SEED
from gatesight.jobs.detect import detect_anomalies
from gatesight.model.forest import ForestSettings
from gatesight.plans.attacks import AttackInjector
from gatesight.plans.backtest import (
    ORIGIN_COLUMNS,
    compute_detection_rates,
    merge_injected_events,
)
from gatesight.plans.detection import CONTAMINATION
from gatesight.plans.features import build_feature_table
from gatesight.sources import scratch
from gatesight.sources.output import OutputDirectory, Tables
from gatesight.sources.tables import read_tables

ATTACK_INJECTION_TABLES = (
    "access_events",
    "attack_schedule",
    "user_directory",
    "watched_resources",
)


@scratch.scope()
def plant_attacks(
    spark: SparkSession, data_dir: str, out_dir: str, seed: int = DEFAULT_SEED
) -> Tables:
    """Inject a data directory's scheduled attacks into its events without modifying the input.

    Writes `labelled_events`, and `skipped_entries` for schedule entries that produced no events.
    """
    out = OutputDirectory(spark, out_dir)
    injector = AttackInjector(
        *read_tables(spark, data_dir, *ATTACK_INJECTION_TABLES), seed
    )
    injected_events = injector.all_patterns()
    out.write_all(
        labelled_events=merge_injected_events(injector.store, injected_events),
        skipped_entries=injector.skipped_entries(injected_events),
    )
    return out.tables


@scratch.scope()
def backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: ForestSettings = ForestSettings(),
    contamination: Fraction = CONTAMINATION,
) -> Tables:
    """Inject scheduled attacks, rebuild features, refit the forest and report detection rates.

    Writes the injection and detection tables, and a `catch_report` covering only injected rows.
    """
    out = OutputDirectory(spark, out_dir)
    out.tables |= plant_attacks(spark, data_dir, out_dir, settings.seed)
    out.write(
        "features",
        build_feature_table(out.tables["labelled_events"], "event_seq", ORIGIN_COLUMNS),
    )
    out.tables |= detect_anomalies(
        spark, out.path("features"), out_dir, settings, contamination
    )
    out.write("catch_report", compute_detection_rates(out.tables["scored"]))
    return out.tables
