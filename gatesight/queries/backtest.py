"""Queries for injecting synthetic attacks and backtesting the detector against them."""

from pyspark.sql import DataFrame, SparkSession

from gatesight.jobs import backtest as jobs
from gatesight.plans.attacks import AttackInjector
from gatesight.sources.scratch import create_temp_folder
from gatesight.sources.tables import read_table, read_tables


def plant_off_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate labelled 3 a.m. logins for the scheduled users."""
    return _create_injector(spark, data_dir, directory="user_directory").off_hours()


def plant_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate labelled logins from two countries within ten minutes for the scheduled users."""
    return _create_injector(
        spark, data_dir, directory="user_directory"
    ).impossible_travel()


def plant_priv_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate labelled deletes on watched resources that the scheduled users never access."""
    return _create_injector(
        spark, data_dir, watched="watched_resources"
    ).priv_escalation()


def plant_volume_exfil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate labelled transfers of 40 to 60 times the baseline size for the scheduled users."""
    return _create_injector(spark, data_dir).volume_exfil()


def plant_failed_storm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate labelled bursts of failed logins ending in a success for the scheduled users."""
    return _create_injector(spark, data_dir).failed_storm()


def apply_attack_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events with all scheduled attacks injected, in time order."""
    return jobs.plant_attacks(spark, data_dir, create_temp_folder(spark, "planted"))[
        "labelled_events"
    ]


def skipped_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schedule entries that inject no events, with the reason so they can be fixed."""
    injector = AttackInjector(
        *read_tables(spark, data_dir, *jobs.ATTACK_INJECTION_TABLES)
    )
    return injector.skipped_entries(injector.all_patterns())


def backtest_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detection per attack pattern for a forest fitted on stored and injected events."""
    return jobs.backtest(spark, data_dir, create_temp_folder(spark, "backtest"))[
        "catch_report"
    ]


def _create_injector(
    spark: SparkSession, data_dir: str, **further_tables: str
) -> AttackInjector:
    extra_dfs = {
        param: read_table(spark, data_dir, name)
        for param, name in further_tables.items()
    }
    return AttackInjector(
        *read_tables(spark, data_dir, "access_events", "attack_schedule"), **extra_dfs
    )
