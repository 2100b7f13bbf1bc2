"""Jobs that fit models and score events."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.events import event_week, score_desc_sort_keys
from gatesight.functions.numbers import round_half_up
from gatesight.jobs.daily import get_changed_features
from gatesight.model import store
from gatesight.model.forest import ForestSettings
from gatesight.operators.ranking import with_rank
from gatesight.parallel import run_concurrently
from gatesight.plans import evaluation
from gatesight.plans.detection import (
    CONTAMINATION,
    compute_feature_contributions,
    detect,
    train,
    train_and_score,
)
from gatesight.plans.ingest import latest_load_date
from gatesight.schema import FEATURES, identity_columns
from gatesight.sources import scratch
from gatesight.sources.output import OutputDirectory, Tables

# Round scores before ranking a load so that floating-point noise cannot reorder ties.
_RANKING_DECIMALS = 9


@scratch.scope()
def detect_anomalies(
    spark: SparkSession,
    features_path: str,
    out_dir: str,
    settings: ForestSettings = ForestSettings(),
    contamination: Fraction = CONTAMINATION,
) -> Tables:
    """Fit an isolation forest on a feature table, score every event and flag anomalies.

    Writes `model`, `scored` (partitioned by week), and a `validation_report` and `pattern_report`
    evaluated against the labels.
    """
    out = OutputDirectory(spark, out_dir)
    features = spark.read.parquet(features_path)
    key = identity_columns(features.columns)[0]
    model, scored = train_and_score(features, settings, contamination, key)
    store.save(spark, model, out.path("model"))
    write_tasks = [
        lambda: _write_scored(out, scored),
        lambda: out.write(
            "validation_report", evaluation.compute_validation_metrics(scored, key)
        ),
        lambda: out.write("pattern_report", evaluation.pattern_detection(scored, key)),
    ]
    run_concurrently(spark, write_tasks)
    return out.tables


def train_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
    contamination: Fraction = CONTAMINATION,
) -> Tables:
    """Fit an isolation forest on a feature table and save it with its cutoff for later scoring."""
    features = spark.read.parquet(features_path)
    key = identity_columns(features.columns)[0]
    store.save(spark, train(features, settings, contamination, key), model_path)
    return {"nodes": store.read_nodes(spark, model_path)}


def score_events(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    out_dir: str,
    cutoff: float | None = None,
) -> Tables:
    """Score a feature table with a saved model. Writes `scored`, including the cutoff used."""
    out = OutputDirectory(spark, out_dir)
    model = store.load(spark, model_path, cutoff)
    scored = detect(spark.read.parquet(features_path), model)
    _write_scored(out, scored.withColumn("cutoff", F.lit(model.cutoff)))
    return out.tables


def attribute_scores(
    spark: SparkSession, features_path: str, model_path: str, out_dir: str
) -> Tables:
    """Compute per-event feature contributions with a saved model. Writes `contributions`."""
    out = OutputDirectory(spark, out_dir)
    model = store.load(spark, model_path)
    out.write(
        "contributions",
        compute_feature_contributions(spark.read.parquet(features_path), model.forest),
    )
    return out.tables


@scratch.scope()
def score_load(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    out_dir: str,
    load_date: dt.date | None = None,
    cutoff: float | None = None,
) -> Tables:
    """Score and rank one daily load (the latest by default), computing features from full history.

    Writes only that load's partition of `load_scores`.
    """
    out = OutputDirectory(spark, out_dir)
    model = store.load(spark, model_path, cutoff)
    events = spark.read.parquet(store_path)
    load_date = load_date or latest_load_date(events)
    new_features = (
        get_changed_features(events, load_date, out_dir)
        .filter(F.col("change_kind") == "inserted")
        .select("event_id", "user_id", "event_ts", "source", *FEATURES)
    )
    scored = scratch.materialize(detect(new_features, model), "load-scores")
    sort_keys = score_desc_sort_keys(
        score=round_half_up(F.col("anomaly_score"), _RANKING_DECIMALS)
    )
    out.write_load("load_scores", with_rank(scored, "load_rank", sort_keys), load_date)
    return out.tables


def _write_scored(out: OutputDirectory, scored: DataFrame) -> None:
    out.write(
        "scored", scored.drop("event_week").select("*", event_week()), "event_week"
    )
