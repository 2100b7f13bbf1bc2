"""Weekly retraining job that scores each week with the previous week's model."""

import datetime as dt
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.events import event_week, model_inputs
from gatesight.functions.numbers import EXACT_SUM_TYPE
from gatesight.functions.times import within_dates
from gatesight.model import store
from gatesight.model.forest import ForestSettings
from gatesight.parallel import run_concurrently
from gatesight.plans.detection import CONTAMINATION, detect, train
from gatesight.schema import Schema, to_ddl, identity_columns
from gatesight.sources import files
from gatesight.sources.output import Tables
from gatesight.sources.versioned import VERSION, VersionedTable, date_to_version

MIN_TRAINING_ROWS = 2

WEEKLY_SCORE_SCHEMA: Schema = {
    "event_id": "bigint",
    "user_id": "string",
    "event_ts": "timestamp",
    "model_week": "date",
    "anomaly_score": "double",
    "cutoff": "double",
    "predicted_anomaly": "boolean",
}


def retrain_weekly(
    spark: SparkSession,
    features_path: str,
    out_dir: str,
    settings: ForestSettings = ForestSettings(),
    contamination: Fraction = CONTAMINATION,
) -> Tables:
    """Fit a model on each week (Monday to Sunday, UTC) and score the following week with it.

    Writes one model per week under `models`, and `weekly_scores`. A completed week is skipped if
    the settings, its rows and the following week's rows are all unchanged, so a rerun processes
    only new, incomplete or changed weeks.
    """
    features = spark.read.parquet(features_path)
    key = identity_columns(features.columns)[0]
    scores_table = VersionedTable(spark, files.join(out_dir, "weekly_scores"))
    row_hash = F.xxhash64(key, "user_id", "event_ts", *model_inputs()).cast(
        EXACT_SUM_TYPE
    )
    totals = features.groupBy(event_week()).agg(F.count("*"), F.sum(row_hash)).collect()
    week_stats = {
        week: (row_count, int(checksum)) for week, row_count, checksum in totals if week
    }

    def retrain(week: dt.date) -> None:
        next_week = week + dt.timedelta(weeks=1)
        model_path = files.join(out_dir, "models", week.isoformat())
        marker_path = files.join(model_path, "_finished_with")
        fingerprint = f"{settings} {float(contamination)} {week_stats[week]} {week_stats.get(next_week)}"
        if files.read_text_file(spark, marker_path) == fingerprint:
            return
        files.write_note(spark, marker_path, "")
        model = train(_filter_to_week(features, week), settings, contamination, key)
        store.save(spark, model, model_path)
        metadata_columns = {"model_week": F.lit(week), "cutoff": F.lit(model.cutoff)}
        scored = detect(_filter_to_week(features, next_week), model).withColumns(
            metadata_columns
        )
        scores_table.commit(date_to_version(week), scored.select(*WEEKLY_SCORE_SCHEMA))
        files.write_note(spark, marker_path, fingerprint)

    weeks = sorted(
        week
        for week, (row_count, _) in week_stats.items()
        if row_count >= MIN_TRAINING_ROWS
    )
    if not weeks:
        return {"weekly_scores": spark.createDataFrame([], to_ddl(WEEKLY_SCORE_SCHEMA))}
    run_concurrently(spark, (partial(retrain, week) for week in weeks))
    return {
        "weekly_scores": scores_table.scan(
            [date_to_version(week) for week in weeks]
        ).drop(VERSION)
    }


def _filter_to_week(features: DataFrame, week_start: dt.date) -> DataFrame:
    if "event_week" in features.columns:
        return features.filter(F.col("event_week") == week_start)
    return features.filter(
        within_dates("event_ts", week_start, week_start + dt.timedelta(days=6))
    )
