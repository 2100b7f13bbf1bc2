"""End-to-end detection pipeline, from raw feeds to ranked events."""

from fractions import Fraction

from pyspark.sql import SparkSession

from gatesight.functions.events import score_desc_sort_keys
from gatesight.jobs.detect import detect_anomalies
from gatesight.jobs.features import build_features
from gatesight.jobs.ingest import IngestOptions, ingest_feeds
from gatesight.model.forest import ForestSettings
from gatesight.operators.ranking import with_rank
from gatesight.plans.detection import CONTAMINATION
from gatesight.sources import files
from gatesight.sources.output import OutputDirectory, Tables

STAGES = ("ingest", "features", "detect", "rank")


def feeds_to_scores(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    stage: str | None = None,
    intake: IngestOptions = IngestOptions(),
    settings: ForestSettings = ForestSettings(),
    contamination: Fraction = CONTAMINATION,
) -> Tables:
    """Run the ingest, features, detect and rank stages, each reading the previous stage's output.

    An interrupted run resumes at the first incomplete stage; after a completed run, the job starts
    over. Passing `stage` runs only that stage and marks the downstream stages as pending.
    """
    out = OutputDirectory(spark, out_dir)
    events_path, features_path, progress_path = map(
        out.path, ("events", "features", "_finished_stages")
    )
    stage_runners = {
        "ingest": lambda: ingest_feeds(spark, raw_dir, out_dir, intake),
        "features": lambda: build_features(spark, events_path, out_dir),
        "detect": lambda: detect_anomalies(
            spark, features_path, out_dir, settings, contamination
        ),
        "rank": lambda: _rank(spark, out_dir),
    }
    for stage_index in _get_pending_stages(
        stage, finished=int(files.read_text_file(spark, progress_path) or 0)
    ):
        files.write_note(spark, progress_path, str(stage_index))
        out.tables |= stage_runners[STAGES[stage_index]]()
        files.write_note(spark, progress_path, str(stage_index + 1))
    return out.tables


def _get_pending_stages(stage: str | None, finished: int) -> range:
    if stage is None:
        return range(finished if finished < len(STAGES) else 0, len(STAGES))
    stage_index = STAGES.index(stage)
    if stage_index > finished:
        raise ValueError(
            f"stage {stage!r} needs stage {STAGES[finished]!r} to finish first"
        )
    return range(stage_index, stage_index + 1)


def _rank(spark: SparkSession, out_dir: str) -> Tables:
    out = OutputDirectory(spark, out_dir)
    scored = spark.read.parquet(out.path("scored")).drop("event_week")
    out.write(
        "ranked", with_rank(scored, "score_rank", score_desc_sort_keys("event_seq"))
    )
    return out.tables
