"""Jobs that build the tables for the analyst dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.rules import build_explanation
from gatesight.parallel import run_concurrently
from gatesight.plans import explain, triage, views
from gatesight.sources import scratch
from gatesight.sources.output import OutputDirectory, Tables


@scratch.scope()
def refresh_dashboard(
    spark: SparkSession, scored_path: str, views_path: str, out_dir: str
) -> Tables:
    """Write one table per dashboard panel, covering all saved views.

    The scored table is scanned five times, regardless of the number of views.
    """
    out = OutputDirectory(spark, out_dir)
    scored = spark.read.parquet(scored_path)
    saved_views = spark.read.parquet(views_path)

    def write_overview() -> None:
        totals = triage.user_totals(scored)
        out.write_all(
            headline_report=triage.compute_headline_metrics(scored, totals),
            filter_choices=lambda: triage.filter_choices(totals),
        )

    run_concurrently(
        spark, [lambda: _write_panels(out, scored, saved_views), write_overview]
    )
    return out.tables


@scratch.scope()
def investigate(
    spark: SparkSession,
    scored_path: str,
    out_dir: str,
    investigation: triage.Investigation = triage.Investigation(),
    all_findings: bool = True,
) -> Tables:
    """Build every dashboard panel for a single set of filters.

    Writes one table per panel, their union as `panels`, and a `headline_report` over the unfiltered
    table. `all_findings` also writes every matching event to `findings`, with its `explanations`.
    """
    out = OutputDirectory(spark, out_dir)
    scored = spark.read.parquet(scored_path)

    def write_view() -> None:
        listed_events = _write_panels(
            out, scored, views.investigation_to_view(spark, investigation)
        )
        other_panels = map(
            out.tables.get, ("opened_events", "score_histograms", "label_counts")
        )
        out.write("panels", views.union_panels(listed_events, *other_panels))

    tables = {"headline_report": triage.compute_headline_metrics(scored)}
    if all_findings:
        tables["findings"] = lambda: triage.investigate(scored, investigation)
        tables["explanations"] = explain.explanations(
            scored.filter(investigation.condition(scored))
        )
    run_concurrently(spark, [write_view, lambda: out.write_all(**tables)])
    return out.tables


def investigate_view(
    spark: SparkSession,
    scored_path: str,
    views_path: str,
    view_id: int,
    out_dir: str,
    all_findings: bool = True,
) -> Tables:
    """Run `investigate` with the settings of a saved view."""
    view = spark.read.parquet(views_path).filter(F.col("view_id") == view_id).first()
    if view is None:
        raise LookupError(f"there is no view {view_id} in {views_path}")
    settings = triage.Investigation(
        **{name: view[name] for name in views.INVESTIGATION_FIELDS}
    )
    return investigate(spark, scored_path, out_dir, settings, all_findings)


def _write_panels(
    out: OutputDirectory, scored: DataFrame, saved_views: DataFrame
) -> DataFrame:
    """Write the view-specific panels and return the listed events."""
    panels = views.Panels(scored, saved_views)

    def write_listed_events() -> DataFrame:
        listed_events = panels.listed_events()
        out.write_all(
            ranked_table=views.ranked_table(listed_events),
            reasons=views.reasons(listed_events),
        )
        return listed_events

    def write_opened_events() -> None:
        opened_events = panels.opened_events().withColumn(
            "explanation", build_explanation()
        )
        opened_events = out.write("opened_events", opened_events)
        out.write(
            "opened_features",
            explain.compare_to_normal_bounds(opened_events, ["view_id", "event_id"]),
        )

    def write_counts() -> None:
        out.write_all(
            score_histograms=panels.score_histograms, label_counts=panels.label_counts
        )

    return run_concurrently(
        out.spark, [write_listed_events, write_opened_events, write_counts]
    )[0]
