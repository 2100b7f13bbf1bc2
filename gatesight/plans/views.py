"""Dashboard panels, computed with table scans shared across all saved views."""

from dataclasses import asdict, fields
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatesight.functions.columns import alias_columns
from gatesight.functions.events import NORMAL_TYPE, is_labelled_anomaly, ranking_order
from gatesight.functions.numbers import null_as_zero, round_half_up
from gatesight.functions.rules import build_explanation
from gatesight.functions.times import format_utc, utc_date
from gatesight.operators.bisection import with_binary_search
from gatesight.operators.lookup import lookup
from gatesight.operators.multisets import union_all
from gatesight.operators.ranking import top_n_per_group, with_rank
from gatesight.operators.slicing import preceding_frame
from gatesight.parallel import memoize
from gatesight.plans.explain import compare_to_normal_bounds
from gatesight.plans.triage import Investigation
from gatesight.schema import FEATURES, SAVED_VIEW, to_ddl
from gatesight.sources.scratch import materialize

TABLE_ROWS = 500
HISTOGRAM_BINS = 40

# Push down each view's filters for up to this many views; beyond that, only their shared bounds.
MAX_PUSHED_VIEWS = 32

INVESTIGATION_FIELDS = [field.name for field in fields(Investigation)]

_SCORE_LEVELS = 1_000


def investigation_to_view(
    spark: SparkSession, investigation: Investigation
) -> DataFrame:
    """Convert an investigation to a single-row views DataFrame with `view_id` 0."""
    settings = {"view_id": 0, **asdict(investigation)}
    row = pa.table({name: [settings[name]] for name in SAVED_VIEW})
    return spark.createDataFrame(row, to_ddl(SAVED_VIEW))


class Panels:
    """Dashboard panels for a set of views, computed in at most three scans of the scored table.

    The first scan counts each view's matches by score level (a narrow score bucket) and label. This
    gives the counts and histogram bounds, and identifies the levels containing the rows to display.
    The second scan fetches those rows, and the third computes the histogram bin counts.
    """

    def __init__(self, scored: DataFrame, views: DataFrame, limit: int = TABLE_ROWS):
        self.scored = scored.filter(_build_scan_predicate(views, scored))
        self.views = views
        self.limit = limit
        score = F.col("anomaly_score")
        levels = self._matches(views).groupBy(
            "view_id", _score_level(), _counted_label()
        )
        aggregates = alias_columns(
            count=F.count("*"), low=F.min(score), high=F.max(score)
        )
        self._levels = materialize(levels.agg(*aggregates), "levels")
        self._contenders = memoize(self._fetch_contenders)

    def listed_events(self) -> DataFrame:
        """Return each view's top `limit` matches, with `view_rank` and the view's `match_count`."""
        candidates = self._contenders().filter(_score_level() >= F.col("min_level"))
        return top_n_per_group(
            candidates, "view_rank", ranking_order(candidates), ["view_id"], self.limit
        )

    def opened_events(self) -> DataFrame:
        """Return event details and features at each view's `selected_rank`, even beyond `limit`."""
        candidates = self._contenders().filter(_score_level() == F.col("opened_level"))
        return (
            with_rank(
                candidates, "rank_in_level", ranking_order(candidates), ["view_id"]
            )
            .filter(
                F.col("above_opened") + F.col("rank_in_level") == F.col("selected_rank")
            )
            .select(
                "view_id",
                "event_id",
                "user_id",
                format_utc("event_ts", "yyyy-MM-dd HH:mm:ss 'UTC'").alias("shown_time"),
                "source",
                _display_score(),
                "resource",
                "action",
                _display_attack_label().alias("shown_label"),
                *FEATURES,
            )
        )

    def score_histograms(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Count each view's scores in equal-width, right-inclusive bins, keeping empty bins."""
        score = F.col("anomaly_score")
        low = F.col("low")
        high = F.col("high")
        bounds = self._levels.groupBy("view_id").agg(
            *alias_columns(low=F.min(low), high=F.max(high))
        )
        view_ranges = self.views.join(
            bounds.withColumn("width", (high - low) / bins), "view_id"
        )

        def bin_edge(index: Column) -> Column:
            return low + F.col("width") * index

        # Compare against the bin edges directly to avoid rounding errors from dividing by the width.
        matched = self._matches(view_ranges)
        binned = with_binary_search(
            matched, "edges_below", bins - 1, lambda n: bin_edge(n + 1) < score
        )
        counts = binned.groupBy(
            "view_id", (F.col("edges_below") + 1).alias("bin_no")
        ).count()
        bin_no = F.col("bin_no")
        return (
            view_ranges.withColumn(
                "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
            )
            .join(counts, ["view_id", "bin_no"], "left")
            .select(
                "view_id",
                "bin_no",
                bin_edge(bin_no - 1).alias("lower_edge"),
                F.when(bin_no < bins, bin_edge(bin_no))
                .otherwise(high)
                .alias("upper_edge"),
                null_as_zero("count").alias("event_count"),
            )
        )

    def label_counts(self) -> DataFrame:
        """Count labelled events by attack pattern for each view that shows labels."""
        labelled = self._levels.filter(F.isnotnull("anomaly_type"))
        return labelled.groupBy("view_id", "anomaly_type").agg(
            F.sum("count").alias("event_count")
        )

    def _fetch_contenders(self) -> DataFrame:
        """Fetch matches in the score levels that contain a view's top rows or selected row."""
        higher_levels_window = preceding_frame(
            Window.partitionBy("view_id").orderBy(F.desc("level"))
        )
        levels = self._levels.groupBy("view_id", "level").agg(
            F.sum("count").alias("count")
        )
        levels = levels.withColumn(
            "higher", null_as_zero(F.sum("count").over(higher_levels_window))
        )
        is_selected_level = (F.col("selected_rank") - F.col("higher")).between(
            1, F.col("count")
        )
        aggregates = alias_columns(
            match_count=F.sum("count"),
            min_level=F.min(F.when(F.col("higher") < self.limit, F.col("level"))),
            opened_level=F.min(F.when(is_selected_level, F.col("level"))),
            above_opened=F.min(F.when(is_selected_level, F.col("higher"))),
        )
        view_bounds = (
            self.views.join(levels, "view_id")
            .groupBy(*self.views.columns)
            .agg(*aggregates)
        )
        matched = self._matches(materialize(view_bounds, "views"))
        is_candidate = (_score_level() >= F.col("min_level")) | (
            _score_level() == F.col("opened_level")
        )
        return materialize(matched.filter(is_candidate), "contenders")

    def _matches(self, views: DataFrame) -> DataFrame:
        """Join each event to the settings of every view whose filters it matches.

        A view selects one user or all users, and one source or all sources. Each event is exploded
        into these four join keys and equi-joined, so it is never compared with other users' views.
        """
        scored = self.scored
        scopes = {"user_scope": "user_id", "source_scope": "source"}
        for scope, column in scopes.items():
            exact_key = F.concat(F.lit("="), column)
            wildcard_key = F.lit("*")
            scored = scored.withColumn(
                scope, F.explode(F.array(exact_key, wildcard_key))
            )
            views = views.withColumn(scope, F.coalesce(exact_key, wildcard_key)).drop(
                column
            )
        in_date_range = utc_date("event_ts").between(
            F.col("date_from"), F.col("date_to")
        )
        return (
            lookup(scored, views, list(scopes))
            .filter(F.isnull("date_from") | F.isnull("date_to") | in_date_range)
            .filter(
                F.isnull("min_score") | (F.col("anomaly_score") >= F.col("min_score"))
            )
            .filter(~F.col("flagged_only") | F.col("predicted_anomaly"))
            .drop(*scopes)
        )


def ranked_table(listed: DataFrame) -> DataFrame:
    """Format the output of `Panels.listed_events` for the dashboard table."""
    display_type = F.when(F.col("show_labels"), F.col("anomaly_type"))
    return listed.select(
        "view_id",
        "view_rank",
        "match_count",
        "event_id",
        _display_score(),
        "user_id",
        format_utc("event_ts", "yyyy-MM-dd HH:mm").alias("shown_time"),
        "source",
        "resource",
        "action",
        display_type.alias("anomaly_type"),
        _display_attack_label().isNotNull().alias("highlighted"),
    )


def reasons(listed: DataFrame) -> DataFrame:
    """Return a human-readable explanation for each row of `Panels.listed_events`."""
    return listed.select(
        "view_id", "view_rank", "event_id", build_explanation().alias("explanation")
    )


def union_panels(
    listed: DataFrame, selected: DataFrame, histogram: DataFrame, labels: DataFrame
) -> DataFrame:
    """Union one view's panels as numbered items with a common schema, for a report or export."""
    feature_no = F.array_position(F.lit(list(FEATURES)), F.col("feature"))
    label_window = Window.partitionBy("view_id").orderBy(
        F.desc("event_count"), "anomaly_type"
    )

    def to_items(panel: str, df: DataFrame, item_no: Column, *exprs: str) -> DataFrame:
        numbered = df.withColumns(
            {"panel": F.lit(panel), "item_no": item_no.cast("int")}
        )
        return numbered.selectExpr("panel", "item_no", *exprs)

    feature_exprs = (
        "event_id",
        "feature_label AS caption",
        "feature_value AS item_value",
    )
    feature_bounds = compare_to_normal_bounds(selected)
    edge_exprs = ("lower_edge AS lower_bound", "upper_edge AS upper_bound")
    label_no = F.row_number().over(label_window)
    panels = [
        to_items("summary", selected, F.lit(1), "event_id", "explanation AS caption"),
        to_items(
            "ranked",
            listed,
            F.col("view_rank"),
            "event_id",
            "anomaly_score AS item_value",
        ),
        to_items("histogram", histogram, F.col("bin_no"), *edge_exprs, "event_count"),
        to_items(
            "why",
            feature_bounds,
            feature_no,
            *feature_exprs,
            "normal_bound AS upper_bound",
        ),
        to_items("labels", labels, label_no, "anomaly_type AS caption", "event_count"),
    ]
    return union_all(panels)


def _build_scan_predicate(views: DataFrame, scored: DataFrame) -> Column:
    """Build a pushdown predicate that selects a superset of the events matching any view."""
    filters = views.select(*INVESTIGATION_FIELDS).limit(MAX_PUSHED_VIEWS + 1).collect()
    if len(filters) > MAX_PUSHED_VIEWS:
        bound_aggs = {
            "date_from": F.min,
            "date_to": F.max,
            "min_score": F.min,
            "flagged_only": F.min,
        }
        shared_bounds = {
            n: F.when(F.bool_and(F.isnotnull(n)), agg(n))
            for n, agg in bound_aggs.items()
        }
        filters = views.agg(*alias_columns(**shared_bounds)).collect()
    conditions = (Investigation(**row.asDict()).condition(scored) for row in filters)
    return reduce(or_, conditions, F.lit(False))


def _score_level() -> Column:
    return F.floor(F.col("anomaly_score") * _SCORE_LEVELS).alias("level")


def _counted_label() -> Column:
    return F.when(
        F.col("show_labels") & is_labelled_anomaly(), F.col("anomaly_type")
    ).alias("anomaly_type")


def _display_score() -> Column:
    return round_half_up(F.col("anomaly_score"), 4).alias("shown_score")


def _display_attack_label() -> Column:
    label = F.col("anomaly_type")
    return F.when(F.col("show_labels") & (label != NORMAL_TYPE), label)
