"""Merge injected attacks with the stored events and measure detection rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import explode_records
from gatesight.functions.events import score_desc_sort_keys
from gatesight.functions.numbers import null_as_zero, divide_or_zero
from gatesight.operators.multisets import union_all
from gatesight.operators.ranking import top_n, with_rank
from gatesight.plans.attacks import STEP_MINUTES
from gatesight.plans.evaluation import MAX_TOP_K
from gatesight.schema import EVENT

# Row lineage: 'stored' with the event ID, or 'planted' with the schedule entry ID and attack step.
ORIGIN_COLUMNS = ("origin", "origin_id", "step")


def merge_injected_events(store: DataFrame, injected_events: DataFrame) -> DataFrame:
    """Union stored and injected events, tag their origin and number them in time order."""
    stored_origin = {
        "origin": F.lit("stored"),
        "origin_id": F.col("event_id"),
        "step": F.lit(0),
    }
    injected_origin = {"origin": F.lit("planted"), "origin_id": F.col("entry_id")}
    merged = union_all(
        [store.withColumns(stored_origin), injected_events.withColumns(injected_origin)]
    )
    sort_keys = [F.isnull("event_ts"), "event_ts", _is_injected(), "origin_id", "step"]
    ranked = with_rank(
        merged.select(*ORIGIN_COLUMNS, *EVENT), "event_seq", sort_keys, start=0
    )
    return ranked.select(*ORIGIN_COLUMNS, "event_seq", *EVENT)


def compute_detection_rates(scored: DataFrame) -> DataFrame:
    """Compute detection metrics per attack pattern from scored `merge_injected_events` output."""
    top_events = top_n(scored, "rank", score_desc_sort_keys("event_seq"), MAX_TOP_K)
    is_unranked = F.isnull("rank")
    attacks = (
        union_all([scored, top_events])
        .filter(_is_injected())
        .groupBy("anomaly_type", "origin_id")
        .agg(
            F.count_if(is_unranked).alias("planted"),
            F.count_if(~is_unranked).alias("caught"),
            F.count_if(is_unranked & F.col("predicted_anomaly")).alias("flagged"),
        )
    )

    def build_metrics(pattern: str) -> dict:
        is_pattern = F.col("anomaly_type") == pattern
        injected_count, top_k_count, flagged_count = (
            null_as_zero(F.sum(F.when(is_pattern, F.col(name))))
            for name in ("planted", "caught", "flagged")
        )
        return {
            "attack_pattern": pattern,
            "attack_count": F.count_if(is_pattern),
            "planted_count": injected_count,
            "caught_top_200": top_k_count,
            "flagged_count": flagged_count,
            "attacks_flagged": F.count_if(is_pattern & (F.col("flagged") > 0)),
            "detection_rate": divide_or_zero(top_k_count, injected_count),
        }

    return attacks.agg(explode_records(map(build_metrics, STEP_MINUTES)))


def _is_injected() -> Column:
    return F.col("origin") == "planted"
