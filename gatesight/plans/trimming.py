"""Per-user transfer size baselines with iterative outlier trimming.

Each trimming round removes every transfer above five times the mean of the retained transfers.
Rounds repeat until one removes nothing. A single aggregation identifies most transfers as
guaranteed inliers, so only the upper tail needs further processing.

Transfers are removed in descending size order, so one pass over the sorted tail simulates any
number of rounds. Each Spark iteration processes one page of every unconverged user's tail. Most
users converge on the first page; the rest resume from their last threshold, advancing by at least
one round per iteration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesight.functions.events import (
    has_user_and_timestamp,
    is_transfer,
    transferred_bytes,
)
from gatesight.functions.features import MIN_HISTORY_EVENTS
from gatesight.functions.numbers import (
    EXACT_SUM_TYPE,
    clip_lower,
    mean_from_sum,
    integer_divide,
)
from gatesight.functions.rules import LARGE_TRANSFER_RATIO
from gatesight.operators.lookup import lookup
from gatesight.operators.multisets import union_all
from gatesight.operators.ranking import top_n_per_group
from gatesight.operators.slicing import cumulative_frame
from gatesight.sources.scratch import materialize

_BANDS_PER_DOUBLING = 2
_SIZES_PER_PAGE = 200_000
_MAX_TRANSFER_BYTES = 2**63 - 1

_RETAINED_COLUMNS = ("kept_count", "kept_bytes")
_UNTRIMMED_COLUMNS = ("user_id", "transfer_count", "raw_mean")


def compute_trimmed_bytes_baseline(
    events: DataFrame, page_size: int = _SIZES_PER_PAGE
) -> DataFrame:
    """Return each user's transfer count and mean before and after trimming, and the round count.

    Users with fewer than `MIN_HISTORY_EVENTS` transfers are excluded.
    """
    transfers = events.filter(has_user_and_timestamp() & is_transfer()).select(
        "user_id",
        "event_id",
        "bytes",
        F.lit(1).alias("kept_count"),
        transferred_bytes().alias("kept_bytes"),
    )
    retained = materialize(_collapse_guaranteed_inliers(transfers), "kept-transfers")
    mean = mean_from_sum("kept_bytes", "kept_count")
    initial_stats = {
        "transfer_count": F.col("kept_count"),
        "raw_mean": mean,
        "round_count": F.lit(0),
    }
    users = (
        _sum_per_user(retained)
        .filter(F.col("kept_count") >= MIN_HISTORY_EVENTS)
        .withColumns(initial_stats)
    )

    converged = []
    while True:
        trimmed = materialize(_trim_page(users, retained, page_size), "trimming")
        converged.append(trimmed.filter("settled"))
        pending = trimmed.filter("NOT settled")
        if pending.isEmpty():
            break
        with_limits = lookup(retained, pending.select("user_id", "limit"), ["user_id"])
        retained = materialize(
            with_limits.filter("bytes <= limit").drop("limit"), "kept-transfers"
        )
        users = pending.select(*_UNTRIMMED_COLUMNS, "round_count").join(
            _sum_per_user(retained), "user_id"
        )

    clean_mean = mean.alias("clean_mean")
    return union_all(converged).select(
        *_UNTRIMMED_COLUMNS, "kept_count", clean_mean, "round_count"
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _RETAINED_COLUMNS]


def _sum_per_user(transfers: DataFrame) -> DataFrame:
    return transfers.groupBy("user_id").agg(*_sum_aggregates())


def _collapse_guaranteed_inliers(transfers: DataFrame) -> DataFrame:
    """Collapse each user's guaranteed inliers into one row with their totals and maximum size.

    Transfers up to a given size are guaranteed inliers if trimming them alone removes none, since
    larger transfers can only raise the mean. This is checked at the maximum of each size band.
    """
    band = F.floor(F.log2(clip_lower(1, F.col("bytes"))) * _BANDS_PER_DOUBLING).alias(
        "band"
    )
    cumulative_window = cumulative_frame(Window.partitionBy("user_id").orderBy("band"))
    inliers = (
        transfers.groupBy("user_id", band)
        .agg(F.max("bytes").alias("reach"), *_sum_aggregates())
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _RETAINED_COLUMNS}
        )
        .filter(
            F.col("reach")
            <= _outlier_threshold(F.col("kept_count"), F.col("kept_bytes"))
        )
        .groupBy("user_id")
        .agg(
            *(
                F.max_by(name, "band").alias(name)
                for name in ("reach", *_RETAINED_COLUMNS)
            )
        )
    )
    inliers = materialize(inliers, "staying")
    tail = lookup(transfers, inliers.drop(*_RETAINED_COLUMNS), ["user_id"]).filter(
        "bytes > reach"
    )
    return union_all([tail.drop("reach"), inliers.withColumnRenamed("reach", "bytes")])


def _trim_page(users: DataFrame, transfers: DataFrame, page_size: int) -> DataFrame:
    size_desc_keys = [F.bitwise_not("bytes"), "event_id"]
    pages = (
        top_n_per_group(transfers, "position", size_desc_keys, ["user_id"], page_size)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("bytes"), asc=False).alias("sizes"))
    )
    initial_state = F.struct(
        "kept_count",
        "kept_bytes",
        "round_count",
        F.lit(_MAX_TRANSFER_BYTES).alias("limit"),
        F.lit(False).alias("settled"),
    )
    final_state = F.aggregate("sizes", initial_state, _trim_step)
    return (
        users.join(pages, "user_id")
        .withColumn("state", final_state)
        .select(*_UNTRIMMED_COLUMNS, "state.*")
    )


def _trim_step(state: Column, size: Column) -> Column:
    """Trim the largest retained size in the current or next round; otherwise mark as converged."""
    count = state["kept_count"]
    total = state["kept_bytes"]
    next_threshold = _outlier_threshold(count, total)
    trimmed_state = state.withField("kept_count", count - 1).withField(
        "kept_bytes", total - size
    )
    next_round_state = trimmed_state.withField("round_count", state["round_count"] + 1)
    return (
        F.when(state["settled"], state)
        .when(size > state["limit"], trimmed_state)
        .when(
            size > next_threshold, next_round_state.withField("limit", next_threshold)
        )
        .otherwise(state.withField("settled", F.lit(True)))
    )


def _outlier_threshold(count: Column, total: Column) -> Column:
    """Return the largest size a round retains. Integer arithmetic avoids rounding errors."""
    scaled_total = F.greatest(total, count) * LARGE_TRANSFER_RATIO
    return integer_divide(
        F.least(scaled_total, count.cast(EXACT_SUM_TYPE) * _MAX_TRANSFER_BYTES), count
    )
