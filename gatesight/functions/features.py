"""The eight behavioural features, computed from the aggregates in `plans.history`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatesight.functions.events import is_login, is_transfer
from gatesight.functions.numbers import (
    clip_lower,
    mean_from_sum,
    integer_divide,
    sample_stddev_from_sums,
)
from gatesight.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
)

# Feature settings: minimum history for a reliable baseline, lookback window for recent activity,
# lower bound on the hour standard deviation, and minimum plausible travel time between countries.
MIN_HISTORY_EVENTS = 5
RECENT_WINDOW_MICROS = MICROS_PER_DAY
MIN_HOUR_STDDEV = 0.5
MIN_TRAVEL_SECONDS = 120 * SECONDS_PER_MINUTE


def has_baseline() -> Column:
    """Check whether the user has enough prior events for a baseline."""
    return F.col("prior_count") >= MIN_HISTORY_EVENTS


def history_days() -> Column:
    """Return fractional days since the user's first event, with a minimum of 1."""
    return clip_lower(1.0, (F.col("micros") - F.col("history_start")) / MICROS_PER_DAY)


def hour_deviation() -> Column:
    """Return the event hour's absolute z-score against prior events. Hours do not wrap around."""
    deviation = F.abs(F.col("event_hour") - mean_from_sum("prior_hours", "prior_count"))
    stddev = sample_stddev_from_sums(
        "prior_hours", "prior_squared_hours", "prior_count"
    )
    return F.when(
        has_baseline(), deviation / clip_lower(MIN_HOUR_STDDEV, stddev)
    ).otherwise(0.0)


def access_count_ratio() -> Column:
    """Return the ratio of events in the last 24 hours to the historical daily average."""
    return _ratio_to_daily_average("recent_count", "prior_count")


def distinct_resources_ratio() -> Column:
    """Divide distinct resources since midnight by all-time distinct resources per history day."""
    return _ratio_to_daily_average("distinct_today", "distinct_ever")


def bytes_ratio() -> Column:
    """Return transfer size over the prior mean; 1 for non-transfers or insufficient history."""
    mean_bytes = clip_lower(1.0, mean_from_sum("prior_transferred", "prior_transfers"))
    is_comparable = is_transfer() & (F.col("prior_transfers") >= MIN_HISTORY_EVENTS)
    return F.when(is_comparable, F.col("bytes") / mean_bytes).otherwise(1.0)


def previous_country() -> Column:
    """For logins, return the previous login's country, even if it is null."""
    return F.when(is_login(), F.col("previous_login.country"))


def gap_seconds() -> Column:
    """For logins, return the whole seconds elapsed since the previous login."""
    elapsed_micros = F.col("micros") - F.col("previous_login.micros")
    return F.when(is_login(), integer_divide(elapsed_micros, MICROS_PER_SECOND))


def geo_change_score() -> Column:
    """Return 2 for impossible travel between logins, 1 for any other country change, else 0."""
    country_changed = F.col("country") != previous_country()
    return (
        F.when(country_changed & (gap_seconds() < MIN_TRAVEL_SECONDS), 2.0)
        .when(country_changed, 1.0)
        .otherwise(0.0)
    )


def failed_attempt_count() -> Column:
    """Return the number of failed sign-ins in the last 24 hours."""
    return F.col("recent_failures").cast("int")


def is_first_time_resource() -> Column:
    """Return 1 if this is the user's first access to the resource, else 0."""
    return F.col("is_new_resource").cast("int")


def is_rare_action() -> Column:
    """Return the fraction of prior events without this action; 0 if no action or no history."""
    is_comparable = F.col("action").isNotNull() & (F.col("prior_count") > 0)
    return F.when(
        is_comparable, 1 - F.col("same_action_count") / F.col("prior_count")
    ).otherwise(0.0)


def _ratio_to_daily_average(current_col: str, total_col: str) -> Column:
    daily_average = clip_lower(1.0, F.col(total_col) / history_days())
    return F.when(has_baseline(), F.col(current_col) / daily_average).otherwise(1.0)
