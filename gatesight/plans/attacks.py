"""Generate labelled synthetic attacks to inject among real events and measure detection rates.

A schedule specifies the pattern, target user and date of each attack. The generated events are
based on the victim's history in the event store: their typical hours, transfer sizes and resources.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import alias_columns
from gatesight.functions.draws import (
    DEFAULT_SEED,
    uniform_to_index,
    pick_element,
    uniform,
)
from gatesight.functions.events import has_user_and_timestamp
from gatesight.functions.numbers import clip_lower
from gatesight.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    add_seconds,
    utc_midnight,
    utc_date,
)
from gatesight.operators.lookup import lookup
from gatesight.operators.multisets import union_all
from gatesight.operators.picking import with_sampled_value
from gatesight.operators.summaries import with_summary
from gatesight.parallel import memoize, run_concurrently
from gatesight.plans.baselines import compute_user_stats, unused_resources
from gatesight.sources.scratch import materialize

# For each pattern, the offset of each step in minutes from the start of the attack.
STEP_MINUTES = {
    "off_hours": [0, 2],
    "impossible_travel": [0, 10],
    "priv_escalation": [0, 2, 4, 6, 8, 10, 12, 14],
    "volume_exfil": [0, 3, 6, 9, 12],
    "failed_storm": [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13],
}

# Sampling parameters for the generated attacks.
OFF_HOUR = 3
OFF_HOUR_MINUTES = 30
FOREIGN_COUNTRIES = ["JP", "BR", "AU", "ZA"]
EXFILTRATION_FACTORS = (40, 60)
ACTION_WEIGHTS = {"read": 7, "write": 2, "delete": 1}

# Maximum offset of the start hour from the victim's mean hour, for all patterns except off_hours.
_HOUR_JITTER = 2


class AttackInjector:
    """Generates the events of scheduled attacks. Output is deterministic for a given seed.

    `directory` is required only for the two patterns with logins, and the `watched` resources only
    for `priv_escalation`.
    """

    def __init__(
        self,
        store: DataFrame,
        schedule: DataFrame,
        directory: DataFrame | None = None,
        watched: DataFrame | None = None,
        seed: int = DEFAULT_SEED,
    ):
        self.store = store
        self.schedule = schedule
        self.directory = directory
        self.watched = watched
        self.seed = seed
        self._entries = materialize(
            _validate_schedule(schedule, store), "attack-entries"
        )
        self._apps = memoize(lambda: materialize(_get_distinct_apps(store), "apps"))

    def off_hours(self) -> DataFrame:
        """Generate a home-country login shortly after 3 a.m., then a successful sign-in."""
        is_login = F.col("step") == 0
        return _build_labelled_events(
            self._with_app(self._with_home(self._steps("off_hours"))),
            source=F.when(is_login, "vpn").otherwise("app"),
            country=F.when(is_login, F.col("home_country")),
            resource=F.when(~is_login, F.col("resource")),
            action=F.when(~is_login, "auth"),
            status=F.when(~is_login, "success"),
        )

    def impossible_travel(self) -> DataFrame:
        """Generate a home-country login, then a foreign login ten minutes later."""
        home_country = F.col("home_country")
        candidates = F.array_except(F.lit(FOREIGN_COUNTRIES), F.array(home_country))
        foreign_country = pick_element(self._draw("country"), candidates)
        return _build_labelled_events(
            self._with_home(self._steps("impossible_travel")),
            source=F.lit("vpn"),
            home_country=home_country,
            country=F.when(F.col("step") == 0, home_country).otherwise(foreign_country),
        )

    def priv_escalation(self) -> DataFrame:
        """Generate eight normal-sized deletes on watched resources the victim has never accessed."""
        steps = self._steps("priv_escalation")
        events = materialize(self._victims_events("priv_escalation"), "victims-events")
        unused = unused_resources(events, self.watched)
        targeted_steps = with_sampled_value(
            steps, unused, "resource", self._draw("target"), "resource", ["user_id"]
        )
        return _build_labelled_events(
            self._with_own(
                targeted_steps.filter(F.isnotnull("resource")), events, "bytes"
            ),
            source=F.lit("file"),
            resource=F.col("resource"),
            action=F.lit("delete"),
            bytes=F.col("bytes"),
        )

    def volume_exfil(self) -> DataFrame:
        """Generate five transfers of 40 to 60 times the victim's mean size, on files they use."""
        min_factor, max_factor = EXFILTRATION_FACTORS
        actions = [
            action for action, weight in ACTION_WEIGHTS.items() for _ in range(weight)
        ]
        steps = self._steps("volume_exfil").filter(F.isnotnull("mean_bytes"))
        baseline_bytes = clip_lower(1.0, F.col("mean_bytes"))
        return _build_labelled_events(
            self._with_own(steps, self._victims_events("volume_exfil"), "resource"),
            source=F.lit("file"),
            resource=F.col("resource"),
            action=pick_element(self._draw("action"), F.lit(actions)),
            usual_bytes=baseline_bytes,
            bytes=F.floor(
                baseline_bytes
                * (min_factor + (max_factor - min_factor) * self._draw("factor"))
            ),
        )

    def failed_storm(self) -> DataFrame:
        """Generate twelve failed sign-ins a minute apart, then a successful one."""
        is_last = F.col("step") == len(STEP_MINUTES["failed_storm"]) - 1
        return _build_labelled_events(
            self._with_app(self._steps("failed_storm")),
            source=F.lit("app"),
            resource=F.col("resource"),
            action=F.lit("auth"),
            status=F.when(is_last, "success").otherwise("fail"),
        )

    def all_patterns(self) -> DataFrame:
        """Generate the events of all five attack patterns."""
        patterns = [
            self.off_hours,
            self.impossible_travel,
            self.priv_escalation,
            self.volume_exfil,
            self.failed_storm,
        ]
        return materialize(
            union_all(run_concurrently(self.store.sparkSession, patterns)), "planted"
        )

    def skipped_entries(self, injected_events: DataFrame) -> DataFrame:
        """Return the schedule entries with no row in `injected_events`, and the skip reason."""
        reason = (
            F.when(F.isnotnull("obstacle"), F.col("obstacle"))
            .when(F.col("attack_pattern") == "volume_exfil", "no_transfers")
            .when(F.col("attack_pattern") == "priv_escalation", "no_unused_resource")
        )
        skipped = self._entries.join(injected_events, "entry_id", "left_anti")
        return skipped.select(*self.schedule.columns, reason.alias("reason"))

    def _feasible(self, pattern: str) -> DataFrame:
        return self._entries.filter(
            (F.col("attack_pattern") == pattern) & F.isnull("obstacle")
        )

    def _steps(self, pattern: str) -> DataFrame:
        step_offsets = F.posexplode(F.lit(STEP_MINUTES[pattern])).alias(
            "step", "offset_minutes"
        )
        seconds = (
            self._start_second(pattern) + F.col("offset_minutes") * SECONDS_PER_MINUTE
        )
        steps = self._feasible(pattern).select("*", step_offsets)
        return steps.withColumn(
            "event_ts", add_seconds(utc_midnight("attack_date"), seconds)
        )

    def _start_second(self, pattern: str) -> Column:
        random_fraction = uniform(self.seed, "moment", "entry_id")
        if pattern == "off_hours":
            minute = uniform_to_index(random_fraction, OFF_HOUR_MINUTES)
            return OFF_HOUR * SECONDS_PER_HOUR + minute * SECONDS_PER_MINUTE
        jitter_range = F.sequence(F.lit(-_HOUR_JITTER), F.lit(_HOUR_JITTER))
        jitter = pick_element(uniform(self.seed, "hour", "entry_id"), jitter_range)
        hour = F.least(F.lit(23), clip_lower(0, F.round("mean_hour") + jitter))
        return hour * SECONDS_PER_HOUR + uniform_to_index(
            random_fraction, SECONDS_PER_HOUR
        )

    def _draw(self, salt: str) -> Column:
        return uniform(self.seed, salt, "entry_id", "step")

    def _victims_events(self, pattern: str) -> DataFrame:
        victims = self._feasible(pattern).select("user_id").distinct()
        events = lookup(
            self.store.filter(has_user_and_timestamp()),
            victims,
            ["user_id"],
            "left_semi",
        )
        return events.select("event_id", "user_id", "source", "resource", "bytes")

    def _with_own(self, steps: DataFrame, events: DataFrame, column: str) -> DataFrame:
        """Add `column`, sampled from its non-null values in the victim's file events."""
        file_events = events.filter((F.col("source") == "file") & F.isnotnull(column))
        return with_sampled_value(
            steps, file_events, column, self._draw(column), "event_id", ["user_id"]
        )

    def _with_home(self, steps: DataFrame) -> DataFrame:
        return steps.join(
            self.directory.select("user_id", "home_country"), "user_id", "left"
        )

    def _with_app(self, steps: DataFrame) -> DataFrame:
        return with_sampled_value(
            steps, self._apps(), "resource", self._draw("app"), "resource"
        )


def _get_distinct_apps(store: DataFrame) -> DataFrame:
    return store.filter(F.col("source") == "app").select("resource").dropna().distinct()


def _validate_schedule(schedule: DataFrame, store: DataFrame) -> DataFrame:
    """Join victim statistics to the schedule, and record why an entry is invalid in `obstacle`."""
    victim_stats = compute_user_stats(
        lookup(store, schedule.select("user_id").distinct(), ["user_id"], "left_semi")
    )
    last_event_date = store.agg(utc_date(F.max("event_ts")).alias("last_date"))
    pattern = F.col("attack_pattern")
    skip_reason = (
        F.when(pattern.isNull() | ~pattern.isin(*STEP_MINUTES), "unknown_pattern")
        .when(F.isnull("mean_hour"), "unknown_user")
        .when(F.isnull("attack_date"), "missing_date")
        .when(F.col("attack_date") > F.col("last_date"), "after_last_event")
    )
    entries = schedule.join(victim_stats, "user_id", "left")
    return with_summary(entries, last_event_date).withColumn("obstacle", skip_reason)


def _build_labelled_events(steps: DataFrame, **columns: Column) -> DataFrame:
    event_columns = alias_columns(
        **columns, is_anomaly=F.lit(True), anomaly_type=F.col("attack_pattern")
    )
    return steps.select(
        "entry_id", "step", "user_id", "event_ts", "offset_minutes", *event_columns
    )
