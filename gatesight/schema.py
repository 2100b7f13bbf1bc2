"""Schemas of the tables shared between pipeline stages."""

from collections.abc import Collection, Mapping

Schema = Mapping[str, str]

LABELS: Schema = {"is_anomaly": "boolean", "anomaly_type": "string"}

FEED_LINE: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "feed": "string",
    "raw_line": "string",
}

EVENT: Schema = {
    "user_id": "string",
    "event_ts": "timestamp",
    "source": "string",
    "country": "string",
    "ip": "string",
    "resource": "string",
    "action": "string",
    "status": "string",
    "bytes": "bigint",
    "session_minutes": "int",
    **LABELS,
}

STORED_EVENT: Schema = {"event_id": "bigint", **EVENT, "load_date": "date"}

# The eight behavioural features, in the order that the model and the reports use.
FEATURES: Schema = {
    "hour_deviation": "double",
    "access_count_ratio": "double",
    "distinct_resources_ratio": "double",
    "bytes_ratio": "double",
    "geo_change_score": "double",
    "failed_attempt_count": "int",
    "is_first_time_resource": "int",
    "is_rare_action": "double",
}

# Event columns retained alongside the features, so analysts can interpret a row without a join.
CONTEXT: Schema = {
    "user_id": "string",
    "event_ts": "timestamp",
    "source": "string",
    "event_hour": "int",
    "bytes": "bigint",
    "resource": "string",
    "action": "string",
    "status": "string",
    "country": "string",
}

FEATURIZED_EVENT: Schema = {"event_id": "bigint", **CONTEXT, **FEATURES, **LABELS}

SCORED_EVENT: Schema = {
    **FEATURIZED_EVENT,
    "anomaly_score": "double",
    "predicted_anomaly": "boolean",
}

FOREST_NODE: Schema = {
    "tree_no": "int",
    "node_no": "int",
    "feature": "string",
    "threshold": "double",
    "sample_count": "int",
}

ACCOUNT: Schema = {"user_id": "string", "persona": "string", "home_country": "string"}

WATCHED_RESOURCE: Schema = {"resource": "string", "owner_area": "string"}

SCHEDULED_ATTACK: Schema = {
    "entry_id": "bigint",
    "attack_pattern": "string",
    "user_id": "string",
    "attack_date": "date",
}

SAVED_VIEW: Schema = {
    "view_id": "bigint",
    "user_id": "string",
    "source": "string",
    "date_from": "date",
    "date_to": "date",
    "min_score": "double",
    "flagged_only": "boolean",
    "show_labels": "boolean",
    "selected_rank": "int",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def identity_columns(columns: Collection[str]) -> list[str]:
    """Return an event's key columns, starting with the numeric tiebreaker for equal timestamps.

    The tiebreaker is `event_id` in the event store. Newly ingested feeds use `event_seq`, and their
    `event_id` is just that number as a padded string.
    """
    return ["event_seq", "event_id"] if "event_seq" in columns else ["event_id"]
