"""Alert routing and tracking of staff actions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    to_json,
    when,
)

from caretrail.functions.text import lower_label
from caretrail.functions.vocabularies import UNKNOWN_UNIT
from caretrail.operators.changelog import DOCUMENT_NAME_COL, is_deletion
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.flatten import with_fields
from caretrail.operators.ordering import max_before, with_sequence_aggregates, previous
from caretrail.operators.reshape import min_row_per_key, stack_sources, join_aggregates
from caretrail.operators.skew import lookup_join
from caretrail.sources.payloads import NOTIFICATION

OPEN = "OPEN"

# Natural key of an alert. If a participant's alerts share a timestamp, actions go to the one with the lowest key.
ALERT_KEY = ["alert_type", DOCUMENT_NAME_COL, "form_index", "instrument", "rule_id"]
ACTION_KEY = ["action_document", "action_id"]
ACTION_COLUMNS = [*ACTION_KEY, PARTICIPANT, "acted_at", "status"]

ROUTE_COLUMNS = f"route_order long, route string, alert_domain string, {UNIT} string"
DEFAULT_ROUTES = [
    (1, "SUICIDE_RISK_CARE", "SUICIDE_RISK", None),
    (2, "CENTRAL", None, UNKNOWN_UNIT),
    (3, "UNIT", None, None),
]

# Until staff record their own actions, each status update of a participant's notification counts as an action.
NOTIFICATION_TO_ALERT_STATUS = {
    "sent": "ASSIGNED",
    "delivered": "IN_TREATMENT",
    "read": "RESOLVED",
    "failed": OPEN,
}


def notification_actions(changelog: DataFrame) -> DataFrame:
    """Convert notification changes to actions with the ``ACTION_COLUMNS``."""
    notification_status = lower_label("status_text")
    alert_status = coalesce(
        *(
            when(notification_status == name, status)
            for name, status in NOTIFICATION_TO_ALERT_STATUS.items()
        )
    )
    changes = with_fields(
        changelog.filter(~is_deletion()), NOTIFICATION, "user_id", "status_text"
    )
    return changes.select(
        DOCUMENT_NAME_COL, "event_id", "user_id", "changed_at", alert_status
    ).toDF(*ACTION_COLUMNS)


def route_alerts(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``route`` of the matching rule with the lowest ``route_order``, or null if none matches.

    Every other column of ``routes`` must equal the alert column of the same name; null acts as a wildcard.
    Each alert gets one join key per subset of those columns, which avoids a cross join with the rules. Only
    the first lookup row carries the alert's payload, so the alerts are read and shuffled once.
    """
    match_cols = routes.drop("route_order", "route").columns

    def build_join_key(cols: Sequence[str]) -> Column:
        return to_json(struct(lit(0), *cols), {"ignoreNullFields": "true"})

    subsets = (
        cols
        for size in range(len(match_cols) + 1)
        for cols in combinations(match_cols, size)
    )
    lookups = alerts.select(
        "*", posexplode(array(*map(build_join_key, subsets))).alias("_lookup", "_match")
    )
    is_first_lookup = col("_lookup") == 0
    payload_cols = alerts.drop("alert_id").columns
    keyed = lookups.withColumns(
        {name: when(is_first_lookup, col(name)) for name in payload_cols}
    )
    rules = routes.select(
        build_join_key(match_cols).alias("_match"),
        struct("route_order", "route").alias("_rule"),
    )
    matches = lookup_join(
        keyed,
        min_row_per_key(rules, ["_match"], ["_rule"]),
        "_match",
        ["alert_id"],
        "left",
    )
    route = when(
        isnotnull("alert_id"),
        F.min("_rule").over(Window.partitionBy("alert_id"))["route"],
    )
    routed = matches.filter(is_first_lookup | isnotnull("_rule")).withColumn(
        "route", route
    )
    return routed.filter(is_first_lookup).select("alert_id", *payload_cols, "route")


def match_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each distinct action with its ``alert_id`` and ``status_before``, or the ``reason`` it is unmatched.

    This is an as-of join: an action matches its participant's latest alert at or before it. Alerts and actions
    are unioned and sorted per participant, so each alert is followed by its own actions and no pairwise join
    is needed. Actions with a null status are dropped.
    """
    deduped_alerts = min_row_per_key(
        alerts.dropna(subset="event_at"), [PARTICIPANT, "event_at"], ALERT_KEY
    )
    alert_events = deduped_alerts.select(
        PARTICIPANT,
        col("event_at").alias("acted_at"),
        lit(OPEN).alias("status"),
        "alert_id",
    )
    deduped_actions = min_row_per_key(
        actions.select(*ACTION_COLUMNS).dropna(subset="status"),
        ACTION_KEY,
        ACTION_COLUMNS,
    )
    is_action = isnull("alert_id")
    timeline = with_sequence_aggregates(
        stack_sources(deduped_actions, alert_events),
        [PARTICIPANT],
        ["acted_at", is_action, *ACTION_KEY],
        latest=max_before(when(~is_action, struct("acted_at", "alert_id"))),
        status_before=previous("status"),
    )
    unmatched_reason = (
        when(isnull(PARTICIPANT), "NO_PARTICIPANT")
        .when(isnull("acted_at"), "UNDATED")
        .when(isnull("latest"), "NO_EARLIER_ALERT")
    )
    return timeline.filter(is_action).select(
        "latest.alert_id",
        *ACTION_COLUMNS,
        "status_before",
        unmatched_reason.alias("reason"),
    )


def with_alert_status(alerts: DataFrame, audit_trail: DataFrame) -> DataFrame:
    """Add the ``alert_status`` set by each alert's latest action, its action count, and first and last action times."""
    action_summary = audit_trail.groupBy("alert_id").agg(
        max_by("status", struct("acted_at", *ACTION_KEY)).alias("alert_status"),
        count("*").alias("actions"),
        F.min("acted_at").alias("first_action_at"),
        F.max("acted_at").alias("last_action_at"),
    )
    return join_aggregates(alerts, ["alert_id"], action_summary).fillna(
        {"alert_status": OPEN}
    )
