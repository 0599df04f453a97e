"""Session timeliness, care gap, alert mart and alert treatment jobs, built on the stored state and changelogs."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    isnull,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    timestamp_micros,
    to_json,
    trunc,
    unix_micros,
    when,
)

from caretrail.functions.text import fill_blank, lower_label, is_true_string, strip
from caretrail.functions.times import MICROS_PER_HOUR, days_between, instant, utc_date
from caretrail.functions.vocabularies import UNKNOWN_JOURNEY
from caretrail.operators import clinical, engagement, treatment
from caretrail.operators.changelog import (
    CHANGE_ORDER,
    DOCUMENT_NAME_COL,
    change_version,
    is_deletion,
)
from caretrail.operators.curation import (
    JOURNEY_KEY,
    PARTICIPANT,
    UNIT,
    cur_journey,
    select_participant_documents,
)
from caretrail.operators.exclusions import filter_valid_keys
from caretrail.operators.facts import is_active
from caretrail.operators.flatten import with_fields
from caretrail.operators.messaging import current_feedback
from caretrail.operators.reshape import fingerprint, max_row_per_key, stack_sources
from caretrail.operators.skew import hot_key_join, lookup_join
from caretrail.plans.inputs import read_all_changes, read_merged_documents
from caretrail.settings import GRACE_HOURS, IDLE_DAYS, REFRESH_AS_OF
from caretrail.sources.documents import read_changes, read_stored
from caretrail.sources.payloads import JOURNEY, SESSION
from caretrail.sources.store import TableStore
from caretrail.sources.tables import create_literal_df
from caretrail.sources.workspace import materialize, new_output_path, run_concurrently

TIMELINESS_FIELDS = (
    "owner_param",
    "journey_param",
    "session_number",
    "completed_text",
    "steps",
)


class CareGapThresholds(NamedTuple):
    """Thresholds, in 24-hour days, after which a care gap raises an alert. The defaults are not clinical guidance."""

    delay_days: float = 7
    follow_up_days: float = 45
    help_days: float = 2


def _load_current_users_and_journeys(
    spark: SparkSession, source: str
) -> list[DataFrame]:
    fields = {
        "users": ["org_id", "city", "created_at", "forms"],
        "journeys": list(JOURNEY),
    }
    return run_concurrently(
        spark,
        lambda name: read_merged_documents(spark, source, name, fields[name]),
        fields,
    )


def _add_elapsed_hours(timestamp: Column | str, hours: float) -> Column:
    """Add elapsed hours using epoch time, since an interval would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + round(hours * MICROS_PER_HOUR))


def session_timeliness(
    spark: SparkSession,
    source: str,
    as_of: datetime = REFRESH_AS_OF,
    grace_hours: float = GRACE_HOURS,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Return the release, due, start and completion times and the timeliness status of each non-deleted session.

    Times come from the changes since the session's last deletion. If the first of those is not a CREATE,
    the actual release was earlier, so a completion within the grace period has unknown timeliness.
    ``changes`` accepts the output of ``materialize_changes`` for sessions, with the ``TIMELINESS_FIELDS``.
    """
    if changes is None:
        changes = read_all_changes(spark, source, "sessions")
    is_completed = is_true_string("completed_text")
    parsed = with_fields(changes, SESSION, *TIMELINESS_FIELDS).select(
        DOCUMENT_NAME_COL,
        *CHANGE_ORDER,
        "is_stored",
        "operation",
        struct("document_id", "owner_param", "journey_param", "session_number").alias(
            "identity"
        ),
        is_completed.alias("is_completed"),
        (is_completed | exists("steps", lambda step: step["done"])).alias("is_started"),
    )
    changes = materialize(
        max_row_per_key(parsed, [DOCUMENT_NAME_COL, *CHANGE_ORDER], ["is_stored"])
    )
    deletions = (
        changes.filter(is_deletion())
        .groupBy(DOCUMENT_NAME_COL)
        .agg(F.max(change_version()).alias("deleted"))
    )
    first_completion = F.min(when(col("is_completed"), col("changed_at")))
    sessions = (
        lookup_join(changes, deletions, DOCUMENT_NAME_COL, ["event_id"], "left")
        .filter(col("deleted").isNull() | (change_version() > col("deleted")))
        .groupBy(DOCUMENT_NAME_COL)
        .agg(
            max_by("identity", change_version()).alias("identity"),
            F.min("changed_at").alias("release_at"),
            (min_by("operation", change_version()) != "CREATE").alias(
                "release_is_proxy"
            ),
            F.min(when(col("is_started"), col("changed_at"))).alias("started_at"),
            when(max_by("is_completed", change_version()), first_completion).alias(
                "completed_at"
            ),
        )
        .select("*", "identity.*")
    )
    due_at = _add_elapsed_hours("release_at", grace_hours)
    has_completion_time = col("completed_at").isNotNull()
    status = (
        when(col("completed_at") > due_at, "LATE")
        .when(has_completion_time & col("release_is_proxy"), "UNKNOWN")
        .when(has_completion_time, "ON_TIME")
        .when(due_at < instant(as_of), "OVERDUE")
        .when(col("started_at").isNotNull(), "IN_PROGRESS")
        .otherwise("NOT_STARTED")
    )
    return filter_valid_keys(sessions, ["owner_param"]).select(
        DOCUMENT_NAME_COL,
        col("owner_param").alias(PARTICIPANT),
        fill_blank(strip("journey_param"), UNKNOWN_JOURNEY).alias("journey_id"),
        "session_number",
        "release_at",
        "release_is_proxy",
        due_at.alias("due_at"),
        "started_at",
        "completed_at",
        status.alias("timeliness_status"),
    )


def care_gap_alerts(
    spark: SparkSession,
    source: str,
    as_of: datetime = REFRESH_AS_OF,
    thresholds: CareGapThresholds = CareGapThresholds(),
    grace_hours: float = GRACE_HOURS,
) -> DataFrame:
    """Return alerts for participants' prolonged session delays, missed follow-up forms and pending help requests.

    Delays and follow-ups count only within an active journey. The source does not record when a request
    is resolved, so every non-deleted request is treated as pending.
    """
    users, journeys = _load_current_users_and_journeys(spark, source)
    return _find_care_gaps(
        spark, source, users, journeys, as_of, thresholds, grace_hours
    )


def _find_care_gaps(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    journeys: DataFrame,
    as_of: datetime,
    thresholds: CareGapThresholds,
    grace_hours: float,
) -> DataFrame:
    participants = select_participant_documents(users).select(
        PARTICIPANT, UNIT, col(DOCUMENT_NAME_COL).alias("user_document")
    )
    active_journeys = cur_journey(journeys).filter(is_active())
    overdue_sessions = materialize(
        session_timeliness(spark, source, as_of, grace_hours)
        .filter(col("timeliness_status") == "OVERDUE")
        .select(DOCUMENT_NAME_COL, "due_at", struct(*JOURNEY_KEY).alias("journey"))
    )
    active_keys = active_journeys.select(
        struct(*JOURNEY_KEY).alias("journey")
    ).distinct()
    prolonged_delays = hot_key_join(
        overdue_sessions, active_keys, "journey", [DOCUMENT_NAME_COL]
    ).select(
        lit("PROLONGED_DELAY").alias("alert_type"),
        DOCUMENT_NAME_COL,
        f"journey.{PARTICIPANT}",
        _add_elapsed_hours("due_at", 24 * thresholds.delay_days).alias("triggered_at"),
    )
    missed_follow_ups = (
        clinical.score_change(users)
        .groupBy(PARTICIPANT)
        .agg(
            _add_elapsed_hours(
                F.max("assessed_at"), 24 * thresholds.follow_up_days
            ).alias("triggered_at")
        )
        .join(active_journeys.select(PARTICIPANT).distinct(), PARTICIPANT)
        .withColumn("alert_type", lit("MISSED_FOLLOW_UP"))
    )
    pending_requests = (
        current_feedback(read_changes(spark, source, "patient_feedback"))
        .filter(lower_label("type_text") == "help_request")
        .select(
            lit("PENDING_HELP").alias("alert_type"),
            DOCUMENT_NAME_COL,
            col("user_id").alias(PARTICIPANT),
            _add_elapsed_hours(
                coalesce("created_at", "changed_at"), 24 * thresholds.help_days
            ).alias("triggered_at"),
        )
    )
    care_gaps = stack_sources(
        prolonged_delays, missed_follow_ups, pending_requests
    ).filter(col("triggered_at") < instant(as_of))
    alert_document = when(
        col("alert_type") == "MISSED_FOLLOW_UP", col("user_document")
    ).otherwise(col(DOCUMENT_NAME_COL))
    return hot_key_join(
        materialize(care_gaps), participants, PARTICIPANT, [DOCUMENT_NAME_COL]
    ).select(
        "alert_type",
        alert_document.alias(DOCUMENT_NAME_COL),
        PARTICIPANT,
        UNIT,
        "triggered_at",
        days_between("triggered_at", instant(as_of)).alias("days_open"),
    )


def mart_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = REFRESH_AS_OF,
    thresholds: CareGapThresholds = CareGapThresholds(),
    grace_hours: float = GRACE_HOURS,
    idle_limit: int = IDLE_DAYS,
) -> DataFrame:
    """Publish and return all current suicide-risk, worsening and engagement alerts for participants.

    ``alert_id`` is a hash of the alert's natural key, so reruns create no duplicates. Also writes
    ``alert_history``, with the as-of times at which each alert was first raised and ceased to apply,
    and ``alert_counts`` to ``target``. No table contains PII fields or message text.
    """
    users, journeys = _load_current_users_and_journeys(spark, source)
    participants = select_participant_documents(users).select(
        PARTICIPANT, UNIT, DOCUMENT_NAME_COL, "created_at"
    )

    stored = read_stored(spark, source, "users")
    changelog = read_changes(spark, source, "users")
    stored_keys = stored.select(
        DOCUMENT_NAME_COL, col("changed_at").alias("first_seen_at"), "event_id"
    )
    changelog_forms = clinical.find_critical_forms(changelog).join(
        stored_keys, stored_keys.columns, "left_anti"
    )
    suicide_risk = clinical.deduplicate_risk_alerts(
        changelog_forms.unionByName(clinical.find_critical_forms(stored))
    ).select(
        lit("SUICIDE_RISK").alias("alert_domain"),
        lit("SRAP").alias("alert_type"),
        DOCUMENT_NAME_COL,
        "form_index",
        lit("HIGH").alias("alert_priority"),
        col("first_seen_at").alias("event_at"),
    )

    rules = spark.read.parquet(f"{source}/cfg_worsening_rules.parquet")
    score_increases = clinical.worsening_alerts(
        clinical.score_change(users, keep=[DOCUMENT_NAME_COL]),
        rules,
        keep=[DOCUMENT_NAME_COL],
    )
    severity_increases = clinical.find_severity_increases(
        users, keep=[DOCUMENT_NAME_COL]
    )
    worsening = (
        score_increases.withColumn("alert_type", lit("SCORE_RISE"))
        .unionByName(
            severity_increases.withColumn("alert_type", lit("BAND_RISE")),
            allowMissingColumns=True,
        )
        .withColumns({"alert_domain": lit("WORSENING"), "event_at": col("assessed_at")})
    )

    inactivity = engagement.engagement_alerts(participants, journeys, as_of, idle_limit)
    care_gaps = _find_care_gaps(
        spark, source, users, journeys, as_of, thresholds, grace_hours
    )
    disengagement = inactivity.unionByName(
        care_gaps, allowMissingColumns=True
    ).withColumns(
        {
            "alert_domain": lit("ENGAGEMENT"),
            "event_at": coalesce("last_seen", "triggered_at"),
        }
    )

    alert_key = struct(
        "alert_type", DOCUMENT_NAME_COL, "form_index", "instrument", "rule_id"
    )
    alerts = stack_sources(
        suicide_risk.join(participants, DOCUMENT_NAME_COL), worsening, disengagement
    ).select(
        sha2(to_json(alert_key), 256).alias("alert_id"),
        "alert_domain",
        "alert_type",
        PARTICIPANT,
        UNIT,
        DOCUMENT_NAME_COL,
        "form_index",
        "instrument",
        "rule_id",
        "alert_priority",
        "event_at",
    )

    store = TableStore(spark, target or new_output_path(spark, "alert-mart"))
    with store.transaction() as txn:
        current_alerts = txn.replace("mart_alerts", alerts)
        raised = current_alerts.select("alert_id", instant(as_of).alias("raised_now"))
        history = raised.select("alert_id", col("raised_now").alias("first_raised_at"))
        history = history.withColumn("ceased_at", lit(None).cast("timestamp"))
        if "alert_history" in store:
            history = raised.join(
                store.read("alert_history"), "alert_id", "full"
            ).select(
                "alert_id",
                coalesce("first_raised_at", "raised_now").alias("first_raised_at"),
                when(isnull("raised_now"), coalesce("ceased_at", instant(as_of))).alias(
                    "ceased_at"
                ),
            )
        counts = (
            current_alerts.groupBy(
                PARTICIPANT,
                "alert_type",
                trunc(utc_date("event_at"), "week").alias("event_week"),
            )
            .count()
            .join(participants, PARTICIPANT)
            .groupBy(
                "alert_type",
                UNIT,
                trunc(utc_date("created_at"), "month").alias("signup_month"),
                "event_week",
            )
            .agg(F.sum("count").alias("alerts"))
        )
        txn.replace_all({"alert_history": history, "alert_counts": counts})
    return store.read("mart_alerts")


def alert_treatment_trail(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = REFRESH_AS_OF,
    thresholds: CareGapThresholds = CareGapThresholds(),
    routes: DataFrame | None = None,
    actions: DataFrame | None = None,
) -> DataFrame:
    """Route every alert from ``mart_alerts``, apply staff actions, and return each alert's current status.

    ``routes`` and ``actions`` follow the schemas in ``operators.treatment`` and default to its ``DEFAULT_ROUTES``
    and to notification status updates. Actions stored in ``target`` by previous runs are included and deduplicated.
    Writes ``alert_treatment``, whose ``rule_version`` is a hash of the rules, thresholds and routes,
    ``alert_trail`` and ``unmatched_actions`` to ``target``. No table contains PII fields.
    """
    store = TableStore(spark, target or new_output_path(spark, "alert-treatment"))
    alerts = mart_alerts(spark, source, store.root, as_of, thresholds)
    if routes is None:
        routes = create_literal_df(
            spark, treatment.DEFAULT_ROUTES, treatment.ROUTE_COLUMNS
        )
    if actions is None:
        actions = treatment.notification_actions(
            read_changes(spark, source, "notifications")
        )
    rules = spark.read.parquet(f"{source}/cfg_worsening_rules.parquet")
    rule_version = fingerprint(
        rules, routes, create_literal_df(spark, [(repr(thresholds),)], "limits string")
    )

    with store.transaction() as txn:
        previous_actions = [
            store.read(name)
            for name in ("alert_trail", "unmatched_actions")
            if name in store
        ]
        all_actions = stack_sources(
            actions,
            *(
                df.withColumnRenamed("status_after", "status")
                for df in previous_actions
            ),
        )
        matched = materialize(treatment.match_actions(alerts, all_actions))
        audit_trail = (
            matched.filter(isnull("reason"))
            .withColumn("status_after", col("status"))
            .drop("status", "reason")
        )
        audit_trail = txn.replace("alert_trail", audit_trail).withColumnRenamed(
            "status_after", "status"
        )
        alerts_with_status = treatment.with_alert_status(
            treatment.route_alerts(alerts, routes), audit_trail
        )
        txn.replace_all(
            {
                "alert_treatment": alerts_with_status.withColumn(
                    "rule_version", lit(rule_version)
                ),
                "unmatched_actions": matched.dropna(subset="reason").select(
                    *treatment.ACTION_COLUMNS, "reason"
                ),
            }
        )
    alert_cols = ("alert_domain", PARTICIPANT, UNIT, "alert_priority", "event_at")
    treatment_cols = (
        "route",
        "alert_status",
        "actions",
        "first_action_at",
        "last_action_at",
    )
    return store.read("alert_treatment").select(
        *treatment.ALERT_KEY, *alert_cols, *treatment_cols
    )
