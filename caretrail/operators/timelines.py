"""Time-ordered events: session completions, participant timelines, account history and journey transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    when,
    xxhash64,
)

from caretrail.functions.paths import extract_user_id
from caretrail.functions.text import fill_blank, lower_label
from caretrail.functions.times import (
    SECONDS_PER_DAY,
    from_date_text,
    hours_between,
    utc_week_start,
)
from caretrail.functions.vocabularies import JOURNEY_STATUS, RISK, unit_key
from caretrail.operators.changelog import (
    CHANGE_KEY,
    CHANGE_ORDER,
    DOCUMENT_NAME_COL,
    is_deletion,
)
from caretrail.operators.clinical import score_change
from caretrail.operators.curation import (
    JOURNEY_KEY,
    PARTICIPANT,
    UNIT,
    cur_session,
    select_participant_documents,
)
from caretrail.operators.flatten import with_fields
from caretrail.operators.ordering import (
    next_value,
    max_before,
    with_sequence_aggregates,
    previous,
    running_count,
)
from caretrail.operators.reshape import max_row_per_key, stack_sources
from caretrail.sources.payloads import JOURNEY, USER

TIMELINE_FIELDS = ("org_id", "city", "created_at", "forms")

TRACKS = ["CLINICAL", "OPERATIONAL"]
CLINICAL_EVENTS = ("SCORE", "SRAP")


def session_completions(session_documents: DataFrame) -> DataFrame:
    """Return completed sessions with their parsed completion time; ``time_source`` records the date format."""
    completed = cur_session(
        session_documents, keep=(DOCUMENT_NAME_COL, "completed_date_text")
    ).filter(col("is_completed"))
    time_source = (
        when(isnull("completed_at"), "NULL_TECH")
        .when(col("completed_date_text").contains("/"), "DAY")
        .otherwise("ISO")
    )
    return completed.withColumn(
        "completed_at", from_date_text("completed_date_text")
    ).select(
        DOCUMENT_NAME_COL,
        *JOURNEY_KEY,
        "session_number",
        "completed_at",
        time_source.alias("time_source"),
    )


def session_event_times(session_documents: DataFrame) -> DataFrame:
    """Return ``session_completions`` with the hours since the previous completion in the same journey."""
    completions = session_completions(session_documents)
    with_previous = with_sequence_aggregates(
        completions,
        JOURNEY_KEY,
        ["completed_at", DOCUMENT_NAME_COL],
        before=previous("completed_at"),
    )
    return with_previous.withColumn(
        "hours_since_previous", hours_between("before", "completed_at")
    ).drop("before")


def participant_timeline(
    users: DataFrame,
    session_documents: DataFrame,
    notifications: DataFrame,
    feedback: DataFrame,
) -> DataFrame:
    """Return each participant's timestamped events, numbered within the clinical and operational tracks.

    ``notifications`` and ``feedback`` are current documents as returned by ``messaging``. ``users``
    is read twice, so prefer passing it with the ``TIMELINE_FIELDS`` already parsed.
    """
    events = extract_document_events(users, session_documents, notifications, feedback)
    return build_numbered_timeline(select_participant_documents(users), events).drop(
        UNIT
    )


def extract_document_events(
    users: DataFrame,
    session_documents: DataFrame,
    notifications: DataFrame,
    feedback: DataFrame,
    feedback_type: Column | str = "FEEDBACK",
) -> DataFrame:
    """Extract the score, sign-up, completion and message events recorded directly in the documents."""
    message_type = fill_blank(lower_label("type_text"), None)
    completions = session_completions(session_documents)
    return stack_sources(
        _select_events(
            score_change(users), "SCORE", "assessed_at", "instrument", "score"
        ),
        _select_events(
            select_participant_documents(users, "created_at"), "SIGNUP", "created_at"
        ),
        _select_events(
            completions,
            "SESSION_COMPLETED",
            "completed_at",
            "journey_id",
            "session_number",
        ),
        _select_events(
            notifications.withColumnRenamed("user_id", PARTICIPANT),
            "NOTIFICATION",
            "created_at",
            message_type,
        ),
        _select_events(
            feedback.withColumnRenamed("user_id", PARTICIPANT),
            feedback_type,
            "created_at",
            message_type,
        ),
    )


def contact_type() -> Column:
    """Classify a feedback record as a help request, a chatbot contact or general feedback."""
    return (
        when(lower_label("type_text") == "help_request", "HELP_REQUEST")
        .when(lower_label("source_text") == "chatbot", "CHATBOT")
        .otherwise("FEEDBACK")
    )


def delayed_sessions(timeliness: DataFrame) -> DataFrame:
    """Return sessions that were completed late or are overdue, with the columns needed for a timeline."""
    delayed = timeliness.filter(col("timeliness_status").isin("LATE", "OVERDUE"))
    return delayed.select(
        DOCUMENT_NAME_COL, *JOURNEY_KEY, "session_number", "due_at", "timeliness_status"
    )


def derive_care_events(
    item_scores: DataFrame,
    protocols: DataFrame,
    tasks: DataFrame,
    timeliness: DataFrame,
    journey_alerts: DataFrame,
) -> DataFrame:
    """Derive events for item-based scores, suicide-risk assessments, daily tasks, delays and abandonment."""
    midnight = timestamp_seconds(unix_date("task_date").cast("long") * SECONDS_PER_DAY)
    non_pending_tasks = tasks.filter(col("task_status") != "PENDING")
    delayed = delayed_sessions(timeliness)
    return stack_sources(
        _select_events(
            item_scores.dropna(subset="assessment_number"),
            "SCORE",
            "assessed_at",
            "instrument",
            "score",
        ),
        _select_events(protocols, "SRAP", "assessed_at", "protocol_status", "stage"),
        _select_events(
            non_pending_tasks,
            "DAILY_TASK",
            coalesce("first_response_at", midnight),
            "task_status",
            "session_number",
        ),
        _select_events(
            delayed, "SESSION_DELAY", "due_at", "journey_id", "session_number"
        ),
        _select_events(
            journey_alerts.filter(col("alert_type") == "ABANDONED"),
            "ABANDONMENT",
            "last_seen",
            "journey_id",
        ),
    )


def build_numbered_timeline(participants: DataFrame, events: DataFrame) -> DataFrame:
    """Add the unit to each participant's timestamped events and number them within each of the ``TRACKS``.

    A sentinel row with a null timestamp sorts first in each participant's track, and its unit is forward-filled.
    This filters out non-participants' events without a join, which would be skewed by the busiest account.
    """
    has_event_time = isnotnull("event_time")
    sentinels = participants.select(
        PARTICIPANT, col(UNIT).alias("own_unit"), explode(lit(TRACKS)).alias("track")
    )
    track = when(col("event_type").isin(*CLINICAL_EVENTS), TRACKS[0]).otherwise(
        TRACKS[1]
    )
    numbered = with_sequence_aggregates(
        stack_sources(
            events.filter(has_event_time).withColumn("track", track), sentinels
        ),
        [PARTICIPANT, "track"],
        [
            "event_time",
            "event_type",
            asc_nulls_last("detail"),
            asc_nulls_last("value"),
            "origin",
        ],
        event_number=running_count(has_event_time),
        **{UNIT: max_before(col("own_unit"))},
    )
    return numbered.filter(has_event_time & isnotnull(UNIT)).select(
        PARTICIPANT,
        UNIT,
        "track",
        "event_number",
        "event_time",
        "event_type",
        "detail",
        "value",
    )


def weekly_events(timeline: DataFrame) -> DataFrame:
    """Count events and distinct participants per unit, event type and week."""
    per_participant = timeline.groupBy(
        UNIT,
        "event_type",
        utc_week_start("event_time").alias("event_week"),
        PARTICIPANT,
    ).count()
    per_week = per_participant.groupBy(UNIT, "event_type", "event_week")
    return per_week.agg(
        F.sum("count").alias("events"), count("*").alias("participants")
    )


def _select_events(
    df: DataFrame,
    event_type: Column | str,
    time_col: Column | str,
    detail_col: Column | str | None = None,
    value_col: str | None = None,
) -> DataFrame:
    # The origin hash breaks ties between identical events, so a burst of them can be split across tasks.
    origin_hash = xxhash64(
        PARTICIPANT,
        *(name for name in (DOCUMENT_NAME_COL, "attempt_id") if name in df.columns),
    )
    return df.select(
        PARTICIPANT,
        time_col,
        lit(event_type),
        lit(None).cast("string") if detail_col is None else detail_col,
        (col(value_col) if value_col else lit(None)).cast("double"),
        origin_hash,
    ).toDF(PARTICIPANT, "event_time", "event_type", "detail", "value", "origin")


def participant_history(stored: DataFrame, changelog: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's unit and risk level, with a validity interval per version."""
    tagged = stored.withColumn("is_stored", lit(True)).unionByName(
        changelog.withColumn("is_stored", lit(False))
    )
    profile = when(
        ~is_deletion(),
        struct(unit_key("org_id").alias(UNIT), RISK.recode("risk_text").alias("risk")),
    )
    states = with_fields(tagged, USER, "org_id", "risk_text").select(
        DOCUMENT_NAME_COL, *CHANGE_ORDER, "is_stored", profile.alias("profile")
    )
    changes = max_row_per_key(states, [DOCUMENT_NAME_COL, *CHANGE_ORDER], ["is_stored"])
    with_previous = with_sequence_aggregates(
        changes, [DOCUMENT_NAME_COL], CHANGE_ORDER, before=previous("profile")
    )
    has_profile = col("profile").isNotNull()
    versions = with_sequence_aggregates(
        with_previous.filter(~col("profile").eqNullSafe(col("before"))).drop(
            "before", "is_stored"
        ),
        [DOCUMENT_NAME_COL],
        CHANGE_ORDER,
        version_number=running_count(has_profile),
        valid_to=next_value("changed_at"),
    )
    return versions.filter(has_profile).select(
        DOCUMENT_NAME_COL,
        "version_number",
        "profile.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def journey_statuses(journey_changes: DataFrame) -> DataFrame:
    """Return the journey's status after each change."""
    status = when(is_deletion(), "DELETED").otherwise(
        JOURNEY_STATUS.recode("enabled_text")
    )
    parsed = with_fields(
        journey_changes, JOURNEY, "enabled_text", "last_session_number"
    )
    return parsed.select(
        *CHANGE_KEY, "changed_at", status.alias("status"), "last_session_number"
    )


def with_previous_status(statuses: DataFrame) -> DataFrame:
    """Add the previous status to already deduplicated ``journey_statuses``; ``is_transition`` flags status changes."""
    with_previous = with_sequence_aggregates(
        statuses, [DOCUMENT_NAME_COL], CHANGE_ORDER, from_status=previous("status")
    )
    return with_previous.select(
        *CHANGE_KEY,
        "changed_at",
        extract_user_id(DOCUMENT_NAME_COL).alias(PARTICIPANT),
        "from_status",
        col("status").alias("to_status"),
        "last_session_number",
        (col("from_status") != col("status")).alias("is_transition"),
    )
