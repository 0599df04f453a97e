"""Notification, feedback and follow-up session metrics derived from the change logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    when,
)

from caretrail.functions.measures import percent, total
from caretrail.functions.payload import Field
from caretrail.functions.text import fill_blank, is_filled, lower_label, is_true_string
from caretrail.functions.times import hours_between, utc_date
from caretrail.operators.changelog import (
    CHANGE_KEY,
    CHANGE_ORDER,
    DOCUMENT_NAME_COL,
    changelog_latest,
    is_deletion,
)
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.facts import join_owner_unit
from caretrail.operators.flatten import with_fields
from caretrail.operators.ordering import min_after, with_sequence_aggregates
from caretrail.operators.reshape import explode_rows, join_aggregates
from caretrail.settings import FOLLOW_UP_HOURS
from caretrail.sources.payloads import FEEDBACK, NOTIFICATION, SESSION

UNKNOWN_LABEL = "unknown"
RATING_SCALE = (1, 5)


def current_notifications(changelog: DataFrame) -> DataFrame:
    """Return the latest state of each notification with its schema fields."""
    return _get_current_documents(changelog, NOTIFICATION)


def current_feedback(changelog: DataFrame) -> DataFrame:
    """Return the latest state of each feedback record with its schema fields, excluding the message text."""
    return _get_current_documents(changelog, FEEDBACK)


def notification_performance(
    notifications: DataFrame, participants: DataFrame
) -> DataFrame:
    """Count delivered, read and failed notifications per unit and channel. Non-participants have a null unit."""
    status = lower_label("status_text")
    conditions = {
        "delivered_count": status.isin("delivered", "read"),
        "read_count": status == "read",
        "failed_count": status == "failed",
    }
    channel = fill_blank(lower_label("channel_text"), UNKNOWN_LABEL)
    per_recipient = notifications.groupBy(
        col("user_id").alias(PARTICIPANT), channel.alias("channel")
    ).agg(
        count("*").alias("sent"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    counts = (
        join_aggregates(
            per_recipient, [PARTICIPANT], participants.select(PARTICIPANT, UNIT)
        )
        .groupBy(UNIT, "channel")
        .agg(
            total("sent").alias("notifications"),
            count(PARTICIPANT).alias("recipients"),
            *(total(name).alias(name) for name in conditions),
        )
    )
    return counts.withColumn("read_pct", percent("read_count", "delivered_count"))


def feedback_summary(feedback: DataFrame) -> DataFrame:
    """Compute feedback counts and mean ratings by type and by source. The output has no ids or message text."""
    labels = [
        (dimension, fill_blank(lower_label(field), UNKNOWN_LABEL))
        for dimension, field in (("TYPE", "type_text"), ("SOURCE", "source_text"))
    ]
    valid_rating = when(col("rating").between(*RATING_SCALE), col("rating"))
    return (
        feedback.select(
            "user_id", "rating", explode_rows(("dimension", "value"), labels)
        )
        .groupBy("dimension", "value")
        .agg(
            count("*").alias("feedbacks"),
            count_distinct("user_id").alias("patients"),
            count(valid_rating).alias("rated"),
            avg(valid_rating).alias("mean_rating"),
        )
    )


def help_requests_by_unit(feedback: DataFrame, participants: DataFrame) -> DataFrame:
    """Count help requests and chatbot messages per unit. The marts report these metrics as unavailable."""
    is_request = lower_label("type_text") == "help_request"
    per_sender = feedback.groupBy(col("user_id").alias(PARTICIPANT)).agg(
        count_if(is_request).alias("requests"),
        count_if(lower_label("source_text") == "chatbot").alias("chatbot"),
        F.max(when(is_request, col("created_at"))).alias("last_request"),
    )
    return (
        join_aggregates(participants, [PARTICIPANT], per_sender)
        .groupBy(UNIT)
        .agg(
            total("requests").alias("help_requests"),
            count_if(col("requests") > 0).alias("requesting_participants"),
            F.max("last_request").alias("last_request_at"),
            total("chatbot").alias("chatbot_messages"),
        )
    )


def session_activity(session_changes: DataFrame) -> DataFrame:
    """Return session changes, excluding deletions, with their participant, date and completion flag."""
    fields = ("owner_param", "completed_text", "completed_before_text")
    return with_fields(session_changes.filter(~is_deletion()), SESSION, *fields).select(
        *CHANGE_KEY,
        "changed_at",
        utc_date("changed_at").alias("activity_date"),
        col("owner_param").alias(PARTICIPANT),
        (
            is_true_string("completed_text") & ~is_true_string("completed_before_text")
        ).alias("is_completion"),
    )


def daily_activity(activity: DataFrame, participants: DataFrame) -> DataFrame:
    """Count changes, completions and active participants per day and unit from deduplicated ``session_activity``."""
    per_participant = activity.groupBy("activity_date", PARTICIPANT).agg(
        count("*").alias("changes"), count_if("is_completion").alias("completions")
    )
    return (
        join_owner_unit(per_participant, participants)
        .groupBy("activity_date", UNIT)
        .agg(
            total("changes").alias("changes"),
            total("completions").alias("completions"),
            count("*").alias("participants"),
        )
    )


def sent_notifications(notification_changes: DataFrame) -> DataFrame:
    """Return notification CREATE events that have a non-blank ``user_id``."""
    created = with_fields(
        notification_changes.filter(col("operation") == "CREATE"),
        NOTIFICATION,
        "user_id",
    )
    return created.filter(is_filled("user_id")).select(
        *CHANGE_KEY, "user_id", col("changed_at").alias("sent_at")
    )


def logged_completions(session_changes: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``completed_at`` for each session completion event."""
    completions = (
        session_activity(session_changes)
        .filter(col("is_completion"))
        .dropna(subset=PARTICIPANT)
    )
    return completions.select(
        col(PARTICIPANT).alias("user_id"), col("changed_at").alias("completed_at")
    )


def notification_followup(
    notifications: DataFrame,
    completions: DataFrame,
    within_hours: float = FOLLOW_UP_HOURS,
) -> DataFrame:
    """Match each notification to its recipient's next completion, if it occurs within ``within_hours``.

    Both event types are unioned and ordered by time per user. A join would instead produce the
    Cartesian product of a high-volume account's notifications and completions.
    """
    events = notifications.unionByName(completions, allowMissingColumns=True)
    timeline = events.withColumn("at", coalesce("sent_at", "completed_at"))
    # On timestamp ties, notifications sort first because their completed_at is null.
    order_by = ["at", "completed_at", *CHANGE_KEY]
    with_next = with_sequence_aggregates(
        timeline, ["user_id"], order_by, next_completion=min_after(col("completed_at"))
    )
    hours = hours_between("sent_at", "next_completion")
    return with_next.dropna(subset="sent_at").select(
        *notifications.columns,
        when(hours <= within_hours, col("next_completion")).alias("completed_at"),
        when(hours <= within_hours, hours).alias("hours_to_completion"),
    )


def _get_current_documents(
    changelog: DataFrame, schema: Mapping[str, Field]
) -> DataFrame:
    """Return each document's latest state, parsing payloads first so that only the extracted fields are shuffled."""
    return changelog_latest(
        with_fields(changelog, schema, *schema).select(
            DOCUMENT_NAME_COL, *CHANGE_ORDER, "operation", *schema
        )
    )
