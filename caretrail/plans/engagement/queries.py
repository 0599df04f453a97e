"""Participant engagement jobs: funnel conversion, progress, timing, timelines and messaging."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import clinical, engagement, estimates, messaging, timelines
from caretrail.operators.curation import PARTICIPANT, UNIT, select_participant_documents
from caretrail.operators.layer import USER_FIELDS
from caretrail.plans.inputs import (
    build_curated_layer,
    open_layer,
    read_participants,
    materialize_users,
)
from caretrail.settings import AS_OF, GRACE_HOURS, IDLE_DAYS
from caretrail.sources.documents import read_changes, read_stored
from caretrail.sources.workspace import materialize


def funnel_conversion(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the funnel from sign-up to recent activity with stage conversion rates, per unit and overall."""
    users = materialize_users(spark, source, *USER_FIELDS)
    facts = build_curated_layer(
        spark, source, shared=["journeys"], users=users
    ).participant_facts(as_of)
    eligibility = clinical.eligibility_allocation(
        users, spark.read.parquet(f"{source}/cfg_eligibility_rules.parquet")
    )
    return engagement.funnel_conversion(facts, eligibility)


def population_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute participants as a share of the target population, per care unit and per city."""
    layer = build_curated_layer(spark, source, shared=["users"])
    return engagement.population_coverage(
        layer.participants,
        layer.units,
        spark.read.parquet(f"{source}/unit_population.parquet"),
    )


def signup_to_access_lag(spark: SparkSession, source: str) -> DataFrame:
    """Compute the weeks and days between each participant's sign-up and the last access of each journey."""
    layer = open_layer(spark, source, shared=["users", "journeys"])
    return engagement.signup_to_access_lag(layer.participants, layer.journeys)


def engagement_alerts(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    idle_limit: int = IDLE_DAYS,
) -> DataFrame:
    """Return the idle or abandoned journeys that need follow-up."""
    return engagement.engagement_alerts(
        read_participants(spark, source),
        read_stored(spark, source, "journeys"),
        as_of,
        idle_limit,
    )


def unit_journey_progress(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate journey progress by care unit and journey type."""
    layer = open_layer(spark, source)
    return engagement.unit_journey_progress(
        layer.participants, layer.journeys, layer.sessions
    )


def overdue_sessions_by_unit(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    grace_hours: float = GRACE_HOURS,
) -> DataFrame:
    """Count open and overdue sessions per unit based on release time. The marts report this metric as zero."""
    journeys = build_curated_layer(spark, source).journeys
    sessions = read_stored(spark, source, "sessions")
    return engagement.overdue_sessions_by_unit(
        read_participants(spark, source), journeys, sessions, as_of, grace_hours
    )


def journey_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the retention curve by session number for each journey type."""
    layer = open_layer(spark, source)
    return engagement.journey_retention(layer.participants, layer.journeys)


def step_dropoff(spark: SparkSession, source: str) -> DataFrame:
    """Return the session steps at which participants drop off."""
    return engagement.step_dropoff(
        read_participants(spark, source), read_stored(spark, source, "sessions")
    )


def session_event_times(spark: SparkSession, source: str) -> DataFrame:
    """Parse actual completion times from session date strings and compute the hours between completions."""
    return timelines.session_event_times(read_stored(spark, source, "sessions"))


def participant_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Build two numbered timelines per participant: one of assessments, one of sessions, notifications and feedback."""
    return timelines.participant_timeline(
        materialize_users(spark, source, *timelines.TIMELINE_FIELDS),
        read_stored(spark, source, "sessions"),
        messaging.current_notifications(read_changes(spark, source, "notifications")),
        messaging.current_feedback(read_changes(spark, source, "patient_feedback")),
    )


def participant_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the SCD Type 2 history of each account's care unit and risk level, with validity intervals."""
    return timelines.participant_history(
        read_stored(spark, source, "users"), read_changes(spark, source, "users")
    )


def notification_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute notification delivery, read and failure metrics per care unit and channel."""
    notifications = messaging.current_notifications(
        read_changes(spark, source, "notifications")
    )
    return messaging.notification_performance(
        notifications, read_participants(spark, source)
    )


def feedback_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate patient feedback by type and by source, excluding IDs and message text."""
    return messaging.feedback_summary(
        messaging.current_feedback(read_changes(spark, source, "patient_feedback"))
    )


def help_requests_by_unit(spark: SparkSession, source: str) -> DataFrame:
    """Count participants' help requests and chatbot messages per care unit."""
    feedback = messaging.current_feedback(
        read_changes(spark, source, "patient_feedback")
    )
    return messaging.help_requests_by_unit(feedback, read_participants(spark, source))


def approx_rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct participants with session activity per day and rolling week, per unit and overall."""
    return estimates.rolling_active_users(
        read_changes(spark, source, "sessions"), read_participants(spark, source)
    )


def approx_stage_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and 90th percentile of the hours between funnel stages, per unit and overall."""
    documents = select_participant_documents(
        read_stored(spark, source, "users"), "created_at", "screened_at"
    )
    participants = materialize(
        documents.select(PARTICIPANT, UNIT, "created_at", "screened_at")
    )
    return estimates.stage_time_quantiles(
        estimates.stage_durations(participants, session_event_times(spark, source))
    )
