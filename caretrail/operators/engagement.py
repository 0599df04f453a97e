"""Engagement metrics: funnel, coverage, progress, overdue sessions, retention and drop-off."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    posexplode,
    product,
    transform,
    try_divide,
    when,
)

from caretrail.functions.measures import percent, total
from caretrail.functions.times import (
    days_between,
    hours_between,
    instant,
    sunday_week,
    utc_date,
)
from caretrail.operators.curation import (
    JOURNEY_KEY,
    PARTICIPANT,
    UNIT,
    cur_journey,
    cur_session,
)
from caretrail.operators.facts import (
    join_owner_unit,
    is_abandoned,
    is_active,
    is_complete,
    unit_labels,
)
from caretrail.operators.reshape import explode_rows, join_aggregates, with_total_row
from caretrail.operators.skew import hot_key_join, left_join_children
from caretrail.settings import GRACE_HOURS, IDLE_DAYS
from caretrail.sources.workspace import materialize

# Maps each funnel stage after INITIATED to its boolean participant fact column.
FUNNEL_STAGES = {
    "SCREENED": "has_form_score",
    "ELIGIBLE": "eligible",
    "BASELINE": "has_baseline",
    "ACTIVE": "active_last_week",
}


def funnel_conversion(facts: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Compute funnel counts and conversion rates per unit and overall. Each stage requires all earlier stages."""
    eligibility_flags = eligibility.select(
        PARTICIPANT, (col("eligibility_status") == "ELIGIBLE").alias("eligible")
    )
    reached_stage = lit(True)
    counts = [count("*").alias("INITIATED")]
    for stage, flag_col in FUNNEL_STAGES.items():
        reached_stage &= col(f"people.{flag_col}")
        counts.append(count_if(reached_stage).alias(stage))
    per_unit = (
        join_aggregates(facts, [PARTICIPANT], eligibility_flags)
        .alias("people")
        .groupBy(UNIT)
        .agg(*counts)
    )

    stages = ["INITIATED", *FUNNEL_STAGES]
    stage_rows = [
        (
            lit(index + 1).cast("long"),
            stage,
            col(stage),
            percent(stage, stages[index - 1]) if index else None,
            percent(stage, stages[0]),
        )
        for index, stage in enumerate(stages)
    ]
    columns = ("stage_number", "stage", "participants", "conversion_pct", "overall_pct")
    return with_total_row(per_unit, UNIT, "UNIT", "GLOBAL").select(
        "scope", UNIT, explode_rows(columns, stage_rows)
    )


def signup_to_access_lag(participants: DataFrame, journeys: DataFrame) -> DataFrame:
    """Return the calendar weeks of sign-up and last access, and the lag in days, per participant and journey."""
    accesses = journeys.select(*JOURNEY_KEY, "journey_updated_at")
    joined = left_join_children(
        participants.select(PARTICIPANT, "created_at"),
        accesses,
        PARTICIPANT,
        accesses.columns,
    )
    return joined.select(
        *JOURNEY_KEY,
        sunday_week(utc_date("created_at")).alias("week_created"),
        sunday_week(utc_date("journey_updated_at")).alias("week_first_access"),
        days_between("created_at", "journey_updated_at").alias(
            "approx_days_to_journey"
        ),
    )


def population_coverage(
    participants: DataFrame, units: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute participants as a percentage of the target population, per unit and per city.

    City totals include only units with a target, so the numerator and denominator cover the same units.
    """
    target = when(col("target_population") > 0, col("target_population"))
    per_unit = (
        participants.groupBy(UNIT)
        .count()
        .join(population, UNIT, "full")
        .join(unit_labels(units), UNIT, "left")
    )
    scopes = [
        ("UNIT", col(UNIT), col("count")),
        ("CITY", None, when(target.isNotNull(), col("count"))),
    ]
    exploded = per_unit.select(
        explode_rows(("scope", UNIT, "people"), scopes),
        "ubs_city",
        target.alias("target"),
    )
    return exploded.groupBy("scope", UNIT, "ubs_city").agg(
        total("people").alias("participants"),
        F.sum("target").alias("target_population"),
        percent(total("people"), F.sum("target")).alias("coverage_pct"),
    )


def engagement_alerts(
    participants: DataFrame,
    journey_documents: DataFrame,
    as_of: datetime,
    max_idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Return alerts for unfinished journeys that are disabled, or active but idle beyond ``max_idle_days``."""
    journeys = cur_journey(
        journey_documents, keep=("document_name", "changed_at", "is_finished")
    )
    last_seen = coalesce("journey_updated_at", "changed_at")
    idle_days = days_between(last_seen, instant(as_of))
    alert_type = when(is_abandoned(), "ABANDONED").when(
        is_active() & (idle_days > max_idle_days), "INACTIVITY"
    )
    alerts = journeys.filter(
        ~col("is_finished").eqNullSafe(True) & alert_type.isNotNull()
    ).select(
        "document_name",
        *JOURNEY_KEY,
        alert_type.alias("alert_type"),
        last_seen.alias("last_seen"),
        idle_days.alias("idle_days"),
    )
    joined = hot_key_join(
        materialize(alerts),
        participants.select(PARTICIPANT, UNIT),
        PARTICIPANT,
        ["document_name"],
    )
    return joined.select(
        "document_name", *JOURNEY_KEY, UNIT, "alert_type", "last_seen", "idle_days"
    )


def unit_journey_progress(
    participants: DataFrame, journeys: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute journey counts by status and mean progress, per unit and journey type."""
    completed_by_journey = sessions.filter(col("is_completed")).groupBy(*JOURNEY_KEY)
    session_stats = completed_by_journey.agg(
        count_distinct("session_number").alias("completed_sessions"),
        F.max("session_number").alias("max_completed_session_number"),
    )
    journey_stats = journeys.groupBy(*JOURNEY_KEY, "journey_type").agg(
        count("*").alias("documents"),
        count_if(is_active()).alias("active"),
        count_if(is_abandoned()).alias("abandoned"),
        F.sum(col("last_session_number").cast("double")).alias("last_session_sum"),
        count("last_session_number").alias("last_session_count"),
        F.max(F.max("last_session_number"))
        .over(Window.partitionBy(*JOURNEY_KEY))
        .alias("expected_last_session_number"),
    )
    doc_count = col("documents")
    return (
        join_owner_unit(
            join_aggregates(journey_stats, JOURNEY_KEY, session_stats), participants
        )
        .groupBy(UNIT, "journey_type")
        .agg(
            total(doc_count).alias("journeys"),
            total("active").alias("active_journeys"),
            total("abandoned").alias("abandoned_journeys"),
            total(when(is_complete(), doc_count)).alias("complete_journeys"),
            try_divide(F.sum("last_session_sum"), F.sum("last_session_count")).alias(
                "mean_last_session"
            ),
            (F.sum(col("completed_sessions") * doc_count) / F.sum(doc_count)).alias(
                "mean_completed_sessions"
            ),
        )
    )


def overdue_sessions_by_unit(
    participants: DataFrame,
    journeys: DataFrame,
    session_documents: DataFrame,
    as_of: datetime,
    grace_hours: float = GRACE_HOURS,
) -> DataFrame:
    """Count the open sessions of active journeys per unit. Those unchanged beyond the grace period are overdue."""
    hours_overdue = hours_between(
        "changed_at", instant(as_of - timedelta(hours=grace_hours))
    )
    open_sessions = cur_session(session_documents, keep=["changed_at"]).filter(
        ~col("is_completed")
    )
    per_journey = open_sessions.groupBy(*JOURNEY_KEY).agg(
        count("*").alias("open"),
        count_if(hours_overdue > 0).alias("overdue"),
        F.sum(when(hours_overdue > 0, hours_overdue)).alias("hours"),
    )
    per_owner = (
        per_journey.join(
            journeys.filter(is_active()).select(*JOURNEY_KEY).distinct(), JOURNEY_KEY
        )
        .groupBy(PARTICIPANT)
        .agg(*(F.sum(name).alias(name) for name in ("open", "overdue", "hours")))
    )
    return (
        join_aggregates(participants, [PARTICIPANT], per_owner)
        .groupBy(UNIT)
        .agg(
            total("open").alias("open_sessions"),
            total("overdue").alias("overdue_sessions"),
            count_if(col("overdue") > 0).alias("overdue_participants"),
            try_divide(F.sum("hours"), F.sum("overdue")).alias("mean_hours_overdue"),
        )
    )


def journey_retention(participants: DataFrame, journeys: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve by session number per journey type. Active journeys are right-censored."""
    valid_journeys = journeys.filter(
        (is_active() | is_abandoned()) & (col("last_session_number") >= 0)
    )
    group_keys = ["journey_type", "session_number"]
    per_owner = (
        valid_journeys.withColumnRenamed("last_session_number", "session_number")
        .groupBy(PARTICIPANT, *group_keys)
        .agg(
            count_if(is_abandoned()).alias("abandoned"),
            count_if(is_active()).alias("still_enabled"),
        )
    )
    counts = (total(name).alias(name) for name in ("abandoned", "still_enabled"))
    per_session_number = (
        join_owner_unit(per_owner, participants).groupBy(*group_keys).agg(*counts)
    )
    # The window input is pre-aggregated to one row per session number, rather than one per journey.
    window = Window.partitionBy("journey_type")
    at_risk = F.sum(col("abandoned") + col("still_enabled")).over(
        window.orderBy(desc("session_number"))
    )
    retention = product(1 - col("abandoned") / col("at_risk")).over(
        window.orderBy("session_number")
    )
    return per_session_number.withColumn("at_risk", at_risk).select(
        "journey_type",
        "session_number",
        "at_risk",
        "abandoned",
        "still_enabled",
        retention.alias("retention"),
    )


def step_dropoff(participants: DataFrame, session_documents: DataFrame) -> DataFrame:
    """Compute completion counts and drop-off rates per journey, session and step."""
    sessions = cur_session(session_documents, keep=["steps"]).dropna(
        subset=["session_number", "steps"]
    )
    done_flags = transform("steps", lambda step: step["done"].eqNullSafe(True))
    dropoff_step = when(~col("is_completed"), array_position(done_flags, False))
    # Pre-aggregate sessions by completion pattern before the join, then explode them into steps.
    patterns = sessions.groupBy(
        *JOURNEY_KEY,
        "session_number",
        done_flags.alias("pattern"),
        dropoff_step.alias("stop"),
    ).count()
    steps = join_owner_unit(patterns, participants).select(
        "*", posexplode("pattern").alias("position", "is_done")
    )
    step_number = col("position").cast("long") + 1
    is_dropoff = col("stop") == step_number
    counts = steps.groupBy(
        "journey_id", "session_number", step_number.alias("step_number")
    ).agg(
        total("count").alias("sessions"),
        total(when(col("is_done"), col("count"))).alias("done"),
        total(when(is_dropoff, col("count"))).alias("stopped_here"),
        count_distinct(when(is_dropoff, col(PARTICIPANT))).alias(
            "stopped_participants"
        ),
    )
    return counts.withColumn("stop_pct", percent("stopped_here", "sessions"))
