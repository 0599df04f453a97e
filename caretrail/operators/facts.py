"""Journey-, participant- and unit-level facts that feed the marts.

Joining participants directly to sessions, journeys and scores would cause fan-out and require
distinct counts. Instead, each table is pre-aggregated to one row per participant. Partial
aggregation runs map-side, so even an account with a third of all sessions does not skew the
join, and all downstream rollups are plain sums.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    struct,
    when,
)

from caretrail.functions.bands import MART_RANGES
from caretrail.functions.times import instant, utc_date
from caretrail.operators.curation import JOURNEY_KEY, PARTICIPANT, UNIT
from caretrail.operators.reshape import join_aggregates
from caretrail.operators.skew import lookup_join
from caretrail.settings import IDLE_DAYS

# Column name prefix for each instrument in the marts.
MART_PREFIXES = {"PHQ": "phq9", "GAD": "gad7"}

BAND_COUNTS = [
    f"{MART_PREFIXES[name]}_{band}_count"
    for name, bands in MART_RANGES.items()
    for band in bands
]

ENGAGEMENT_FACTS = (
    PARTICIPANT,
    UNIT,
    "quality_ok",
    "journey_count",
    "session_count",
    "score_count",
    "has_baseline",
    "has_form_score",
    "active",
    "active_last_week",
    "abandoned",
    "completed_journeys",
    "first_access",
)


def is_active() -> Column:
    """Return whether a curated journey is enabled."""
    return col("journey_status") == "ACTIVE"


def is_abandoned() -> Column:
    """Return whether a curated journey is disabled."""
    return col("journey_status") == "INACTIVE"


def last_active_day() -> Column:
    """Return an active curated journey's last access date. A null date becomes 9999-12-31, so it is always recent."""
    return when(
        is_active(),
        coalesce(utc_date("journey_updated_at"), lit("9999-12-31").cast("date")),
    )


def is_recent(day: Column | str, as_of: datetime) -> Column:
    """Return whether ``day`` is at most ``IDLE_DAYS`` before the as-of date."""
    return datediff(utc_date(instant(as_of)), day) <= IDLE_DAYS


def overdue_session_id() -> Column:
    """Return a curated session's id if its status is OVERDUE, otherwise null."""
    return when(col("session_status") == "OVERDUE", col("session_document_id"))


def session_facts(sessions: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Aggregate curated sessions in a single pass, by owner, journey id and ``overdue_session``.

    Each input row counts as ``weight`` sessions.
    """
    completed_number = when(col("is_completed"), col("session_number")).otherwise(0)
    return sessions.groupBy(
        *JOURNEY_KEY, overdue_session_id().alias("overdue_session")
    ).agg(
        F.sum(lit(weight)).alias("session_count"),
        bool_or(col("session_number") >= 1).alias("has_baseline"),
        F.max(completed_number).alias("max_completed_session_number"),
    )


def journey_facts(journeys: DataFrame, session_stats: DataFrame) -> DataFrame:
    """Return one row per owner and journey id in ``journeys`` or ``session_stats`` (from ``session_facts``).

    A journey is complete when the last session reached is completed, even if that is not its final session.
    """
    journey_measures = journeys.select(
        *JOURNEY_KEY,
        "last_session_number",
        "journey_updated_at",
        lit(1).alias("journey_count"),
        is_active().alias("active"),
        last_active_day().alias("last_active_day"),
        is_abandoned().alias("abandoned"),
    )
    # A union followed by one aggregation acts as a full outer join but avoids the join's sorts.
    grouped = journey_measures.unionByName(
        session_stats, allowMissingColumns=True
    ).groupBy(*JOURNEY_KEY)
    return grouped.agg(
        F.sum("journey_count").alias("journey_count"),
        F.max("last_session_number").alias("expected_last_session_number"),
        bool_or("active").alias("active"),
        F.max("last_active_day").alias("last_active_day"),
        bool_or("abandoned").alias("abandoned"),
        F.min("journey_updated_at").alias("first_access"),
        F.sum("session_count").alias("session_count"),
        bool_or("has_baseline").alias("has_baseline"),
        F.max("max_completed_session_number").alias("max_completed_session_number"),
    ).withColumn("is_complete", is_complete())


def is_complete() -> Column:
    """Return whether the highest completed session is at or beyond the last session reached. Never null."""
    expected = col("expected_last_session_number")
    return (
        (expected > 0) & (col("max_completed_session_number") >= expected)
    ).eqNullSafe(True)


def journey_completion(
    participants: DataFrame, journeys: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return one row per participant and journey, flagging whether the last session reached is completed."""
    per_journey = journey_facts(journeys, session_facts(sessions)).dropna(
        subset="journey_count"
    )
    return join_owner_unit(per_journey, participants).select(
        *JOURNEY_KEY,
        UNIT,
        "expected_last_session_number",
        "max_completed_session_number",
        "is_complete",
    )


def activity_facts(
    journeys: DataFrame, session_stats: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate journeys and ``session_facts`` per owner. Measures are null if the owner is absent from that input."""
    return (
        journey_facts(journeys, session_stats)
        .groupBy(PARTICIPANT)
        .agg(
            *(F.sum(name).alias(name) for name in ("journey_count", "session_count")),
            *(
                bool_or(name).alias(name)
                for name in ("has_baseline", "active", "abandoned")
            ),
            count_if("is_complete").alias("completed_journeys"),
            F.min("first_access").alias("first_access"),
            F.max("last_active_day").alias("last_active_day"),
        )
        .withColumn("active_last_week", is_recent("last_active_day", as_of))
    )


def score_facts(scores: DataFrame) -> DataFrame:
    """Compute additive score measures per owner: overall counts, plus screening sums and band counts."""
    is_screening = col("score_source") == "FORM_INITIAL"
    measures = [
        count("*").alias("score_count"),
        bool_or(is_screening).alias("has_form_score"),
        count_if(col("score_quality_flag") != "OK").alias(
            "score_quality_warning_count"
        ),
    ]
    for instrument, prefix in MART_PREFIXES.items():
        value = when(
            is_screening & (col("score_type") == instrument), col("score_value")
        )
        measures += [
            F.sum(value).alias(f"{prefix}_sum"),
            count(value).alias(f"{prefix}_count"),
        ]
        for band, (low, high) in MART_RANGES[instrument].items():
            measures.append(
                count_if(value.between(low, high)).alias(f"{prefix}_{band}_count")
            )
    return scores.groupBy(PARTICIPANT).agg(*measures)


def participant_facts(participants: DataFrame, *owner_facts: DataFrame) -> DataFrame:
    """Return one row per participant with ``activity_facts``, ``score_facts`` or both. Other owners are dropped."""
    spine = participants.select(
        PARTICIPANT,
        UNIT,
        "created_at",
        (col("record_quality_flag") == "OK").alias("quality_ok"),
    )
    return join_aggregates(spine, [PARTICIPANT], *owner_facts)


def join_owner_unit(facts: DataFrame, participants: DataFrame) -> DataFrame:
    """Add the owner's unit key. The inner join drops rows from unknown owners and test accounts."""
    return facts.join(participants.select(PARTICIPANT, UNIT).hint("merge"), PARTICIPANT)


def join_unit_directory(df: DataFrame, units: DataFrame) -> DataFrame:
    """Left join the unit name and city, producing one row per matching directory row. Unmatched keys get nulls."""
    return lookup_join(
        df, units.select(UNIT, "ubs_name", "ubs_city"), UNIT, df.columns, "left"
    )


def unit_labels(units: DataFrame) -> DataFrame:
    """Return the minimum (name, city) pair, directory row count and distinct city count per unit key."""
    return (
        units.groupBy(UNIT)
        .agg(
            F.min(struct("ubs_name", "ubs_city")).alias("label"),
            count("*").alias("unit_rows"),
            count_distinct("ubs_city").alias("unit_cities"),
        )
        .select(UNIT, "label.*", "unit_rows", "unit_cities")
    )


def first_journey_access(
    participants: DataFrame, units: DataFrame, journeys: DataFrame
) -> DataFrame:
    """Return the sign-up time and earliest access across all journeys, per participant and unit city."""
    first_accesses = journeys.groupBy(PARTICIPANT).agg(
        F.min("journey_updated_at").alias("first_access")
    )
    per_participant = join_aggregates(
        participants.select(PARTICIPANT, UNIT, "created_at"),
        [PARTICIPANT],
        first_accesses,
    )
    joined = lookup_join(
        per_participant,
        units.select(UNIT, "ubs_city").distinct(),
        UNIT,
        [PARTICIPANT],
        "left",
    )
    return joined.select(PARTICIPANT, "ubs_city", "created_at", "first_access")
