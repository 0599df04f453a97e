"""Approximate aggregations using mergeable sketches, whose size does not grow with group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from caretrail.functions.times import hours_between, utc_date
from caretrail.operators.changelog import DOCUMENT_NAME_COL, is_deletion
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.facts import join_owner_unit
from caretrail.operators.flatten import with_fields
from caretrail.operators.reshape import explode_rows, stack_sources, join_aggregates
from caretrail.operators.skew import hot_key_join
from caretrail.sources.payloads import SESSION

# 2^14 HyperLogLog registers give a standard error of 0.8 %.
HLL_PRECISION_BITS = 14

# A quantile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def rolling_active_users(
    session_changes: DataFrame, participants: DataFrame, days: int = 7
) -> DataFrame:
    """Estimate distinct active participants per day and over the last ``days`` days, per unit and overall.

    One sketch is built per unit and day. Only the sketches are replicated across the rolling window.
    """
    changes = with_fields(
        session_changes.filter(~is_deletion()), SESSION, "owner_param"
    )
    user_days = changes.select(
        col("owner_param").alias(PARTICIPANT), utc_date("changed_at").alias("day")
    ).distinct()
    daily_sketches = (
        join_owner_unit(user_days, participants)
        .groupBy(UNIT, "day")
        .agg(hll_sketch_agg(PARTICIPANT, HLL_PRECISION_BITS).alias("sketch"))
    )
    window_end = explode(sequence("day", date_add("day", days - 1))).alias(
        "activity_date"
    )
    is_same_day = col("day") == col("activity_date")
    windows = (
        _explode_unit_and_global_scopes(daily_sketches)
        .select("*", window_end)
        .groupBy("scope", UNIT, "activity_date")
    )
    estimates = windows.agg(
        bool_or(is_same_day).alias("has_activity"),
        hll_sketch_estimate(hll_union_agg(when(is_same_day, col("sketch")))).alias(
            "active_1d"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(f"active_{days}d"),
    )
    return estimates.filter(col("has_activity")).drop("has_activity")


def stage_durations(participants: DataFrame, event_times: DataFrame) -> DataFrame:
    """Return the hours between funnel stages with the unit key, dropping null and negative durations.

    ``participants`` needs ``created_at`` and ``screened_at``; ``event_times`` is the output of ``session_event_times``.
    """
    first_completions = event_times.groupBy(PARTICIPANT).agg(
        F.min("completed_at").alias("first_completion")
    )
    signup_durations = [
        ("SIGNUP_TO_SCREENING", hours_between("created_at", "screened_at")),
        ("SIGNUP_TO_FIRST_COMPLETION", hours_between("created_at", "first_completion")),
    ]
    intervals = event_times.select(
        PARTICIPANT, DOCUMENT_NAME_COL, col("hours_since_previous").alias("hours")
    )
    intervals_with_unit = hot_key_join(
        intervals,
        participants.select(PARTICIPANT, UNIT),
        PARTICIPANT,
        [DOCUMENT_NAME_COL],
    )
    durations = stack_sources(
        join_aggregates(participants, [PARTICIPANT], first_completions).select(
            UNIT, explode_rows(("stage", "hours"), signup_durations)
        ),
        intervals_with_unit.select(
            UNIT, lit("BETWEEN_COMPLETIONS").alias("stage"), "hours"
        ),
    )
    return durations.filter(col("hours") >= 0)


def stage_time_quantiles(durations: DataFrame) -> DataFrame:
    """Compute the count and the approximate median and 90th percentile of ``stage_durations``, per unit and overall."""
    quantiles = percentile_approx("hours", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        _explode_unit_and_global_scopes(durations)
        .groupBy("stage", "scope", UNIT)
        .agg(
            count("*").alias("n"),
            quantiles[0].alias("p50_hours"),
            quantiles[1].alias("p90_hours"),
        )
    )


def _explode_unit_and_global_scopes(df: DataFrame) -> DataFrame:
    scopes = explode_rows(("scope", UNIT), [("UNIT", col(UNIT)), ("GLOBAL", None)])
    return df.select(scopes, *(name for name in df.columns if name != UNIT))
