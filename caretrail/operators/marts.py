"""Build the unit monitoring, project management and long-format metric export marts.

All three derive from ``unit_totals``, the participant facts aggregated by unit key. Cities and unit
name variants are joined only to this small aggregate, never to participant-level rows.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, NumericType

from caretrail.functions.measures import percent, total
from caretrail.functions.times import days_between, in_utc, instant
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.facts import BAND_COUNTS, MART_PREFIXES, unit_labels
from caretrail.operators.reshape import explode_rows

SCOPE = ["management_scope_type", "management_scope_key"]

# Metrics with no source in the curated layer.
UNAVAILABLE_METRICS = (
    "igi_distribution_global",
    "notifications_global",
    "chatbot_global",
    "help_request_global",
)
LIMITS_NOTE = (
    "Not available: insomnia scores (IGI), notifications, chatbot use and help requests."
    " Sessions carry no due date, so none is overdue. Eligibility, downloads and days to the app are proxies."
)

_FACT_COUNTS = ("session_count", "journey_count", "score_count")
_POWERS = range(1, len(_FACT_COUNTS) + 1)

_SCORE_MEANS = [f"{prefix}_score_avg_ubs" for prefix in MART_PREFIXES.values()]
_OVERDUE_COUNTS = ["overdue_sessions_count_ubs", "overdue_participants_count_ubs"]

# Maps each funnel step in the management mart to the unit total it sums. Eligibility and downloads
# are not recorded, so a screening score and a first session are used as proxies.
FUNNEL_STEPS = {
    "participant_count": "participants",
    "web_initiated_count": "participants",
    "baseline_completed_count": "n_has_baseline",
    "eligible_count_proxy": "n_has_form_score",
    "app_download_count_proxy": "n_has_baseline",
    "active_in_journey_count": "n_active",
    "abandoned_participants_count": "n_abandoned",
}
_QUALITY_RATE_NUMERATORS = {
    "data_quality_ok": "n_quality_ok",
    "participants_with_score": "n_has_form_score",
}


def with_access_lag(facts: DataFrame) -> DataFrame:
    """Add the days from sign-up to first journey access as additive components for unit aggregation.

    The management mart weights a participant by max(1, u * n) for each of their session, journey and
    score counts n, where u is their unit's directory row count. The product is a power of u times a
    per-participant factor, so factors are summed by exponent and u is applied per unit later.
    """
    lag_days = days_between("created_at", "first_access")
    power = sum((col(count_col) > 0).cast("int") for count_col in _FACT_COUNTS)
    factor = math.prod(greatest(count_col, lit(1.0)) for count_col in _FACT_COUNTS)
    lag_columns = {"lag_days": lag_days, "dated": lag_days.isNotNull()}
    for exponent in _POWERS:
        weight = when(lag_days.isNotNull() & (power == exponent), factor)
        lag_columns[f"lag_weight_{exponent}"] = zeroifnull(weight)
        lag_columns[f"lag_weighted_days_{exponent}"] = zeroifnull(weight * lag_days)
    return facts.withColumns(lag_columns)


def aggregate_facts(facts: DataFrame, *keys: str) -> DataFrame:
    """Group facts by ``keys``: count ``participants``, sum numeric columns and count true flags as ``n_<flag>``."""
    measures = [count("*").alias("participants")]
    for field in facts.schema:
        if isinstance(field.dataType, BooleanType):
            measures.append(count_if(field.name).alias(f"n_{field.name}"))
        elif isinstance(field.dataType, NumericType) and field.name not in keys:
            measures.append(F.sum(field.name).alias(field.name))
    return facts.groupBy(*keys).agg(*measures)


def with_unit_labels(totals: DataFrame, units: DataFrame) -> DataFrame:
    """Join labels on the unit key. Directory units without participants are kept with 0 ``participants``."""
    return totals.join(unit_labels(units), UNIT, "full").fillna(
        {"participants": 0, "unit_rows": 1, "unit_cities": 1}
    )


def unit_totals(facts: DataFrame, units: DataFrame) -> DataFrame:
    """Aggregate participant facts by unit key and add the unit labels."""
    return with_unit_labels(aggregate_facts(facts, UNIT), units)


def with_reporting_period(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the week-to-date period (Monday to the as-of date) and snapshot timestamp. No rows are filtered."""
    as_of_date = in_utc(as_of).date()
    return df.select(
        lit((as_of_date - timedelta(days=as_of_date.weekday())).isoformat())
        .cast("date")
        .alias("period_start_date"),
        lit(as_of_date.isoformat()).cast("date").alias("period_end_date"),
        "*",
        instant(as_of).alias("snapshot_timestamp"),
    )


def unit_participants(totals: DataFrame) -> DataFrame:
    """Return each unit's name, city, participant count and record completeness measures."""
    return _unit_measures(
        totals,
        "ubs_name",
        "ubs_city",
        "participant_count_ubs",
        "participant_quality_ok_count",
        "participant_quality_ok_percent",
    )


def count_owners_per_unit(
    participants: DataFrame, records: DataFrame, output_col: str
) -> DataFrame:
    """For each unit with participants, count those who appear in ``records`` as ``output_col``."""
    owners = records.select(PARTICIPANT, lit(True).alias("is_owner")).distinct()
    joined = participants.select(PARTICIPANT, UNIT).join(
        owners.hint("merge"), PARTICIPANT, "left"
    )
    return joined.groupBy(UNIT).agg(count("is_owner").alias(output_col))


def unit_score_bands(totals: DataFrame) -> DataFrame:
    """Return mean screening scores and band counts per unit. A score counts once per directory row of its unit."""
    return _unit_measures(
        totals, *_SCORE_MEANS, *BAND_COUNTS, "score_quality_warning_count"
    )


def unit_overdue(overdue: DataFrame) -> DataFrame:
    """Count distinct ``overdue_session`` ids and distinct participants with an overdue session per unit."""
    overdue_participant = when(isnotnull("overdue_session"), col(PARTICIPANT))
    return overdue.groupBy(UNIT).agg(
        count_distinct("overdue_session").alias("overdue_sessions_count_ubs"),
        count_distinct(overdue_participant).alias("overdue_participants_count_ubs"),
    )


def join_unit_metrics(totals: DataFrame, overdue: DataFrame) -> DataFrame:
    """Join all measures into one row per unit. Missing counts are 0 and missing means are null."""
    return _unit_measures(
        totals.join(unit_overdue(overdue), UNIT, "left").fillna(0, _OVERDUE_COUNTS)
    )


def mart_unit_monitoring(
    totals: DataFrame, overdue: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one row of engagement, screening score and data quality measures per unit key with participants."""
    availability_columns = _unavailable_metric_columns(
        "igi", "notifications", "chatbot", "help_request"
    )
    return with_reporting_period(
        join_unit_metrics(totals, overdue).select("*", *availability_columns), as_of
    )


def scope_funnel(totals: DataFrame, units: DataFrame, overdue: DataFrame) -> DataFrame:
    """Count participants at each funnel step from sign-up to an active journey, per city and globally."""
    funnel = _aggregate_populated_scopes(
        totals, units, *_funnel_measures(), *_quality_measures()
    )
    return _with_overdue_count(funnel, units, overdue)


def scope_days_to_app(totals: DataFrame, units: DataFrame) -> DataFrame:
    """Compute unweighted and mart-weighted mean days from sign-up to first journey access, per city and globally."""
    return _aggregate_populated_scopes(
        totals,
        units,
        total("n_dated").alias("dated_participants"),
        try_divide(F.sum("lag_days"), F.sum("n_dated")).alias("mean_days"),
        _weighted_mean_days().alias("weighted_mean_days"),
    )


def scope_active_units(totals: DataFrame, units: DataFrame) -> DataFrame:
    """Count directory units and those with a participant in an active journey, per city and globally."""
    return _aggregate_by_scope(
        _expand_to_scopes(totals.dropna(subset="ubs_city"), units),
        *_active_unit_measures(),
    )


def attach_scope_totals(totals: DataFrame, units: DataFrame) -> DataFrame:
    """Count participants, active units and directory units, per city with participants and globally."""
    return _aggregate_populated_scopes(
        totals,
        units,
        total("participants").alias("participant_count"),
        *_active_unit_measures(),
    )


def mart_project_management(
    totals: DataFrame, units: DataFrame, overdue: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one row per city with participants, including the null city, plus one global row.

    A participant counts in every city under which their unit is listed, and once globally.
    """
    mean_days = _weighted_mean_days().alias("avg_days_web_to_app_proxy")
    scope_totals = _aggregate_populated_scopes(
        totals,
        units,
        *_funnel_measures(),
        *_active_unit_measures(),
        *_quality_measures(),
        mean_days,
    )
    *step_cols, abandoned_col = FUNNEL_STEPS
    mart = _with_overdue_count(scope_totals, units, overdue).select(
        *SCOPE,
        *step_cols,
        "overdue_sessions_count",
        abandoned_col,
        "active_ubs_count",
        "total_ubs_count",
        "active_ubs_percent",
        *(
            f"{name}_{suffix}"
            for name in _QUALITY_RATE_NUMERATORS
            for suffix in ("count", "percent")
        ),
        "avg_days_web_to_app_proxy",
        lit(True).alias("time_metric_is_proxy"),
        *_unavailable_metric_columns("notifications", "chatbot", "help_request", "igi"),
    )
    return with_reporting_period(mart, as_of)


def mart_metric_export(
    totals: DataFrame, units: DataFrame, overdue: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one row per scope and metric. A unit metric is emitted only if the unit has source rows for it."""
    metric_fields = ("metric_name", "metric_value", "metric_unit", "applies")
    has_scores = col("score_count") > 0
    unit_metrics = [
        (
            "participant_count_ubs",
            col("participants"),
            "COUNT",
            col("participants") > 0,
        ),
        ("active_participants_ubs", col("n_active"), "COUNT", col("journey_count") > 0),
        (
            "overdue_sessions_ubs",
            col("overdue_sessions_count_ubs"),
            "COUNT",
            col("session_count") > 0,
        ),
        *((name, mean, "AVG", has_scores) for name, mean in _score_means().items()),
    ]
    totals_with_overdue = totals.join(unit_overdue(overdue), UNIT, "left").fillna(
        0, _OVERDUE_COUNTS
    )
    per_unit = totals_with_overdue.select(
        lit("UBS").alias("scope_level"),
        UNIT,
        "ubs_name",
        "ubs_city",
        explode_rows(metric_fields, unit_metrics),
    )

    is_global = col(SCOPE[0]) == "GLOBAL"
    scope_metrics = [
        ("participant_count_city", col("participant_count"), "COUNT", ~is_global),
        ("participant_count_global", col("participant_count"), "COUNT", is_global),
        (
            "data_quality_ok_percent_global",
            col("data_quality_ok_percent"),
            "PERCENT",
            is_global,
        ),
        *((name, None, "NA", is_global) for name in UNAVAILABLE_METRICS),
    ]
    scope_totals = _aggregate_populated_scopes(
        totals,
        units,
        total("participants").alias("participant_count"),
        *_quality_measures(),
    )
    per_scope = scope_totals.select(
        col(SCOPE[0]).alias("scope_level"),
        col(SCOPE[1]).alias("ubs_city"),
        explode_rows(metric_fields, scope_metrics),
    )

    is_percentage = col("metric_unit") == "PERCENT"
    metrics = per_unit.unionByName(per_scope, allowMissingColumns=True).filter(
        col("applies")
    )
    export = metrics.select(
        "scope_level",
        UNIT,
        "ubs_name",
        "ubs_city",
        lit("ALL").alias("journey_type"),
        "metric_name",
        "metric_value",
        when(is_percentage, 100).cast("long").alias("metric_denominator"),
        when(is_percentage, col("metric_value")).alias("metric_rate_percent"),
        "metric_unit",
        when(col("metric_unit") == "NA", "INDISPONIVEL")
        .otherwise("OBSERVAVEL")
        .alias("metric_status"),
        lit("curated_v1").alias("source_layer"),
        lit("fase3.2").alias("source_phase"),
        lit(LIMITS_NOTE).alias("inherited_limits_note"),
    )
    return with_reporting_period(export, as_of)


def build_all_marts(
    totals: DataFrame, units: DataFrame, overdue: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Return the three marts keyed by name. Each reads ``totals``, so it is best materialized first."""
    return {
        "mart_unit_monitoring": mart_unit_monitoring(totals, overdue, as_of),
        "mart_project_management": mart_project_management(
            totals, units, overdue, as_of
        ),
        "mart_metric_export": mart_metric_export(totals, units, overdue, as_of),
    }


def _score_means() -> dict[str, Column]:
    means = (
        try_divide(f"{prefix}_sum", f"{prefix}_count")
        for prefix in MART_PREFIXES.values()
    )
    return dict(zip(_SCORE_MEANS, means, strict=True))


def _unit_measures(totals: DataFrame, *names: str) -> DataFrame:
    """Select the named unit mart measures (default: all, in mart order) for units with participants."""
    measures = {
        "ubs_name": col("ubs_name"),
        "ubs_city": col("ubs_city"),
        "participant_count_ubs": col("participants"),
        "baseline_completed_count_ubs": col("n_has_baseline"),
        "active_participants_ubs": col("n_active_last_week"),
        **{name: col(name) for name in _OVERDUE_COUNTS},
        "abandoned_participants_count_ubs": col("n_abandoned"),
        "completed_journeys_count_ubs": col("completed_journeys"),
        **_score_means(),
        **{name: col(name) * col("unit_rows") for name in BAND_COUNTS},
        "participant_quality_ok_count": col("n_quality_ok"),
        "participant_quality_ok_percent": percent("n_quality_ok", "participants"),
        "score_quality_warning_count": col("score_quality_warning_count")
        * col("unit_rows"),
    }
    populated_units = totals.filter(col("participants") > 0)
    return populated_units.select(
        UNIT, *(measures[name].alias(name) for name in names or measures)
    )


def _funnel_measures() -> list[Column]:
    return [total(count_col).alias(step) for step, count_col in FUNNEL_STEPS.items()]


def _quality_measures() -> list[Column]:
    measures = []
    for name, count_col in _QUALITY_RATE_NUMERATORS.items():
        percentage = percent(F.sum(count_col), F.sum("participants"))
        measures += [
            total(count_col).alias(f"{name}_count"),
            percentage.alias(f"{name}_percent"),
        ]
    return measures


def _active_unit_measures() -> list[Column]:
    """Build the active unit aggregates by counting ``ubs_city``, which is null for units not in the directory."""
    active_count = count(when(col("n_active") > 0, col("ubs_city")))
    listed_count = count("ubs_city")
    return [
        active_count.alias("active_ubs_count"),
        listed_count.alias("total_ubs_count"),
        percent(active_count, listed_count).alias("active_ubs_percent"),
    ]


def _weighted_mean_days() -> Column:
    """Compute the weighted mean access lag, also weighting by the unit's in-scope directory rows and city count."""

    def weighted_sum(prefix: str) -> Column:
        unit_sum = sum(
            F.pow("unit_rows", lit(power)) * col(f"{prefix}_{power}")
            for power in _POWERS
        )
        return F.sum(col("scope_rows") * col("unit_cities") * unit_sum)

    return try_divide(weighted_sum("lag_weighted_days"), weighted_sum("lag_weight"))


def _expand_to_scopes(df: DataFrame, units: DataFrame) -> DataFrame:
    """Explode each row into one row per city of its unit key (null for an unlisted key) plus one global row.

    ``scope_rows`` is the unit key's directory row count in that scope.
    """
    # Assign each key's global row count to its first city only, to avoid double counting.
    unit_window = Window.partitionBy(UNIT)
    global_rows = when(
        col("city") == F.min("city").over(unit_window),
        F.sum("city_rows").over(unit_window),
    ).otherwise(0)
    per_city = units.groupBy(UNIT, col("ubs_city").alias("city")).agg(
        count("*").alias("city_rows")
    )
    cities = per_city.withColumn("global_rows", global_rows)
    scopes = [
        ("CITY", col("city"), coalesce("city_rows", lit(1))),
        ("GLOBAL", "GLOBAL", coalesce("global_rows", lit(1))),
    ]
    joined = df.join(cities, UNIT, "left")
    return joined.select("*", explode_rows((*SCOPE, "scope_rows"), scopes)).filter(
        col("scope_rows") > 0
    )


def _aggregate_by_scope(scoped_df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate by scope, adding a placeholder so that the global row exists even without participants."""
    global_row = scoped_df.sparkSession.range(1, numPartitions=1).select(
        *(lit("GLOBAL").alias(name) for name in SCOPE)
    )
    return (
        scoped_df.unionByName(global_row, allowMissingColumns=True)
        .groupBy(*SCOPE)
        .agg(*measures)
    )


def _aggregate_populated_scopes(
    totals: DataFrame, units: DataFrame, *measures: Column
) -> DataFrame:
    scope_totals = _aggregate_by_scope(
        _expand_to_scopes(totals, units),
        *measures,
        F.sum("participants").alias("_people"),
    )
    return scope_totals.filter((col("_people") > 0) | (col(SCOPE[0]) == "GLOBAL")).drop(
        "_people"
    )


def _with_overdue_count(
    scope_totals: DataFrame, units: DataFrame, overdue: DataFrame
) -> DataFrame:
    """Add distinct overdue sessions per scope. Session ids repeat across units, so unit counts are not additive."""
    scope_key = struct(*SCOPE).alias("_scope")
    grouped = _expand_to_scopes(
        overdue.select(UNIT, "overdue_session").distinct(), units
    ).groupBy(scope_key)
    counts = grouped.agg(
        count_distinct("overdue_session").alias("overdue_sessions_count")
    )
    return (
        scope_totals.select("*", scope_key)
        .join(counts, "_scope", "left")
        .fillna(0, "overdue_sessions_count")
        .drop("_scope")
    )


def _unavailable_metric_columns(*metrics: str) -> list[Column]:
    flags = [lit(False).alias(f"{metric}_observavel") for metric in metrics]
    return [*flags, lit(LIMITS_NOTE).alias("inherited_limits_note")]
