"""Builders for the most frequently requested export tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import marts, reports, roster
from caretrail.operators.cohort import (
    NO_CITY_UNIT_FILTER,
    Cohort,
    CityUnitFilter,
    filter_city_unit,
    is_adherent,
)
from caretrail.operators.layer import USER_FIELDS, CuratedLayer, parse_journeys
from caretrail.plans.inputs import build_curated_layer, materialize_users
from caretrail.sources.documents import read_stored
from caretrail.sources.tables import read_snapshot
from caretrail.sources.workspace import materialize


def build_export_candidates(
    spark: SparkSession, source: str, as_of: datetime, cutoff: datetime
) -> tuple[CuratedLayer, dict[str, DataFrame]]:
    """Return the curated layer of ``source`` and six candidate tables by name. Not all are safe to export."""
    users = materialize_users(spark, source, *USER_FIELDS, *roster.ROSTER_FIELDS)
    journeys = materialize(
        parse_journeys(read_stored(spark, source, "journeys"), "is_finished")
    )
    layer = build_curated_layer(
        spark, source, shared=["sessions"], users=users, journeys=journeys
    )
    cohort = Cohort(layer, cutoff)
    patients = roster.web_roster(users, journeys, cutoff)
    unit_totals = materialize(layer.unit_totals(as_of))
    return layer, {
        "mart_metric_export": marts.mart_metric_export(
            unit_totals, layer.units, layer.overdue_sessions, as_of
        ),
        "sessions_by_unit": build_session_export(cohort, NO_CITY_UNIT_FILTER),
        "roster_masked": roster.masked_roster(patients, roster.REACHABLE_AND_SCREENED),
        "web_roster": patients,
        "participant_profiles": cohort.people,
        "flat_snapshot": read_snapshot(spark, f"{source}/flat_snapshot.parquet"),
    }


def build_session_export(cohort: Cohort, selection: CityUnitFilter) -> DataFrame:
    """Count participants, distinct session numbers and completions per selected city and unit."""
    aggregates = (cohort.row_totals, cohort.head_counts)
    return reports.sessions_by_unit(
        *(filter_city_unit(df.filter(is_adherent()), selection) for df in aggregates)
    )
