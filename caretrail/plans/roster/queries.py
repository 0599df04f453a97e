"""Queries for the patient roster, its masked view and its identifier-free summaries."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import roster
from caretrail.operators.roster import (
    NO_ROSTER_FILTER,
    REACHABLE_AND_SCREENED,
    RosterFilter,
)
from caretrail.settings import COHORT_CUTOFF
from caretrail.sources.documents import read_stored
from caretrail.sources.exports import ExportFolder
from caretrail.sources.workspace import new_output_path


def enabled_journeys(spark: SparkSession, source: str) -> DataFrame:
    """Count enabled journeys per user and flag whether any of them is completed."""
    return roster.enabled_journeys(read_stored(spark, source, "journeys"))


def web_roster(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Return patients who have an enabled journey, with messaging consent and form status, sorted by sign-up date."""
    return roster.sort_by_signup_date(_load_roster(spark, source, cutoff))


def web_roster_baseline(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Return ``web_roster`` enriched with three answers from each patient's baseline questionnaire."""
    users = read_stored(spark, source, "users")
    journeys = read_stored(spark, source, "journeys")
    return roster.sort_by_signup_date(
        roster.web_roster_baseline(users, journeys, cutoff)
    )


def filter_roster(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    filters: RosterFilter = REACHABLE_AND_SCREENED,
) -> DataFrame:
    """Filter the roster by gender, messaging consent and form status."""
    return roster.filter_roster(_load_roster(spark, source, cutoff), filters)


def mask_identifiers(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Return the full roster with ids truncated and messaging ids removed."""
    return roster.mask_identifiers(_load_roster(spark, source, cutoff))


def roster_masked(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    filters: RosterFilter = REACHABLE_AND_SCREENED,
) -> DataFrame:
    """Return the filtered roster for display, sorted by sign-up date and with identifiers masked."""
    return roster.masked_roster(_load_roster(spark, source, cutoff), filters)


def roster_kpis(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    filters: RosterFilter = NO_ROSTER_FILTER,
) -> DataFrame:
    """Compute roster KPIs: messaging consent, form completion and journeys per patient."""
    return roster.roster_kpis(filter_roster(spark, source, cutoff, filters))


def roster_summary(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    filters: RosterFilter = NO_ROSTER_FILTER,
) -> DataFrame:
    """Compute patient counts and mean journeys by gender, messaging consent and form status."""
    return roster.roster_summary(filter_roster(spark, source, cutoff, filters))


def roster_summary_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = COHORT_CUTOFF,
    filters: RosterFilter = NO_ROSTER_FILTER,
    requester: str | None = None,
) -> DataFrame:
    """Export ``roster_summary`` to ``target`` as CSV, overwriting any previous export, and return it as written."""
    exports = ExportFolder(spark, target or new_output_path(spark, "roster"), requester)
    exports.export(
        {"roster_summary": roster_summary(spark, source, cutoff, filters)},
        {"cutoff": cutoff, **asdict(filters)},
    )
    return exports.read("roster_summary")


def _load_roster(spark: SparkSession, source: str, cutoff: datetime) -> DataFrame:
    return roster.web_roster(
        read_stored(spark, source, "users"),
        read_stored(spark, source, "journeys"),
        cutoff,
    )
