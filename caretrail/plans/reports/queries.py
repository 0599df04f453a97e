"""Cohort report tables and the jobs that export them as CSV."""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from caretrail.operators import audits, reports, roster
from caretrail.operators.cohort import (
    NO_CITY_UNIT_FILTER,
    Cohort,
    CityUnitFilter,
    filter_city_unit,
    is_adherent,
)
from caretrail.operators.flatten import with_fields
from caretrail.operators.layer import USER_FIELDS, parse_users
from caretrail.operators.leaks import suspicious_columns
from caretrail.operators.reshape import join_aggregates
from caretrail.plans.inputs import build_curated_layer, load_cohort, materialize_users
from caretrail.plans.reports.offers import build_export_candidates, build_session_export
from caretrail.settings import AS_OF, COHORT_CUTOFF, FOCUS_CITIES, FOCUS_UNITS
from caretrail.sources.documents import read_stored
from caretrail.sources.exports import ExportFolder
from caretrail.sources.payloads import USER
from caretrail.sources.tables import create_literal_df
from caretrail.sources.workspace import materialize, new_output_path, run_concurrently

HEADLINE_SELECTIONS = {
    "ALL": NO_CITY_UNIT_FILTER,
    "CITIES": CityUnitFilter(cities=FOCUS_CITIES),
    "UNITS": CityUnitFilter(units=FOCUS_UNITS),
    "BOTH": CityUnitFilter(FOCUS_CITIES, FOCUS_UNITS),
}


def unit_statistics_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
    requester: str | None = None,
) -> DataFrame:
    """Export the unit statistics to ``target`` as seven CSV tables, and return the per-unit summary.

    The job aborts before exporting anything if the adherent rows fail validation. Each
    export goes through the PII check and is tagged with the refresh timestamp.
    """
    cohort = load_cohort(spark, source, cutoff)
    participants, row_totals = run_concurrently(
        spark, materialize, [cohort.people, cohort.row_totals.filter(is_adherent())]
    )
    audits.raise_on_failed_checks(audits.check_adherent_rows(row_totals, cutoff))
    participants = filter_city_unit(participants, selection)
    row_totals = filter_city_unit(row_totals, selection)
    tables = {
        "unit_summary": reports.unit_summary(participants, row_totals),
        "city_summary": reports.city_summary(participants),
        "participants_by_unit": reports.participants_by_unit(participants),
        "mean_scores_by_unit": reports.mean_scores_by_unit(participants),
        "completion_by_unit": reports.completion_by_unit(row_totals),
        "gender_distribution": reports.gender_distribution(participants),
        "severity_totals": reports.severity_totals(participants),
    }
    exports = ExportFolder(
        spark, target or new_output_path(spark, "unit-statistics"), requester
    )
    exports.export(tables, {"cutoff": cutoff, **asdict(selection)})
    return exports.read("unit_summary").orderBy(desc("participants"), "ubs_name")


def export_csv_guarded(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
    cutoff: datetime = COHORT_CUTOFF,
    requester: str | None = None,
    inspect_values: bool = False,
) -> DataFrame:
    """Attempt to export the six most requested tables and return the status of each.

    Tables with a PII column name are blocked. With ``inspect_values``, so are tables with an e-mail
    address or a valid tax number in any column. Every attempt is recorded in the audit trail.
    """
    _, tables = build_export_candidates(spark, source, as_of, cutoff)
    pii_scanner = suspicious_columns if inspect_values else None
    exports = ExportFolder(
        spark, target or new_output_path(spark, "exports"), requester, pii_scanner
    )
    attempts = exports.offer(
        tables,
        {
            "as_of": as_of,
            "cutoff": cutoff,
            "roster": asdict(roster.REACHABLE_AND_SCREENED),
        },
    )
    return create_literal_df(
        spark,
        [
            (
                attempt.export_name,
                attempt.status,
                attempt.blocked_columns,
                attempt.rows_written,
            )
            for attempt in attempts
        ],
        "export_name string, status string, blocked_columns string, rows_written long",
    )


def headline_kpis(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selections: Mapping[str, CityUnitFilter] = HEADLINE_SELECTIONS,
) -> DataFrame:
    """Compute participant counts, mean scores and session completion for each named city and unit filter."""
    cohort = load_cohort(spark, source, cutoff)
    return reports.headline_kpis(
        cohort.people, cohort.row_totals.filter(is_adherent()), selections
    )


def unit_summary(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Compute participant counts, mean scores and session completion per unit, without exporting them."""
    cohort = load_cohort(spark, source, cutoff)
    return reports.unit_summary(
        _people(cohort, selection), _filter_adherent(cohort.row_totals, selection)
    )


def city_summary(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Compute adherent participant counts, unit counts and mean scores per city."""
    return reports.city_summary(_people(load_cohort(spark, source, cutoff), selection))


def participants_by_unit(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Count adherent participants per unit, in descending order."""
    return reports.participants_by_unit(
        _people(load_cohort(spark, source, cutoff), selection)
    )


def mean_scores_by_unit(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Compute the unrounded means of the current PHQ and GAD scores per unit."""
    return reports.mean_scores_by_unit(
        _people(load_cohort(spark, source, cutoff), selection)
    )


def mean_scores_long(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Return mean current scores in long format for charts, with one row per unit and scale."""
    return reports.mean_scores_long(
        _people(load_cohort(spark, source, cutoff), selection)
    )


def completion_by_unit(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Compute the session completion rate per unit."""
    return reports.completion_by_unit(
        _filter_adherent(load_cohort(spark, source, cutoff).row_totals, selection)
    )


def sessions_by_unit(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Count participants, distinct session numbers and completions per city and unit."""
    return build_session_export(load_cohort(spark, source, cutoff), selection)


def gender_distribution(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Count adherent participants by gender display label."""
    return reports.gender_distribution(
        _people(load_cohort(spark, source, cutoff), selection)
    )


def age_distribution(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    as_of: datetime = AS_OF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Count adherent participants by age band. Birth dates are converted to age bands on read."""
    parsed = with_fields(
        read_stored(spark, source, "users"), USER, *USER_FIELDS, "born_at"
    )
    users = materialize(
        parse_users(reports.age_bands(parsed, "born_at", as_of), "age_band")
    )
    participants = _people(
        Cohort(build_curated_layer(spark, source, users=users), cutoff), selection
    )
    age_bands = users.select(col("document_id").alias("user_id"), "age_band")
    return reports.age_distribution(
        join_aggregates(participants, ["user_id"], age_bands)
    )


def severity_totals(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Count participants in each moderate-or-worse severity band for depression and anxiety."""
    return reports.severity_totals(
        _people(load_cohort(spark, source, cutoff), selection)
    )


def severity_by_unit(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Count participants in each moderate-or-worse severity band, per unit and overall, including empty bands."""
    return reports.severity_by_unit(
        _people(load_cohort(spark, source, cutoff), selection)
    )


def severity_prevalence(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Compute the share of participants with moderate-or-worse severity, per unit and overall."""
    return reports.severity_prevalence(
        _people(load_cohort(spark, source, cutoff), selection)
    )


def severity_pivot(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    selection: CityUnitFilter = NO_CITY_UNIT_FILTER,
) -> DataFrame:
    """Build a pivot table of units by moderate-or-worse severity band."""
    return reports.severity_pivot(
        _people(load_cohort(spark, source, cutoff), selection)
    )


def facet_values(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """List the sorted report filter values: cities, units per city, genders and ids."""
    users = materialize_users(spark, source, *USER_FIELDS, *roster.ROSTER_FIELDS)
    patients = roster.web_roster(users, read_stored(spark, source, "journeys"), cutoff)
    return reports.facet_values(
        Cohort(build_curated_layer(spark, source, users=users), cutoff).people, patients
    )


def non_adherent_report(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Build the governance report on users with no valid unit: user and row counts, share, score coverage and cause."""
    cohort = load_cohort(spark, source, cutoff)
    return reports.non_adherent_report(cohort.users, cohort.row_totals)


def non_adherent_kpis(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Compute the user counts of ``non_adherent_report``, which do not require session data."""
    return reports.non_adherent_kpis(load_cohort(spark, source, cutoff).users)


def non_adherent_monthly(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Count non-adherent sign-ups per month and include their overall date range."""
    return reports.non_adherent_monthly(load_cohort(spark, source, cutoff).users)


def non_adherent_territory(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Count non-adherent cohort rows per territorial status."""
    return reports.non_adherent_territory(
        load_cohort(spark, source, cutoff).row_totals.filter(~is_adherent())
    )


def adherence_sensitivity(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Measure how excluding non-adherent participants changes the mean scores."""
    return reports.adherence_sensitivity(load_cohort(spark, source, cutoff).users)


def _people(cohort: Cohort, selection: CityUnitFilter) -> DataFrame:
    return filter_city_unit(cohort.people, selection)


def _filter_adherent(df: DataFrame, selection: CityUnitFilter) -> DataFrame:
    return filter_city_unit(df.filter(is_adherent()), selection)
