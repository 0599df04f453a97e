"""Curated layer validation, mart reconciliation and participant count audits."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from caretrail.functions.measures import total
from caretrail.operators import audits, cohort, exclusions, matching, profiling
from caretrail.operators.curation import (
    JOURNEY_FIELDS,
    SCREENING_FIELDS,
    SESSION_FIELDS,
    UNIT,
    UNIT_FIELDS,
    participant_units,
)
from caretrail.operators.layer import CURATED_TABLES, MARTS, USER_FIELDS, CuratedLayer
from caretrail.operators.scores import current_scores
from caretrail.plans.curated.publication import publish
from caretrail.plans.inputs import (
    PublishedSource,
    build_curated_layer,
    read_merged_documents,
    load_cohort,
    open_layer,
    materialize_users,
)
from caretrail.settings import AS_OF, CANDIDATE_CUTOFFS, COHORT_CUTOFF, SNAPSHOT_CUTOFF
from caretrail.sources.documents import STORED_COLLECTIONS, read_stored
from caretrail.sources.store import TableStore
from caretrail.sources.tables import create_literal_df, read_snapshot
from caretrail.sources.workspace import materialize, new_output_path, run_concurrently

# The payload paths that have been proposed as the sign-up date.
SIGNUP_DATE_CANDIDATES = (
    "createdAt",
    "createdAt._seconds",
    "createdAt.seconds",
    "created_at",
    "entered_at",
    "registration_date",
    "first_submission_at",
    "forms[0].date._seconds",
)


def validate_curated_layer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the validation results to ``target`` and return the validation counts.

    The counts cover table sizes, key uniqueness, referential integrity and raw versus curated rows.
    This module's data profiles and listings are written alongside them.
    """
    users = materialize_users(spark, source, *USER_FIELDS)
    layer = build_curated_layer(
        spark, source, shared=["journeys", "sessions"], users=users
    )
    store = TableStore(spark, target or new_output_path(spark, "validation"))
    with store.transaction() as txn:
        txn.replace_all(
            {
                "validation_counts": profiling.validation_counts(users, layer),
                "category_shares": profiling.category_shares(layer),
                "journey_type_profile": profiling.journey_type_profile(layer.journeys),
                "session_profile": profiling.session_profile(layer.sessions),
                "score_profile": profiling.score_profile(layer.scores),
                "top_multi_journey": profiling.top_multi_journey(layer.journeys),
                "excluded_test_cities": exclusions.excluded_test_cities(users),
                "unit_directory": profiling.unit_directory(layer.units),
            }
        )
    return store.read("validation_counts")


def reconcile_marts(
    spark: SparkSession, source: str, as_of: datetime = AS_OF, strict: bool = False
) -> DataFrame:
    """Run ten checks reconciling the marts with the curated tables. With ``strict``, raise if any check fails.

    Read the stored marts if ``source`` is a ``PublishedSource``; otherwise build them for the check.
    """
    layer = open_layer(spark, source, shared=STORED_COLLECTIONS)
    marts = (
        {name: layer.table(name) for name in MARTS}
        if isinstance(source, PublishedSource)
        else layer.marts(as_of)
    )
    return _enforce_checks(audits.reconcile_marts(marts, layer), strict)


def full_rebuild_audit(
    spark: SparkSession,
    source: str,
    layers: str | None = None,
    target: str | None = None,
    as_of: datetime = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the nine tables with all changes before ``as_of`` and count differences from the published tables.

    ``layers`` is the target of ``publish_layers`` or ``incremental_refresh`` and is never modified. If omitted,
    the stored state is published to a scratch directory, so the audit shows the changes missing from that state.
    Each table's unmatched rows are written to ``target``. With ``strict``, raise after writing if any table differs.
    """
    published_store = TableStore(spark, layers or new_output_path(spark, "layers"))
    if not layers:
        publish(
            build_curated_layer(spark, source, shared=["users", "journeys"]),
            published_store,
            as_of,
        )
    fields = {
        "users": USER_FIELDS,
        "journeys": JOURNEY_FIELDS,
        "sessions": SESSION_FIELDS,
    }
    merged = run_concurrently(
        spark,
        lambda name: read_merged_documents(spark, source, name, fields[name], as_of),
        fields,
    )
    layer = CuratedLayer.from_documents(dict(zip(fields, merged, strict=True)).get)
    rebuilt = {name: layer.table(name) for name in CURATED_TABLES} | layer.marts(as_of)

    audit_store = TableStore(spark, target or new_output_path(spark, "rebuild-audit"))
    versions = ("PUBLISHED", "REBUILT")
    diff_metrics = [
        total(when(col("version") == version, col("copies"))).alias(version)
        for version in versions
    ]
    with audit_store.transaction() as txn:

        def compare_table(name: str) -> tuple:
            published_df = published_store.read(name)
            unmatched_df = audits.find_unmatched_rows(
                *(
                    df.drop("inherited_limits_note")
                    for df in (published_df, rebuilt[name])
                )
            )
            txn.replace(f"{name}_unmatched", unmatched_df, metrics=diff_metrics)
            row_count, (stale, missing) = published_df.count(), map(
                txn.staged.notes(f"{name}_unmatched").get, versions
            )
            return (
                name,
                row_count,
                row_count - stale + missing,
                stale,
                missing,
                stale == missing == 0,
            )

        results = run_concurrently(spark, compare_table, rebuilt)
    if strict and (
        mismatched_tables := [name for name, *_, in_sync in results if not in_sync]
    ):
        raise audits.AuditFailedError(
            f"A rebuild differs from the published {', '.join(mismatched_tables)}"
        )
    counts_schema = (
        "published_rows long, rebuilt_rows long, only_published long, only_rebuilt long"
    )
    return create_literal_df(
        spark, results, f"table_name string, {counts_schema}, in_sync boolean"
    )


def check_domains(
    spark: SparkSession,
    source: str,
    cutoff: datetime = COHORT_CUTOFF,
    strict: bool = False,
) -> DataFrame:
    """Run nine checks on the cohort's domain split. With ``strict``, raise if a critical check fails."""
    loaded_cohort = load_cohort(spark, source, cutoff)
    rows = materialize(loaded_cohort.counted_rows)
    domains = cohort.split_domains(rows)._replace(people=loaded_cohort.people)
    return _enforce_checks(audits.check_domains(rows, domains, cutoff), strict)


def cutoff_audit(
    spark: SparkSession, source: str, cutoffs: Sequence[datetime] = CANDIDATE_CUTOFFS
) -> DataFrame:
    """Report how each candidate cutoff splits raw and curated users, and how many test accounts remain."""
    return audits.cutoff_audit(read_stored(spark, source, "users"), cutoffs)


def denominator_waterfall(
    spark: SparkSession, source: str, cutoff: datetime = COHORT_CUTOFF
) -> DataFrame:
    """Reconcile the expected and displayed participant counts step by step, with score coverage."""
    users = materialize_users(
        spark,
        source,
        "created_at",
        *UNIT_FIELDS,
        *SCREENING_FIELDS,
        *exclusions.SUSPECT_FIELDS,
    )
    layer = build_curated_layer(spark, source, users=users)
    return audits.denominator_waterfall(
        users, layer.units, current_scores(layer.assessments), cutoff
    )


def snapshot_filter_audit(
    spark: SparkSession, source: str, cutoff: datetime = SNAPSHOT_CUTOFF
) -> DataFrame:
    """Reconcile the active-user filter results between the flat snapshot and the live users."""
    snapshot = read_snapshot(spark, f"{source}/flat_snapshot.parquet")
    return audits.audit_snapshot_filter(
        snapshot, read_stored(spark, source, "users"), cutoff
    )


def json_field_coverage(
    spark: SparkSession,
    source: str,
    paths: Sequence[str] = SIGNUP_DATE_CANDIDATES,
    collection: str = "users",
) -> DataFrame:
    """For each payload path, count the documents that contain it and the usable values."""
    return profiling.json_field_coverage(read_stored(spark, source, collection), paths)


def territory_spelling_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Map each spelling of a city to its canonical spelling."""
    return matching.territory_spelling_dictionary(read_stored(spark, source, "users"))


def excluded_test_cities(spark: SparkSession, source: str) -> DataFrame:
    """List the raw city spellings that curation drops as test data."""
    return exclusions.excluded_test_cities(read_stored(spark, source, "users"))


def category_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute value counts and shares for the controlled vocabularies and unit keys."""
    return profiling.category_shares(open_layer(spark, source))


def share_of_total(
    spark: SparkSession,
    source: str,
    table: str = "cur_participant",
    columns: Sequence[str] = ("gender", "risk"),
) -> DataFrame:
    """Compute value counts and shares for the given string columns of a curated table."""
    return profiling.share_of_total(
        profiling.value_counts(open_layer(spark, source).table(table), columns)
    )


def ranked_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count participants per unit key and journeys per status, in descending order."""
    layer = open_layer(spark, source)
    return profiling.rank_value_counts(
        profiling.value_counts(layer.participants, [UNIT]),
        profiling.value_counts(layer.journeys, ["journey_status"]),
    )


def unit_directory(spark: SparkSession, source: str) -> DataFrame:
    """List each care unit's key, name and city, sorted by city and name."""
    return profiling.unit_directory(
        open_layer(spark, source).units.select(UNIT, "ubs_name", "ubs_city")
    )


def entity_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rows and distinct keys in the participant, unit and journey tables."""
    layer = open_layer(spark, source, shared=["users"])
    return profiling.entity_counts(layer.participants, layer.units, layer.journeys)


def raw_vs_curated(spark: SparkSession, source: str) -> DataFrame:
    """Count users before and after curation."""
    users = read_stored(spark, source, "users")
    return profiling.raw_vs_curated(users, participant_units(users)).withColumnRenamed(
        "measure", "fonte"
    )


def journey_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count participants with and without a journey."""
    layer = open_layer(spark, source)
    return profiling.journey_coverage(
        layer.participants, layer.journeys
    ).withColumnRenamed("measure", "status")


def score_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count participants with and without a score."""
    layer = open_layer(spark, source, shared=["users"])
    return profiling.score_coverage(layer.participants, layer.scores).withColumnRenamed(
        "measure", "status"
    )


def orphan_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions with no matching journey document."""
    layer = open_layer(spark, source)
    return profiling.orphan_sessions(layer.sessions, layer.journeys)


def journey_type_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count journeys and users per journey type to identify unmapped types."""
    return profiling.journey_type_profile(open_layer(spark, source).journeys)


def top_multi_journey(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` users by journey count, among those with multiple journeys."""
    return profiling.top_multi_journey(open_layer(spark, source).journeys, k)


def session_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile session volume and completion progress per journey id."""
    return profiling.session_profile(open_layer(spark, source).sessions)


def completed_session_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile completed sessions per journey id: maximum and mean session number, and user count."""
    return profiling.completed_session_profile(open_layer(spark, source).sessions)


def score_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the range, mean and quality flags of the curated scores per type and source."""
    return profiling.score_profile(open_layer(spark, source).scores)


def score_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the curated scores per type and quality flag."""
    return profiling.score_quality_profile(open_layer(spark, source).scores)


def _enforce_checks(checks: DataFrame, strict: bool) -> DataFrame:
    if strict:
        checks = materialize(checks)
        audits.raise_on_failed_checks(checks)
    return checks
