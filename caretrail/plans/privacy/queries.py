"""Jobs that process PII without exposing it in their results."""

from collections.abc import Mapping
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from caretrail.functions.times import instant
from caretrail.operators import access, erasure, matching, privacy
from caretrail.operators.layer import CURATED_TABLES
from caretrail.operators.leaks import KnownPiiValues
from caretrail.operators.reshape import (
    fingerprint,
    combine_single_rows,
    union_with_label,
)
from caretrail.operators.skew import lookup_join, lookup_anti_join
from caretrail.plans.inputs import read_all_changes, load_cohort
from caretrail.plans.reports.offers import build_export_candidates
from caretrail.settings import AS_OF, COHORT_CUTOFF, MIN_CELL_SIZE
from caretrail.sources import files
from caretrail.sources.documents import (
    LOGGED_COLLECTIONS,
    STORED_COLLECTIONS,
    read_changes,
    read_stored,
)
from caretrail.sources.exports import ExportFolder
from caretrail.sources.store import BUCKET_COLUMN, TableStore
from caretrail.sources.tables import create_literal_df, read_snapshot
from caretrail.sources.workspace import new_output_path, run_concurrently, stage


def pii_segregation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    restricted: str | None = None,
    secret: str = "",
) -> DataFrame:
    """Write PII to the ``restricted`` directory and return the analytic table written to ``target``.

    ``restricted`` receives ``participant_identity`` and ``participant_contact``. The three tables share a
    surrogate key that is stable for a given ``secret``. PII is never written to the shared scratch directory:
    ``restricted`` defaults to a new directory in the Spark warehouse.
    Versions replaced by a rerun move to ``<restricted>/_history``, which needs its own retention policy.
    """
    pii_store = _open_restricted_store(spark, restricted)
    analytic_store = TableStore(spark, target or new_output_path(spark, "analytic"))
    if f"{pii_store.root}/".startswith(f"{analytic_store.root}/"):
        raise ValueError("The restricted folder must lie outside the analytic target")
    tables = privacy.segregate_personal_data(
        read_stored(spark, source, "users"), secret
    )
    with pii_store.transaction() as draft:
        draft.replace_all(
            {
                "participant_identity": tables.identity,
                "participant_contact": tables.contact,
            }
        )
    with analytic_store.transaction() as draft:
        draft.replace("participant_keys", tables.analytic)
    return analytic_store.read("participant_keys")


def _open_restricted_store(
    spark: SparkSession, restricted_path: str | None
) -> TableStore:
    return TableStore(
        spark,
        restricted_path
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/restricted/{uuid4().hex}",
    )


def pii_access_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    restricted: str | None = None,
    secret: str = "",
    requests: DataFrame | None = None,
    policy: DataFrame | None = None,
) -> DataFrame:
    """Log every PII access request in ``target``, release the values for granted requests, and return the full log.

    Runs ``pii_segregation`` first, then copies the granted values from its tables to ``released_values`` in
    ``restricted``. See ``operators.access`` for the schemas of ``requests`` and ``policy``. By default, requests
    are derived from new notifications and feedback, and the policy is ``access.DEFAULT_POLICY``.
    """
    pii_store = _open_restricted_store(spark, restricted)
    log_store = TableStore(spark, target or new_output_path(spark, "access-log"))
    subjects = pii_segregation(spark, source, log_store.root, pii_store.root, secret)
    if requests is None:
        message_changes = (
            read_changes(spark, source, name)
            for name in ("notifications", "patient_feedback")
        )
        requests = access.derive_message_requests(*message_changes)
    if policy is None:
        policy = create_literal_df(spark, access.DEFAULT_POLICY, access.POLICY_SCHEMA)
    access.log_requests(requests, policy, subjects, log_store)
    access.release_values(log_store, pii_store)
    return log_store.read(access.LOG)


def pii_leak_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
    cutoff: datetime = COHORT_CUTOFF,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count values containing an email address or a user's name, tax ID or phone number, per table and string column.

    ``tables`` defaults to all published tables and export candidates. Only the counts, never the matched values,
    are appended to ``pii_leak_audit`` in ``target``. To reject tables that leak PII, pass
    ``KnownPiiValues.leaking_columns`` to an ``ExportFolder`` or to the ``QualityGate`` of ``publish_layers``.
    """
    if not tables:
        layer, export_candidates = build_export_candidates(spark, source, as_of, cutoff)
        tables = (
            {name: layer.table(name) for name in CURATED_TABLES}
            | layer.marts(as_of)
            | export_candidates
        )
    findings = KnownPiiValues(read_stored(spark, source, "users")).audit(tables)
    store = TableStore(spark, target or new_output_path(spark, "leak-audit"))
    with store.transaction() as draft:
        draft.append(
            "pii_leak_audit",
            findings.withColumn("audited_at", instant(datetime.now(UTC))),
        )
    return store.read_partitions("pii_leak_audit", [draft.run]).drop(
        "audited_at", BUCKET_COLUMN
    )


def deleted_account_purge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the tables with user data to ``target``, excluding deleted accounts' rows, and count the rows removed.

    The copies keep their names and schemas, so ``target`` can be used as a source. ``erased_ids`` is also written
    there. The library never deletes data, so a target is tied to one set of purge keys. Reruns with the same
    keys are allowed, but new keys raise an error because earlier table versions would still contain those rows.
    """
    erased_ids = stage(
        erasure.erased_ids(read_all_changes(spark, source, "users")), "erased-ids"
    )

    def find_documents_to_purge(name: str) -> DataFrame:
        return stage(
            erasure.find_documents_referencing_ids(
                name, read_all_changes(spark, source, name), erased_ids
            ),
            "erased-documents",
        )

    documents_to_purge = dict(
        zip(
            LOGGED_COLLECTIONS,
            run_concurrently(spark, find_documents_to_purge, LOGGED_COLLECTIONS),
            strict=True,
        )
    )
    attempts = lookup_join(
        spark.read.parquet(f"{source}/flow_attempts.parquet"),
        erased_ids,
        "user_id",
        ["attempt_id"],
    )
    purge_keys = {
        **{
            f"{name}_raw_latest": documents_to_purge[name]
            for name in STORED_COLLECTIONS
        },
        **{
            f"{name}_raw_changelog": documents_to_purge[name]
            for name in LOGGED_COLLECTIONS
        },
        "flat_snapshot": erased_ids,
        "flow_attempts": erased_ids,
        "flow_responses": stage(attempts.select("attempt_id"), "erased-attempts"),
    }
    store = TableStore(spark, target or new_output_path(spark, "purged"))
    purge_fingerprint = fingerprint(*purge_keys.values())
    has_existing_files = any(
        name[0] != "." for name in files.list_names(spark, store.root)
    )
    if (
        has_existing_files and not files.exists(spark, f"{store.root}/_purge")
    ) or store.setting("purge", purge_fingerprint) != purge_fingerprint:
        raise ValueError(
            f"{store.root} may hold rows that are to be removed; purge into a new folder"
        )

    source_tables = {
        name: spark.read.parquet(f"{source}/{name}.parquet") for name in purge_keys
    }
    with store.transaction() as draft:

        def write_purged_table(name: str) -> None:
            draft.replace(
                f"{name}.parquet",
                lookup_anti_join(
                    source_tables[name], purge_keys[name], source_tables[name].columns
                ),
            )

        run_concurrently(spark, write_purged_table, purge_keys)
        draft.replace("erased_ids", erased_ids)

    def count_rows(name: str) -> DataFrame:
        versions = {
            "rows_before": source_tables[name],
            "rows_after": store.read(f"{name}.parquet"),
        }
        return combine_single_rows(
            *(df.agg(count("*").alias(label)) for label, df in versions.items())
        )

    rows_removed = (col("rows_before") - col("rows_after")).alias("rows_removed")
    row_counts = union_with_label(
        "table_name", {name: count_rows(name) for name in purge_keys}
    )
    return row_counts.select("table_name", "rows_before", rows_removed, "rows_after")


def mask_contact_emails(spark: SparkSession, source: str) -> DataFrame:
    """Return the email addresses in the flat snapshot, masked for display to staff."""
    return privacy.mask_contact_emails(
        read_snapshot(spark, f"{source}/flat_snapshot.parquet")
    )


def small_cell_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = COHORT_CUTOFF,
    min_cell_size: int = MIN_CELL_SIZE,
    requester: str | None = None,
) -> DataFrame:
    """Export severity by unit and gender to ``target`` with small-cell suppression, and return the exported table."""
    cells = privacy.severity_cells(
        load_cohort(spark, source, cutoff).people, min_cell_size
    )
    export_folder = ExportFolder(
        spark, target or new_output_path(spark, "severity-cells"), requester
    )
    export_folder.export(
        {"severity_cells": cells}, {"cutoff": cutoff, "min_cell_size": min_cell_size}
    )
    return export_folder.read("severity_cells")


def reconcile_ids(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the preferred ID of each user document and flag whether it differs from the document ID."""
    return matching.reconcile_ids(read_stored(spark, source, "users"))


def duplicate_account_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Map each participant to a person by clustering accounts transitively linked by email, tax ID or phone number."""
    return matching.duplicate_account_clusters(read_stored(spark, source, "users"))
