"""Backfill weekly snapshots of the management mart by replaying the change logs over the stored state."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from caretrail.functions.times import in_utc
from caretrail.operators.changelog import (
    CHANGE_ORDER,
    get_documents_as_of,
    deduplicate_users_by_id,
    build_version_intervals,
)
from caretrail.operators.layer import PARSERS, CuratedLayer
from caretrail.operators.marts import mart_project_management
from caretrail.sources.store import TableStore
from caretrail.sources.workspace import materialize, run_concurrently

WEEKLY_MART_TABLE = "mart_project_management"


def backfill_weeks(
    stored_documents: Mapping[str, DataFrame],
    change_logs: Mapping[str, DataFrame],
    store: TableStore,
    weeks: Sequence[datetime],
    rebuild: bool = False,
) -> None:
    """Write the mart for each as-of time in ``weeks``, using only the changes made before that time.

    Each week is committed separately as its own partition, so an interrupted run resumes with the
    missing weeks. With ``rebuild``, the given weeks are overwritten even if present; others are unchanged.
    """
    store.recover()
    existing_partitions = store.partitions(WEEKLY_MART_TABLE)
    requested_weeks = {
        week.date().isoformat(): week for week in sorted(map(in_utc, weeks))
    }
    pending_weeks = {
        name: week
        for name, week in requested_weeks.items()
        if rebuild or name not in existing_partitions
    }
    if not pending_weeks:
        return
    as_of_times = list(pending_weeks.values())

    def build_history(collection: str) -> DataFrame:
        parsed_dfs = (
            PARSERS[collection](source[collection], *CHANGE_ORDER, "operation")
            for source in (stored_documents, change_logs)
        )
        return materialize(build_version_intervals(*parsed_dfs, as_of_times))

    # Parse each document version and compute its validity interval once, regardless of the number of weeks.
    versions = dict(
        zip(
            stored_documents,
            run_concurrently(store.spark, build_history, stored_documents),
            strict=True,
        )
    )

    def write_week(partition: str) -> None:
        as_of = pending_weeks[partition]
        documents = {
            name: get_documents_as_of(df, as_of_times.index(as_of))
            for name, df in versions.items()
        }
        documents["users"] = materialize(deduplicate_users_by_id(documents["users"]))
        layer = CuratedLayer.from_documents(documents.get)
        mart_df = mart_project_management(
            layer.unit_totals(as_of), layer.units, layer.overdue_sessions, as_of
        )
        with store.transaction() as txn:
            txn.replace_partitions(
                WEEKLY_MART_TABLE, mart_df, [partition], "period_end_date"
            )

    run_concurrently(store.spark, write_week, pending_weeks)
