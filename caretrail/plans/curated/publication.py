"""Write, audit and publish the curated tables and marts, using metrics collected during the writes."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from caretrail.operators.audits import MART_METRICS, AuditFailedError
from caretrail.operators.curation import PARTICIPANT
from caretrail.operators.layer import CURATED_TABLES, MARTS, CuratedLayer
from caretrail.operators.marts import UNAVAILABLE_METRICS
from caretrail.sources import files
from caretrail.sources.store import TableStore, Transaction
from caretrail.sources.tables import create_literal_df
from caretrail.sources.workspace import run_concurrently

PUBLISHED_TABLES = (*CURATED_TABLES, *MARTS)

# The bucketing column (participant ID) of each bucketed table. All use the same number of buckets.
OWNER_KEY_BY_TABLE = {
    **dict.fromkeys(
        ("cur_participant", "cur_journey", "cur_session", "cur_score_v1"), PARTICIPANT
    ),
    "cur_score_d2": "participant_id",
}

# The default bucket count is the size of the largest table divided by BYTES_PER_BUCKET, and at least MIN_BUCKETS.
BYTES_PER_BUCKET = 128 * 1024 * 1024
MIN_BUCKETS = 4

_CHECK_LOG_SCHEMA = "checked_at timestamp, check_name string, observed long, expected long, passed boolean, refused boolean"


@dataclass(frozen=True)
class QualityGate:
    """Settings that determine which failures block publication. Checks are always run and logged.

    With ``strict``, any failed check blocks all tables. ``max_shrink`` is the largest fraction by which a
    table's row count may drop. ``inspect`` returns the columns of a table that contain PII, like the functions
    in ``operators.leaks``. It scans the staged tables, and any finding blocks publication regardless of ``strict``.
    """

    strict: bool = False
    max_shrink: float = 0.5
    inspect: Callable[[DataFrame], list[str]] | None = None


class CheckResult(NamedTuple):
    check_name: str
    observed: int | None
    expected: int
    passed: bool


def publish(
    layer: CuratedLayer,
    store: TableStore,
    as_of: datetime,
    database: str | None = None,
    buckets: int | None = None,
    gate: QualityGate = QualityGate(),
) -> None:
    """Replace all nine tables in ``store`` in one transaction, and register them in ``database`` if given."""
    with store.transaction() as draft:
        _write_tables(draft, {name: layer.table(name) for name in CURATED_TABLES})
        _write_tables(draft, CuratedLayer(draft.staged.read).marts(as_of))
        _enforce_quality_gate(draft, gate)
        if database:
            max_table_bytes = max(
                files.size_in_bytes(store.spark, f"{draft.staged.root}/{name}")
                for name in OWNER_KEY_BY_TABLE
            )
            buckets = buckets or max(MIN_BUCKETS, max_table_bytes // BYTES_PER_BUCKET)
            run_concurrently(
                store.spark,
                lambda name: draft.expose(
                    name, database, OWNER_KEY_BY_TABLE.get(name), buckets
                ),
                PUBLISHED_TABLES,
            )


def restore(store: TableStore, before: datetime) -> None:
    """Roll back to the latest publication written earlier than ``before`` (treated as UTC if naive).

    The tables are republished, so catalog entries are updated, readers see a normal publication, and the
    replaced versions can themselves be restored. Repeating the call yields the same rows. The restore fails
    if a version's row count has changed since it was written, for example because of a retention policy.
    """
    before = before if before.tzinfo else before.replace(tzinfo=UTC)
    with store.transaction() as draft:
        current = (
            [store]
            if all("rows" in store.notes(name) for name in PUBLISHED_TABLES)
            else []
        )
        snapshots = {
            max(map(snapshot.refreshed_at, PUBLISHED_TABLES)): snapshot
            for snapshot in (*store.earlier(PUBLISHED_TABLES), *current)
        }
        restore_point = max(
            (written_at for written_at in snapshots if written_at < before),
            default=None,
        )
        if restore_point is None:
            raise LookupError(
                f"{store.root} keeps no full rebuild from before {before.isoformat()}"
            )
        if snapshots[restore_point] is store:
            return
        _write_tables(
            draft,
            {name: snapshots[restore_point].read(name) for name in PUBLISHED_TABLES},
        )
        row_counts = {
            name: (
                draft.staged.notes(name)["rows"],
                snapshots[restore_point].notes(name).get("rows"),
            )
            for name in PUBLISHED_TABLES
        }
        if mismatches := [
            CheckResult(f"{name}_rows", observed, expected, False)
            for name, (observed, expected) in row_counts.items()
            if observed != expected
        ]:
            raise _build_checks_failed_error(mismatches)


def read_check_log(store: TableStore) -> DataFrame:
    """Return the check results of every attempt to publish to ``store``; ``refused`` marks blocked attempts."""
    return store.spark.read.schema(_CHECK_LOG_SCHEMA).parquet(
        files.escape_glob(f"{store.root}/_publications")
    )


def _write_tables(draft: Transaction, tables: Mapping[str, DataFrame]) -> None:
    def write_table(name: str) -> None:
        mart_metrics = MART_METRICS[name](tables[name]) if name in MARTS else []
        draft.replace(
            name, tables[name], metrics=[count("*").alias("rows"), *mart_metrics]
        )

    run_concurrently(draft.store.spark, write_table, tables)


def _write_checks(draft: Transaction, max_shrink: float) -> list[CheckResult]:
    """Evaluate row-count and range checks from the staged and previous write metrics, without scanning any table."""
    metrics = {name: draft.staged.notes(name) for name in PUBLISHED_TABLES}
    unit_metrics, project_metrics, export_metrics = (metrics[name] for name in MARTS)
    participant_count = metrics["cur_participant"]["rows"]
    equality_checks = {
        "units_add_up": (unit_metrics["unit_participants"], participant_count),
        "programme_adds_up": (
            project_metrics["global_participants"],
            participant_count,
        ),
        "export_adds_up": (export_metrics["exported_participants"], participant_count),
        "units_with_excess": (unit_metrics["units_with_excess"], 0),
        "units_off_scale": (unit_metrics["units_off_scale"], 0),
        "implausible_scopes": (project_metrics["implausible_scopes"], 0),
        "unavailable_metrics": (
            export_metrics["unavailable_metrics"],
            len(UNAVAILABLE_METRICS),
        ),
    }
    checks = [
        CheckResult(name, observed, expected, observed == expected)
        for name, (observed, expected) in equality_checks.items()
    ]
    for name in PUBLISHED_TABLES:
        row_count = metrics[name]["rows"]
        min_rows = math.ceil(draft.store.notes(name).get("rows", 0) * (1 - max_shrink))
        checks.append(
            CheckResult(f"{name}_rows", row_count, min_rows, row_count >= min_rows)
        )
    return checks


def _enforce_quality_gate(draft: Transaction, gate: QualityGate) -> None:
    spark = draft.store.spark
    checks = _write_checks(draft, gate.max_shrink)
    blocking_checks = [check for check in checks if gate.strict and not check.passed]
    if gate.inspect:
        for name, pii_columns in zip(
            PUBLISHED_TABLES,
            run_concurrently(
                spark,
                lambda name: gate.inspect(draft.staged.read(name)),
                PUBLISHED_TABLES,
            ),
        ):
            checks.append(
                CheckResult(
                    f"{name}_personal_columns", len(pii_columns), 0, not pii_columns
                )
            )
            if pii_columns:
                blocking_checks.append(checks[-1])
    checked_at = datetime.now(UTC)
    check_log = create_literal_df(
        spark,
        [(checked_at, *check, bool(blocking_checks)) for check in checks],
        _CHECK_LOG_SCHEMA,
    )
    check_log.coalesce(1).write.mode("append").parquet(
        f"{draft.store.root}/_publications"
    )
    if blocking_checks:
        raise _build_checks_failed_error(blocking_checks)


def _build_checks_failed_error(failed: list[CheckResult]) -> AuditFailedError:
    messages = (
        f"{name}: observed {observed}, expected {expected}"
        for name, observed, expected, _ in failed
    )
    return AuditFailedError("; ".join(messages))
