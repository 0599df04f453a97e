"""CSV exports with PII checks and an audit trail."""

import json
from collections.abc import Callable, Mapping
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from caretrail.sources.store import TableStore
from caretrail.sources.tables import create_literal_df
from caretrail.sources.workspace import run_concurrently

# Denylist of column names that indicate personally identifiable information (PII).
IDENTIFYING_COLUMNS = (
    "cpf",
    "email",
    "user_name",
    "name",
    "phone",
    "telefone",
    "address",
    "endereco",
    "whatsapp",
    "risk_alert",
    "human_followup",
    "user_id",
    "participant_id",
    "patient_id",
    "birth_seconds",
    "birthdate",
    "json",
    "payload",
)

AUDIT_TRAIL_SCHEMA = (
    "export_name string, requester string, requested_at timestamp, filters string,"
    " status string, blocked_columns string, rows_written long"
)


class ExportRefusedError(ValueError):
    """Raised when an export is refused because the table has identifying columns."""


@dataclass
class ExportAttempt:
    """One row of the audit trail. The status is ``WRITTEN``, ``REFUSED`` or ``FAILED``."""

    export_name: str
    requester: str
    requested_at: datetime
    filters: str
    status: str = "FAILED"
    blocked_columns: str | None = None
    rows_written: int = 0


def blocked_columns(df: DataFrame) -> list[str]:
    """Return the denylisted column names, lowercased. Only whole names match; values are not inspected."""
    return sorted(
        {name.lower() for name in df.columns}.intersection(IDENTIFYING_COLUMNS)
    )


class ExportFolder:
    """A directory of named CSV exports. Reusing a name fully overwrites the previous export.

    ``inspect`` adds a value-level PII check to the column name check. It runs before a table is written and
    returns the columns that contain personal data, like the functions in ``operators.leaks``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        requester: str | None = None,
        inspect: Callable[[DataFrame], list[str]] | None = None,
    ):
        self.spark = spark
        self._inspect = inspect
        self.requester = requester or spark.sparkContext.sparkUser()
        self._store = TableStore(spark, root)
        self._audit_path = f"{self._store.root}/_audit"

    def offer(
        self, tables: Mapping[str, DataFrame], filters: Mapping | None = None
    ) -> list[ExportAttempt]:
        """Export the tables that pass the PII checks. Every attempt is audited, regardless of outcome."""
        now = datetime.now(UTC)
        filters_json = json.dumps(filters or {}, ensure_ascii=False, default=str)
        attempts = [
            ExportAttempt(name, self.requester, now, filters_json) for name in tables
        ]
        try:
            run_concurrently(
                self.spark,
                lambda attempt: self._attempt(attempt, tables[attempt.export_name]),
                attempts,
            )
        finally:
            audit_records = create_literal_df(
                self.spark, map(astuple, attempts), AUDIT_TRAIL_SCHEMA
            )
            audit_records.coalesce(1).write.mode("append").parquet(self._audit_path)
        return attempts

    def export(
        self, tables: Mapping[str, DataFrame], filters: Mapping | None = None
    ) -> None:
        """Like ``offer``, but raise ``ExportRefusedError`` if any table is refused."""
        refused = [
            attempt
            for attempt in self.offer(tables, filters)
            if attempt.status == "REFUSED"
        ]
        if refused:
            raise ExportRefusedError(
                "; ".join(
                    f"{attempt.export_name} has {attempt.blocked_columns}"
                    for attempt in refused
                )
            )

    def read(self, name: str) -> DataFrame:
        """Read an export back from its CSV files."""
        return self._store.read(name)

    def location(self, name: str) -> str:
        """Return the export's directory, which contains only its current CSV files."""
        return f"{self._store.root}/{name}"

    def refreshed_at(self, name: str) -> datetime:
        """Return the time an export was last written."""
        return self._store.refreshed_at(name)

    def audit_trail(self) -> DataFrame:
        """Read the audit trail: the requester, table, timestamp, filters and outcome of each export attempt."""
        return self.spark.read.schema(AUDIT_TRAIL_SCHEMA).parquet(self._audit_path)

    def _attempt(self, attempt: ExportAttempt, df: DataFrame) -> None:
        if blocked := blocked_columns(df) or (self._inspect and self._inspect(df)):
            attempt.status, attempt.blocked_columns = "REFUSED", ",".join(blocked)
            return
        with self._store.transaction() as txn:
            rows_written = txn.replace(attempt.export_name, df, "csv").count()
        attempt.status, attempt.rows_written = "WRITTEN", rows_written
