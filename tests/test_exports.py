"""Test CSV exports, their PII checks and the reports that use them."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from caretrail.operators.audits import AuditFailedError
from caretrail.operators.cohort import CityUnitFilter
from caretrail.plans.reports.queries import unit_statistics_report
from caretrail.plans.roster.queries import roster_summary_export
from caretrail.sources.exports import ExportFolder, ExportRefusedError
from caretrail.sources.tables import create_literal_df
from tests.support import assert_tables_equal, collect_by_key


def read_export_records(exports: ExportFolder, name: str) -> list[list[str]]:
    """Read an export independently of Spark and return its header followed by the records from all part files."""
    parts = []
    for path in sorted(
        Path(exports.location(name).removeprefix("file:")).glob("*.csv")
    ):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file)))
    return parts[0][:1] + [record for part in parts for record in part[1:]]


def test_export_round_trips_special_characters_and_nulls(spark, tmp_path):
    values = [
        'a, "b"',
        "line\nend",
        "return\r\nend",
        " São ",
        "back\\slash",
        "N/I",
        "#1",
        "",
        None,
    ]
    df = create_literal_df(spark, enumerate(values), "position long, value string")
    exports = ExportFolder(spark, str(tmp_path))
    exports.export({"t": df})
    assert_tables_equal(exports.read("t"), df)
    assert read_export_records(exports, "t") == [
        ["position", "value"],
        *([str(i), value or ""] for i, value in enumerate(values)),
    ]


def test_export_blocklist_matches_whole_column_names_and_all_attempts_are_audited(
    spark, tmp_path
):
    exports = ExportFolder(spark, str(tmp_path), requester="analyst")
    tables = {
        "identifying": create_literal_df(
            spark, [("a", "b", 1)], "user_id string, EMAIL string, n long"
        ),
        "allowed": create_literal_df(spark, [("a",), ("a",)], "whatsapp_id string"),
    }
    exports.offer(tables, {"city": "Lagoa"})
    with pytest.raises(ExportRefusedError, match="email,user_id"):
        exports.export({"again": tables["identifying"]})
    with pytest.raises(Exception, match="made-up failure"):
        exports.export(
            {
                "broken": spark.range(1).select(
                    raise_error("made-up failure").cast("int").alias("n")
                )
            }
        )

    audit_df = exports.audit_trail()
    assert collect_by_key(
        audit_df,
        "export_name",
        "requester",
        "status",
        "blocked_columns",
        "rows_written",
    ) == {
        "identifying": ("analyst", "REFUSED", "email,user_id", 0),
        "allowed": ("analyst", "WRITTEN", None, 2),
        "again": ("analyst", "REFUSED", "email,user_id", 0),
        "broken": ("analyst", "FAILED", None, 0),
    }
    assert json.loads(
        collect_by_key(audit_df, "export_name", "filters")["allowed"]
    ) == {"city": "Lagoa"}
    assert not (tmp_path / "identifying").exists()


def test_unit_report_exports_nothing_when_cohort_audit_fails(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "caretrail.operators.cohort.filter_cohort_cutoff", lambda df, cutoff: df
    )
    with pytest.raises(AuditFailedError, match="before_cutoff"):
        unit_statistics_report(spark, sample, str(tmp_path))
    assert not list(tmp_path.iterdir())
