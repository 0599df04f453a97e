"""Tests for jobs that persist tables: full rebuild, changelog merge and weekly backfill."""

import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from caretrail.operators import leaks
from caretrail.operators.audits import AuditFailedError
from caretrail.operators.layer import CuratedLayer
from caretrail.plans import catalog
from caretrail.plans.cohort.queries import score_history
from caretrail.plans.curated import publication
from caretrail.plans.curated.queries import publication_checks, publish_layers
from caretrail.plans.inputs import PublishedSource
from caretrail.plans.marts.queries import (
    facts_with_unit,
    mart_unit_monitoring,
    weekly_mart_backfill,
)
from caretrail.plans.quality.queries import full_rebuild_audit
from caretrail.settings import REPORTING_WEEKS
from caretrail.sources.documents import read_stored
from caretrail.sources.store import TableStore
from tests.support import (
    run_reference_sql_after_merge,
    again,
    assert_tables_equal,
    make_delete_event,
    append_source_file,
    documents,
    collect_by_key,
    collect_sorted_rows,
    session,
    user,
    write_source,
)

AUDIT_COLUMNS = (
    "published_rows",
    "rebuilt_rows",
    "only_published",
    "only_rebuilt",
    "in_sync",
)


@pytest.fixture(scope="module")
def published(spark, awkward, tmp_path_factory) -> str:
    target = str(tmp_path_factory.mktemp("published"))
    publish_layers(spark, awkward, target)
    publish_layers(spark, awkward, target)
    return target


def test_failed_rebuild_leaves_published_tables_unchanged(
    spark, empty, published, tmp_path, monkeypatch
):
    store = TableStore(spark, published)
    initial_refresh_times = {name: store.refreshed_at(name) for name in store.names()}
    corrupt_source = write_source(tmp_path)
    (tmp_path / "sessions_raw_latest.parquet" / "part-001.parquet").write_text(
        "made-up damage"
    )
    with pytest.raises(Exception, match="sessions_raw_latest"):
        publish_layers(spark, corrupt_source, published)

    def raise_interrupted(layer, as_of):
        raise InterruptedError

    monkeypatch.setattr(CuratedLayer, "marts", raise_interrupted)
    with pytest.raises(InterruptedError):
        publish_layers(spark, empty, published)
    assert {
        name: store.refreshed_at(name) for name in store.names()
    } == initial_refresh_times
    assert spark.table("cur_session").count() == store.read("cur_session").count() > 0


def test_quality_gate_rejects_row_count_drop_using_write_metrics(
    spark, empty, published, monkeypatch
):
    store = TableStore(spark, published)
    write_checks = publication._write_checks
    session_count = store.read("cur_session").count()

    def check_without_reading(*args):
        with monkeypatch.context() as patch:
            patch.delattr(TableStore, "_open")
            return write_checks(*args)

    monkeypatch.setattr(publication, "_write_checks", check_without_reading)
    with pytest.raises(
        AuditFailedError,
        match=f"cur_session_rows: observed 0, expected {session_count}",
    ):
        publish_layers(
            spark,
            empty,
            published,
            gate=publication.QualityGate(strict=True, max_shrink=0),
        )
    assert store.read("cur_session").count() == session_count
    checks = collect_sorted_rows(
        publication_checks(spark, PublishedSource(published)),
        "check_name",
        "refused",
        "observed",
        "passed",
    )
    assert [check[1:] for check in checks if check[0] == "cur_session_rows"] == [
        (False, session_count, True),
        (False, session_count, True),
        (True, 0, False),
    ]


def test_quality_gate_rejects_out_of_range_mean_and_pii(spark, tmp_path):
    # The email address is synthetic.
    invalid_user = user(
        "a", group="x@y.example", forms=[{"scores": [{"type": "PHQ", "score": 99}]}]
    )
    source = write_source(tmp_path / "raw", users_raw_latest=[invalid_user])
    target = str(tmp_path / "layers")
    with pytest.raises(AuditFailedError) as exc_info:
        publish_layers(
            spark,
            source,
            target,
            gate=publication.QualityGate(strict=True, inspect=leaks.suspicious_columns),
        )
    assert re.findall(r"(\w+):", str(exc_info.value)) == [
        "units_off_scale",
        "cur_participant_personal_columns",
    ]
    assert TableStore(spark, target).names() == []


def test_rebuild_audit_reports_rows_affected_by_late_arriving_changes(spark, tmp_path):
    duplicates = [session("a", 1) | {"document_name": f"copy{i}"} for i in range(3)]
    source = write_source(
        tmp_path / "raw", users_raw_latest=[user("a")], sessions_raw_latest=duplicates
    )
    late_events = [
        make_delete_event(duplicates[0], "2026-04-25"),
        again(duplicates[1], "2026-04-25") | {"document_id": "renamed"},
    ]
    append_source_file(
        source,
        "sessions_raw_changelog",
        [*late_events, make_delete_event(duplicates[2], "2026-04-26")],
    )
    audit = collect_by_key(
        full_rebuild_audit(spark, source, target=str(tmp_path)),
        "table_name",
        *AUDIT_COLUMNS,
    )
    assert audit.pop("cur_session") == (3, 2, 2, 1, False)
    assert len(audit) == 8 and all(
        row == (row[0], row[0], 0, 0, True) for row in audit.values()
    )
    unmatched_df = spark.read.parquet(str(tmp_path / "cur_session_unmatched"))
    assert collect_by_key(unmatched_df, "version", "session_document_id", "copies") == {
        "PUBLISHED": ("s1", 2),
        "REBUILT": ("renamed", 1),
    }


def test_strict_rebuild_audit_raises_and_leaves_published_tables_unchanged(
    spark, awkward, published
):
    initial_refresh_time = TableStore(spark, published).refreshed_at("cur_session")
    with pytest.raises(AuditFailedError, match="cur_session"):
        full_rebuild_audit(spark, awkward, published, strict=True)
    assert (
        TableStore(spark, published).refreshed_at("cur_session") == initial_refresh_time
    )


def test_marts_count_overdue_sessions_from_published_layer(spark, tmp_path):
    sessions = [
        session("a", 2),
        session("a", 3),
        session("b", 2),
        session("b", 3, True),
    ]
    source = write_source(
        tmp_path / "raw",
        users_raw_latest=[user("a"), user("b")],
        sessions_raw_latest=sessions,
    )
    store = TableStore(spark, str(tmp_path / "layers"))
    publish_layers(spark, source, store.root)
    with store.transaction() as txn:
        txn.replace(
            "cur_session",
            store.read("cur_session").replace(
                "IN_PROGRESS", "OVERDUE", "session_status"
            ),
        )
    mart_df = mart_unit_monitoring(spark, PublishedSource(store.root))
    assert collect_sorted_rows(
        mart_df, "overdue_sessions_count_ubs", "overdue_participants_count_ubs"
    ) == [(2, 2)]


def test_weekly_partitions_can_be_backfilled_in_any_order_and_rebuilt_independently(
    spark, awkward, tmp_path
):
    def list_partition_files() -> list[list[str]]:
        partitions = sorted(
            (tmp_path / "mart_project_management").glob("period_end_date=*")
        )
        return [
            sorted(path.name for path in partition.glob("*.parquet"))
            for partition in partitions
        ]

    weekly_mart_backfill(spark, awkward, str(tmp_path), weeks=REPORTING_WEEKS[2:3])
    initial_files = list_partition_files()
    weekly_mart_backfill(spark, awkward, str(tmp_path), weeks=REPORTING_WEEKS[::-1])
    backfilled_files = list_partition_files()
    mart_df = weekly_mart_backfill(
        spark, awkward, str(tmp_path), weeks=REPORTING_WEEKS[1:2], rebuild=True
    )

    assert backfilled_files[2:3] == initial_files
    assert [
        old == new
        for old, new in zip(backfilled_files, list_partition_files(), strict=True)
    ] == [True, False, True, True]
    expected_tables = [
        run_reference_sql_after_merge(
            awkward, "mart_project_management", week, changes_before=week
        )
        for week in REPORTING_WEEKS
    ]
    assert_tables_equal(mart_df, pa.concat_tables(expected_tables))
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "mart_project_management")).select(
            *mart_df.columns
        ),
        mart_df,
    )
