"""Test PII access logging and the deleted account purge. All personal data is synthetic."""

import pytest

from caretrail.operators import access
from caretrail.plans.privacy.queries import deleted_account_purge, pii_access_log
from caretrail.sources.store import TableStore
from caretrail.sources.tables import create_literal_df
from tests.support import (
    again,
    at,
    attempt,
    make_delete_event,
    append_source_file,
    document,
    journey,
    collect_by_key,
    response,
    collect_sorted_rows,
    session,
    user,
    write_source,
)

REQUESTS_SCHEMA = (
    "collection string, document_name string, event_id string, requested_at timestamp,"
    " requester_role string, requested_field string, participant_master_id string"
)


def test_released_values_match_access_log_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    users = [
        user("a", name="Ana Teste", phone="5550-0001", termsOfConsent=True),
        user("b", name="Bia Teste"),
    ]
    source = write_source(tmp_path / "source", users_raw_latest=users)
    log_dir = tmp_path / "log"
    vault_dir = tmp_path / "vault"
    policy = create_literal_df(
        spark,
        [("NURSE", field) for field in ("name", "phone", "email")],
        access.POLICY_SCHEMA,
    )

    def submit_requests(**requests_by_id: tuple):
        rows = [
            ("desk", "form", event_id, at("2026-05-01"), *request)
            for event_id, request in requests_by_id.items()
        ]
        requests = create_literal_df(spark, rows + rows, REQUESTS_SCHEMA)
        return pii_access_log(
            spark,
            source,
            str(log_dir),
            str(vault_dir),
            requests=requests,
            policy=policy,
        )

    def raise_interrupted(*args):
        raise InterruptedError

    initial_requests = {
        "GRANTED": ("NURSE", "name", "a"),
        "DENIED_ROLE": ("NURSE", "cpf", "nobody"),
        "UNKNOWN_SUBJECT": ("NURSE", "name", None),
        "NO_CONSENT": ("NURSE", "email", "b"),
        "NO_VALUE": ("NURSE", "email", "a"),
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(access, "release_values", raise_interrupted)
        submit_requests(**initial_requests)
    initial_log_files = set((log_dir / access.LOG).glob("*/*.parquet"))
    assert initial_log_files and not (vault_dir / access.RELEASED).exists()

    log_df = submit_requests(
        NO_VALUE=("NURSE", "name", "a"), later=("NURSE", "phone", "a")
    )
    assert collect_by_key(log_df, "event_id", "outcome") == {
        event_id: event_id for event_id in initial_requests
    } | {"later": "GRANTED"}
    assert initial_log_files < set((log_dir / access.LOG).glob("*/*.parquet"))
    released_df = TableStore(spark, str(vault_dir)).read(access.RELEASED)
    assert collect_by_key(released_df, "event_id", "value") == {
        "GRANTED": "Ana Teste",
        "later": "5550-0001",
    }


def test_purge_removes_all_deleted_account_records_and_preserves_others(
    spark, tmp_path
):
    deleted_user = user("gone")
    restored_user = user("back")
    reassigned_session = session("stranger", 1) | {"path_params": '{"userId": "gone"}'}
    reassigned_notification = document(
        "notifications/n", {"userId": "back"}, old_data='{"userId": "gone"}'
    )
    source = write_source(
        tmp_path / "source",
        users_raw_latest=[deleted_user, restored_user],
        users_raw_changelog=[
            make_delete_event(deleted_user, "2026-05-01"),
            make_delete_event(restored_user, "2026-05-01"),
            again(restored_user, "2026-05-02"),
        ],
        journeys_raw_latest=[journey("gone"), journey("Gone"), journey("stranger")],
        sessions_raw_latest=[session("stranger", 1), session("back", 1)],
        sessions_raw_changelog=[reassigned_session, reassigned_session],
        notifications_raw_changelog=[
            reassigned_notification,
            document("notifications/n", None),
            document("notifications/m", {}),
        ],
        patient_feedback_raw_changelog=[
            document("patient_feedback/f", {"patientId": "gone"})
        ],
        flat_snapshot=[
            {"user_id": user_id} for user_id in ("gone", "gone", "back", None)
        ],
        flow_attempts=[attempt(1, "gone"), attempt(2, None)],
        flow_responses=[response(attempt_id, 1, "x") for attempt_id in (1, 2, None)],
    )
    target = str(tmp_path / "purged")
    assert collect_by_key(
        deleted_account_purge(spark, source, target),
        "table_name",
        "rows_removed",
        "rows_after",
    ) == {
        "users_raw_latest": (1, 1),
        "users_raw_changelog": (1, 2),
        "journeys_raw_latest": (1, 2),
        "journeys_raw_changelog": (0, 0),
        "sessions_raw_latest": (1, 1),
        "sessions_raw_changelog": (2, 0),
        "notifications_raw_changelog": (2, 1),
        "patient_feedback_raw_changelog": (1, 0),
        "flat_snapshot": (2, 2),
        "flow_attempts": (1, 1),
        "flow_responses": (1, 2),
    }
    assert collect_sorted_rows(spark.read.parquet(f"{target}/erased_ids")) == [
        ("gone",)
    ]
    retained_rows, source_rows = (
        collect_sorted_rows(spark.read.parquet(f"{root}/journeys_raw_latest.parquet"))
        for root in (target, source)
    )
    assert retained_rows == [row for row in source_rows if "/gone/" not in row[0]]

    append_source_file(
        source, "users_raw_changelog", [make_delete_event(restored_user, "2026-05-03")]
    )
    with pytest.raises(ValueError, match="new folder"):
        deleted_account_purge(spark, source, target)


def test_purge_is_idempotent_and_refuses_to_overwrite_source(spark, tmp_path):
    source = write_source(tmp_path / "source", users_raw_latest=[user("a")])
    results = [
        collect_sorted_rows(
            deleted_account_purge(spark, source, str(tmp_path / "purged"))
        )
        for _ in range(2)
    ]
    assert results[0] == results[1] and ("users_raw_latest", 1, 0, 1) in results[0]
    with pytest.raises(ValueError, match="new folder"):
        deleted_account_purge(spark, source, source)
