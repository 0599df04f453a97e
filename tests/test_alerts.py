"""Tests for session timeliness and alerts. All responses and requests are synthetic."""

from datetime import date

from caretrail.plans.alerts import queries
from caretrail.settings import REFRESH_AS_OF
from tests.support import (
    run_reference_sql_after_merge,
    again,
    assert_tables_equal,
    at,
    make_delete_event,
    append_source_file,
    document,
    form,
    journey,
    collect_by_key,
    collect_sorted_rows,
    session,
    user,
    write_source,
)


def make_create_event(row: dict, change_time: str) -> dict:
    return again(row, change_time) | {"operation": "CREATE"}


def test_session_timeliness_boundary_conditions(spark, tmp_path):
    changelog = [
        *(
            make_create_event(session("a", session_number), "2026-05-01")
            for session_number in (1, 2, 4, 7, 8)
        ),
        again(session("a", 1, True), "2026-05-04"),
        again(session("a", 2, True), "2026-05-04T00:00:01"),
        again(session("a", 3, True), "2026-05-04"),
        again(session("a", 4, True), "2026-05-02"),
        again(session("a", 4), "2026-05-03"),
        make_create_event(session("a", 5, steps=[{"done": "TRUE"}]), "2026-05-14"),
        make_create_event(session("a", 6, steps=[{"done": 1}]), "2026-05-14"),
        make_delete_event(session("a", 7), "2026-05-02"),
        make_delete_event(session("a", 8), "2026-05-02"),
        make_create_event(session("a", 8), "2026-05-16"),
    ]
    sessions_df = queries.session_timeliness(
        spark, write_source(tmp_path, sessions_raw_changelog=changelog + changelog)
    )
    assert collect_by_key(
        sessions_df,
        "session_number",
        "due_at",
        "started_at",
        "completed_at",
        "timeliness_status",
    ) == {
        1: (at("2026-05-04"), at("2026-05-04"), at("2026-05-04"), "ON_TIME"),
        2: (
            at("2026-05-04"),
            at("2026-05-04T00:00:01"),
            at("2026-05-04T00:00:01"),
            "LATE",
        ),
        3: (at("2026-05-07"), at("2026-05-04"), at("2026-05-04"), "UNKNOWN"),
        4: (at("2026-05-04"), at("2026-05-02"), None, "OVERDUE"),
        5: (at("2026-05-17"), at("2026-05-14"), None, "IN_PROGRESS"),
        6: (at("2026-05-17"), None, None, "NOT_STARTED"),
        8: (at("2026-05-19"), None, None, "NOT_STARTED"),
    }


def test_alert_ids_and_history_are_preserved_across_runs(spark, tmp_path):
    request = document(
        "patient_feedback/f", {"patientId": "a", "type": " Help_Request"}, "2026-05-14"
    )
    recent_request = document(
        "patient_feedback/g", {"patientId": "a", "type": "help_request"}, "2026-05-15"
    )
    rule = {
        "rule_id": 7,
        "instrument": "PHQ",
        "compared_with": "PREVIOUS",
        "min_increase": 1.0,
        "is_active": True,
    }
    source = write_source(
        tmp_path / "source",
        users_raw_latest=[
            user("a", forms=[form(9, srap={"plan": True}), form(10, date="2026-03-01")])
        ],
        journeys_raw_latest=[journey("a", accessed="2026-05-09")],
        sessions_raw_latest=[session("a", 1), session("a", 1, journey_id="PHQ")],
        patient_feedback_raw_changelog=[request, recent_request],
        cfg_worsening_rules=[rule],
    )
    target = tmp_path / "target"
    first_run_df = queries.mart_alerts(spark, source, str(target))
    assert collect_by_key(
        first_run_df, "alert_type", "form_index", "rule_id", "event_at"
    ) == {
        "SRAP": (0, None, at("2026-04-01")),
        "SCORE_RISE": (1, 7, at("2026-03-01")),
        "BAND_RISE": (1, None, at("2026-03-01")),
        "INACTIVITY": (None, None, at("2026-05-09")),
        "PROLONGED_DELAY": (None, None, at("2026-04-11")),
        "MISSED_FOLLOW_UP": (None, None, at("2026-04-15")),
        "PENDING_HELP": (None, None, at("2026-05-16")),
    }
    first_run_ids = collect_by_key(first_run_df, "alert_type", "alert_id")

    append_source_file(
        source,
        "patient_feedback_raw_changelog",
        [make_delete_event(request, "2026-05-17")],
    )
    rerun_as_of = at("2026-05-18")
    rerun_ids = collect_by_key(
        queries.mart_alerts(spark, source, str(target), as_of=rerun_as_of),
        "alert_type",
        "alert_id",
    )
    history = collect_by_key(
        spark.read.parquet(str(target / "alert_history")),
        "alert_id",
        "first_raised_at",
        "ceased_at",
    )
    assert history == dict.fromkeys(first_run_ids.values(), (REFRESH_AS_OF, None)) | {
        first_run_ids["PENDING_HELP"]: (REFRESH_AS_OF, rerun_as_of),
        rerun_ids["PENDING_HELP"]: (rerun_as_of, None),
    }
    counts = collect_sorted_rows(spark.read.parquet(str(target / "alert_counts")))
    assert len(counts) == spark.read.parquet(str(target / "mart_alerts")).count() == 7
    assert ("PENDING_HELP", "u1", date(2026, 2, 1), date(2026, 5, 11), 1) in counts


def test_alerts_match_reference_sql_on_edge_cases(spark, awkward):
    assert_tables_equal(
        queries.care_gap_alerts(spark, awkward),
        run_reference_sql_after_merge(awkward, "care_gaps", REFRESH_AS_OF),
    )
    alerts_df = queries.mart_alerts(spark, awkward)
    assert_tables_equal(
        alerts_df.drop("alert_id"),
        run_reference_sql_after_merge(awkward, "all_alerts", REFRESH_AS_OF),
    )
    assert len(collect_by_key(alerts_df, "alert_id", "alert_type")) > 0
