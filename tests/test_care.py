"""Tests for the suicide-risk protocol, alert treatment and the timeline mart. All responses and actions are synthetic."""

import pytest

from caretrail.operators import protocol, treatment
from caretrail.plans.alerts.queries import alert_treatment_trail
from caretrail.plans.responses.queries import mart_user_timeline, srap_assessments
from caretrail.settings import AS_OF, REFRESH_AS_OF
from caretrail.sources.tables import create_literal_df
from tests.support import (
    run_reference_sql_after_merge,
    assert_tables_equal,
    at,
    attempt,
    item,
    collect_by_key,
    response,
    collect_sorted_rows,
    user,
    write_source,
)

ALERTS_SCHEMA = (
    "alert_id string, participant_master_id string, event_at timestamp, alert_type string, form_index long,"
    " document_name string, instrument string, rule_id long"
)
ACTIONS_SCHEMA = "action_document string, action_id string, participant_master_id string, acted_at timestamp, status string"


def test_stage_and_priority_are_derived_from_item_responses(spark, tmp_path):
    item_codes = {1: "ideation", 2: "method", 3: "timing", 4: "timing", 5: "other"}
    answers = {
        1: {1: "1", 2: "1", 3: "0"},
        2: {3: "0", 4: "1"},
        3: {1: "0", 9: "2"},
        4: {9: "1"},
        5: {9: "0", 1: "2"},
    }
    answers[6] = {5: "1"}
    source = write_source(
        tmp_path / "source",
        users_raw_latest=[user("a")],
        meta_item=[
            item(9, item_code="phq9"),
            *(item(n, item_code=item_codes[n], instrument="SRAP") for n in item_codes),
        ],
        flow_attempts=list(map(attempt, answers)),
        flow_responses=[
            response(attempt_id, *answer)
            for attempt_id, attempt_answers in answers.items()
            for answer in attempt_answers.items()
        ],
    )
    assessments_df = srap_assessments(spark, source, str(tmp_path))
    assert collect_by_key(
        assessments_df,
        "attempt_id",
        "phq9_positive",
        "timing",
        "stage",
        "protocol_status",
    ) == {
        1: (False, False, 2, "PRIORITY"),
        2: (False, True, 6, "NO_PRIORITY"),
        3: (True, None, 0, "NO_PRIORITY"),
        4: (True, None, None, "NOT_ASSESSED"),
        6: (False, None, None, "NOT_ASSESSED"),
    }
    answers_df = spark.read.parquet(str(tmp_path / "srap_answers")).selectExpr(
        "*", "false AS phq9_positive"
    )
    assert answers_df.count() == 7
    reordered_df = protocol.assessments(answers_df, protocol.STAGES[::-1])
    assert collect_by_key(reordered_df, "attempt_id", "stage") == {
        1: 7,
        2: 2,
        3: 0,
        6: None,
    }
    with pytest.raises(ValueError, match="order"):
        protocol.assessments(answers_df, ["ideation"])


def test_action_matches_latest_alert_as_of_action_time(spark, many_partitions):
    alert_specs = [
        ("old", "a", 1, "SRAP", 0),
        ("tied", "a", 3, "SRAP", 0),
        ("least", "a", 3, "SRAP", None),
    ]
    rows = [
        (alert_id, participant_id, at(f"2026-05-0{day}"), *key, "d", None, None)
        for alert_id, participant_id, day, *key in alert_specs
    ]
    alerts_df = create_literal_df(
        spark,
        [*rows, ("undated", "b", None, "SRAP", 0, "d", None, None)],
        ALERTS_SCHEMA,
    )
    action_specs = [
        ("1", "a", 2, "ASSIGNED"),
        ("3", "a", 3, "RESOLVED"),
        ("2", "a", 3, "ASSIGNED"),
        ("4", "a", 4, None),
    ]
    action_specs += [
        ("5", "b", 9, "RESOLVED"),
        ("6", None, 9, "RESOLVED"),
        ("7", "a", None, "RESOLVED"),
    ]
    rows = [
        ("m", action_id, participant_id, day and at(f"2026-05-0{day}"), status)
        for action_id, participant_id, day, status in action_specs
    ]
    match_results_df = treatment.match_actions(
        alerts_df, create_literal_df(spark, rows + rows, ACTIONS_SCHEMA)
    )
    trail_df = match_results_df.filter("reason IS NULL")
    unmatched_df = match_results_df.filter("reason IS NOT NULL")
    assert collect_by_key(trail_df, "action_id", "alert_id", "status_before") == {
        "1": ("old", "OPEN"),
        "2": ("least", "OPEN"),
        "3": ("least", "ASSIGNED"),
    }
    assert collect_by_key(unmatched_df, "action_id", "reason") == {
        "5": "NO_EARLIER_ALERT",
        "6": "NO_PARTICIPANT",
        "7": "UNDATED",
    }

    rules = [
        (2, "ANY_SRAP", "SRAP", None),
        (1, "FIRST_FORM", "SRAP", 0),
        (0, "OTHER", "BAND_RISE", None),
    ]
    routes_df = create_literal_df(
        spark,
        rules,
        "route_order long, route string, alert_type string, form_index long",
    )
    treated_df = treatment.with_alert_status(
        treatment.route_alerts(alerts_df, routes_df), trail_df
    )
    assert collect_by_key(
        treated_df, "alert_id", "route", "alert_status", "actions"
    ) == {
        "old": ("FIRST_FORM", "ASSIGNED", 1),
        "least": ("ANY_SRAP", "RESOLVED", 2),
        **dict.fromkeys(("tied", "undated"), ("FIRST_FORM", "OPEN", 0)),
    }


def test_trail_matches_reference_sql_and_rerun_preserves_actions(
    spark, sample, tmp_path
):
    expected = run_reference_sql_after_merge(sample, "treated_alerts", REFRESH_AS_OF)
    for actions_df in (None, create_literal_df(spark, [], ACTIONS_SCHEMA)):
        assert_tables_equal(
            alert_treatment_trail(spark, sample, str(tmp_path), actions=actions_df),
            expected,
        )
        assert (
            spark.read.parquet(str(tmp_path / "alert_trail")).count()
            == sum(expected["actions"].to_pylist())
            > 0
        )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_timeline_mart_matches_reference_sql(spark, request, tables, tmp_path):
    source = request.getfixturevalue(tables)
    expected = run_reference_sql_after_merge(source, "all_timeline_events", AS_OF)
    assert_tables_equal(
        mart_user_timeline(spark, source, str(tmp_path), database="care"), expected
    )
    assert spark.table("care.mart_user_timeline").count() == expected.num_rows
    weekly_counts = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "timeline_events_by_week")),
        "events",
        "participants",
    )
    assert sum(events for events, _ in weekly_counts) == expected.num_rows
    assert all(0 < participants <= events for events, participants in weekly_counts)
