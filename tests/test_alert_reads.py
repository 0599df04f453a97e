"""Tests that the alert jobs avoid redundant table scans. All scores, alerts and actions are synthetic."""

import pytest

from caretrail.operators import treatment
from caretrail.plans.alerts.queries import alert_treatment_trail
from caretrail.sources.store import Transaction
from caretrail.sources.tables import create_literal_df
from caretrail.sources.workspace import stage
from tests.support import (
    ROOT,
    document,
    form,
    journey,
    collect_sorted_rows,
    user,
    write_source,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fallback", [None, "ANY"])
def test_routing_scans_alerts_once_and_preserves_duplicates_and_nulls(spark, fallback):
    rows = [
        ("twice", "x"),
        ("twice", "x"),
        ("mixed", "y"),
        ("mixed", "z"),
        ("blank", None),
        (None, "x"),
    ]
    alerts_df = stage(
        create_literal_df(spark, rows, "alert_id string, kind string"), "alerts"
    )
    rules = [
        (2, "LATER", "x"),
        (1, "X", "x"),
        (1, "X", "x"),
        (None, "Y", "y"),
        (0, "Z", "z"),
    ]
    rules += [(9, fallback, None)] * 2 if fallback else []
    routes_df = create_literal_df(
        spark, rules, "route_order long, route string, kind string"
    )
    routed_df = treatment.route_alerts(alerts_df, routes_df)
    assert get_executed_plan(routed_df).count("FileScan") == 1
    assert collect_sorted_rows(routed_df) == [
        (None, "x", None),
        ("blank", None, fallback),
        ("mixed", "y", "Y"),
        ("mixed", "z", "Y"),
        ("twice", "x", "X"),
        ("twice", "x", "X"),
    ]
    assert collect_sorted_rows(
        treatment.route_alerts(alerts_df, routes_df.limit(0)), "route"
    ) == [(None,)] * len(rows)


def test_actions_are_matched_once_and_worsening_alerts_avoid_users_join(
    spark, tmp_path, monkeypatch
):
    plans, original_replace = {}, Transaction.replace

    def capture_plan_and_replace(transaction, name: str, rows):
        plans[name] = get_executed_plan(rows)
        return original_replace(transaction, name, rows)

    monkeypatch.setattr(Transaction, "replace", capture_plan_and_replace)
    forms = [form(9), form(10, date="2026-03-01")]
    users = [user("a", forms=forms), user("b", forms=forms) | {"document_id": "a"}]
    users += [
        user("c", forms=forms) | {"document_name": None},
        user("d", forms=forms) | {"document_id": None},
    ]
    notifications = [
        document("notifications/m", {"userId": user_id, "status": "sent"}, "2026-05-01")
        for user_id in ("a", None)
    ]
    source = write_source(
        tmp_path / "source",
        users_raw_latest=users + users,
        journeys_raw_latest=[
            journey(user_id, accessed="2026-05-16") for user_id in "ac"
        ],
        notifications_raw_changelog=notifications + notifications,
    )
    treated_df = alert_treatment_trail(spark, source, str(tmp_path))
    assert collect_sorted_rows(
        treated_df, "participant_master_id", "alert_type", "document_name", "actions"
    ) == [
        ("a", "BAND_RISE", f"{ROOT}/users/b", 0),
        ("a", "MISSED_FOLLOW_UP", f"{ROOT}/users/b", 1),
        ("c", "BAND_RISE", None, 0),
        ("c", "MISSED_FOLLOW_UP", None, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unmatched_actions")), "reason"
    ) == [("NO_PARTICIPANT",)]
    assert "Exchange" not in plans["alert_trail"] + plans["unmatched_actions"]
    assert all(
        "_salt" in line
        for line in plans["mart_alerts"].splitlines()
        if "Join [participant_master_id" in line
    )
