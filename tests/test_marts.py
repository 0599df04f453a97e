"""Tests for data mart business rules, using synthetic documents."""

from datetime import date, timedelta, timezone

from pyspark.sql.functions import col

from caretrail.operators import facts, marts
from caretrail.operators.layer import CuratedLayer
from caretrail.plans.marts import queries
from caretrail.settings import AS_OF
from tests.support import (
    at,
    form,
    journey,
    collect_by_key,
    make_curated_layer,
    collect_sorted_rows,
    session,
    user,
)


def metrics(mart_tables: dict, unit_key: str) -> dict:
    return collect_by_key(
        mart_tables["mart_metric_export"].filter(col("health_unit_key") == unit_key),
        "metric_name",
        "metric_value",
    )


def test_unit_with_two_names_counts_participants_once_and_scores_twice(spark):
    layer = make_curated_layer(
        spark,
        [
            user("a", unit_name="B", forms=[form(3)]),
            user("b", unit_name="A", forms=[form(3)]),
        ],
    )
    mart_df = layer.marts(AS_OF)["mart_unit_monitoring"]
    assert collect_sorted_rows(
        mart_df,
        "ubs_name",
        "participant_count_ubs",
        "phq9_minimo_count",
        "gad7_score_avg_ubs",
    ) == [("A", 2, 4, None)]


def test_days_to_app_are_weighted_by_activity(spark):
    layer = make_curated_layer(
        spark,
        [user("a"), user("b")],
        [journey("a", accessed="2026-02-11"), journey("b", accessed="2026-02-03")],
        [session("a", 1), session("a", 2), session("a", 3), session("b", 1)],
    )
    days_df = marts.scope_days_to_app(layer.unit_totals(AS_OF), layer.units)
    assert collect_by_key(
        days_df, "management_scope_key", "mean_days", "weighted_mean_days"
    ) == {"GLOBAL": (6, 8), "Lagoa": (6, 8)}


def test_only_unit_mart_applies_seven_day_activity_window(spark):
    last_access = {"a": "2026-04-19", "b": "2026-04-18T23:59:59", "c": None}
    users = [*map(user, last_access), user("idle", unit="u2")]
    mart_tables = make_curated_layer(
        spark,
        users,
        [journey(user_id, accessed=day) for user_id, day in last_access.items()],
    ).marts(AS_OF)
    assert collect_by_key(
        mart_tables["mart_unit_monitoring"],
        "health_unit_key",
        "active_participants_ubs",
    ) == {"u1": 2, "u2": 0}
    assert (
        collect_sorted_rows(
            mart_tables["mart_project_management"],
            "active_in_journey_count",
            "active_ubs_percent",
        )
        == [(3, 50)] * 2
    )
    assert metrics(mart_tables, "u1") == {
        "participant_count_ubs": 3,
        "active_participants_ubs": 3,
    }
    assert metrics(mart_tables, "u2") == {"participant_count_ubs": 1}


def test_journey_is_complete_when_last_reached_session_is_completed(spark):
    layer = make_curated_layer(
        spark,
        [user("a"), user("b"), user("c")],
        [
            journey("a", lastSession=2),
            journey("b", lastSession=0),
            journey("c", lastSession=2),
        ],
        [
            session("a", 2, True),
            session("b", 1, True),
            session("c", 2),
            session("c", 2, True, "DEPRESSION"),
        ],
    )
    completion_df = facts.journey_completion(
        layer.participants, layer.journeys, layer.sessions
    )
    assert collect_by_key(completion_df, "participant_master_id", "is_complete") == {
        "a": True,
        "b": False,
        "c": False,
    }


def test_journey_facts_keep_unmatched_journeys_and_sessions_without_a_join(spark):
    layer = make_curated_layer(
        spark,
        [user("a")],
        [journey("a", lastSession=1), journey("b", lastSession=1)],
        [session("a", 1, True), session("a", 2), session("c", 1, True)],
    )
    facts_df = facts.journey_facts(layer.journeys, layer.session_facts)
    assert collect_by_key(
        facts_df,
        "participant_master_id",
        "journey_count",
        "session_count",
        "is_complete",
    ) == {"a": (1, 2, True), "b": (1, None, False), "c": (None, 1, False)}
    assert "Join" not in facts_df._jdf.queryExecution().executedPlan().toString()


def test_marts_count_sessions_marked_overdue_in_source(spark):
    base_layer = make_curated_layer(
        spark,
        [user("a"), user("b"), user("c", unit=None)],
        sessions=[
            session("a", 1),
            session("a", 2),
            session("a", 3),
            session("b", 2),
            session("c", 2),
            session("gone", 9),
        ],
    )
    sessions_df = base_layer.sessions.replace(
        "IN_PROGRESS", "OVERDUE", "session_status"
    )
    layer = CuratedLayer(
        lambda name: sessions_df if name == "cur_session" else base_layer.table(name)
    )
    mart_tables = layer.marts(AS_OF)
    counts = collect_by_key(
        mart_tables["mart_unit_monitoring"],
        "health_unit_key",
        "overdue_sessions_count_ubs",
        "overdue_participants_count_ubs",
    )
    assert counts == {"u1": (2, 2), "UNK_UHS": (1, 1)}
    assert collect_by_key(
        mart_tables["mart_project_management"],
        "management_scope_key",
        "overdue_sessions_count",
    ) == {None: 1, "Lagoa": 2, "GLOBAL": 2}
    assert metrics(mart_tables, "u1")["overdue_sessions_ubs"] == 2


def test_overdue_report_lists_every_unit_with_sessions(spark, monkeypatch):
    base_layer = make_curated_layer(
        spark,
        [user("a"), user("b"), user("punctual", unit="u2"), user("idle", unit="u3")],
        sessions=[
            session("a", 2),
            session("a", 3),
            session("b", 1),
            session("punctual", 1),
            session("gone", 4),
        ],
    )
    sessions_df = base_layer.sessions.replace(
        "IN_PROGRESS", "OVERDUE", "session_status"
    )
    layer = CuratedLayer(
        {"cur_participant": base_layer.participants, "cur_session": sessions_df}.get
    )
    monkeypatch.setattr(queries, "open_layer", lambda *_: layer)
    assert collect_sorted_rows(queries.unit_overdue(spark, "unused")) == [
        ("u1", 2, 1),
        ("u2", 0, 0),
    ]


def test_reporting_period_starts_on_monday_utc(spark):
    as_of = at("2026-04-27T01:00").astimezone(timezone(timedelta(hours=-3)))
    assert collect_sorted_rows(marts.with_reporting_period(spark.range(1), as_of)) == [
        (date(2026, 4, 27), date(2026, 4, 27), 0, as_of)
    ]
