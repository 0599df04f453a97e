"""Test funnel, retention, history and timeline jobs against manually calculated values."""

import pytest

from caretrail.plans.clinical.queries import score_change
from caretrail.plans.cohort.queries import split_domains
from caretrail.plans.engagement import queries
from caretrail.plans.marts.queries import unit_abandoned, unit_active, unit_baseline
from caretrail.plans.quality.queries import denominator_waterfall
from tests.support import (
    again,
    at,
    make_delete_event,
    document,
    form,
    journey,
    collect_by_key,
    collect_sorted_rows,
    session,
    payload_timestamp,
    user,
    write_source,
)


def test_retention_treats_active_journeys_as_censored(spark, tmp_path):
    journey_states = {
        "a": (1, False),
        "b": (1, True),
        "c": (2, False),
        "d": (3, True),
        "e": (None, False),
        "f": (-1, False),
    }
    source = write_source(
        tmp_path,
        users_raw_latest=[user(user_id) for user_id in journey_states],
        journeys_raw_latest=[
            journey(user_id, lastSession=last_session, enabled=enabled)
            for user_id, (last_session, enabled) in (
                journey_states | {"x": (1, False)}
            ).items()
        ],
    )
    assert collect_by_key(
        queries.journey_retention(spark, source),
        "session_number",
        "at_risk",
        "abandoned",
        "retention",
    ) == {
        1: (4, 1, 0.75),
        2: (2, 1, 0.375),
        3: (1, 0, 0.375),
    }


def test_funnel_stage_requires_all_previous_stages(spark, tmp_path):
    source = write_source(
        tmp_path,
        users_raw_latest=[
            user("unscreened"),
            user("low", forms=[form(9.5)]),
            *(user(user_id, forms=[form(10)]) for user_id in "abc"),
        ],
        sessions_raw_latest=[
            session(user_id, 1) for user_id in ("unscreened", "low", "a", "b")
        ]
        + [session("c", 0)],
        journeys_raw_latest=[
            journey("a", accessed="2026-04-19"),
            journey("b", accessed="2026-04-18T23:59"),
            journey("low"),
        ],
        cfg_eligibility_rules=[
            {"rule_version": "v1", "valid_from": at("2026-01-01"), "phq_cutoff": 10.0}
        ],
    )
    funnel = queries.funnel_conversion(spark, source)
    assert collect_by_key(
        funnel.filter(funnel.scope == "GLOBAL"),
        "stage",
        "participants",
        "conversion_pct",
        "overall_pct",
    ) == {
        "INITIATED": (5, None, 100),
        "SCREENED": (4, 80, 80),
        "ELIGIBLE": (3, 75, 60),
        "BASELINE": (2, pytest.approx(200 / 3), 40),
        "ACTIVE": (1, 50, 20),
    }
    measures = [
        collect_sorted_rows(job(spark, source))
        for job in (unit_baseline, unit_active, unit_abandoned)
    ]
    assert measures == [[("u1", 4)], [("u1", 2)], [("u1", 0)]]


def test_scd2_history_skips_noop_updates_and_leaves_gap_after_delete(spark, tmp_path):
    original_user = user("a")
    updated_user = user("a", unit="u2")
    changelog = [
        updated_user | {"event_id": original_user["event_id"]},
        again(original_user, "2026-04-20"),
        again(updated_user, "2026-04-21"),
        make_delete_event(updated_user, "2026-04-22"),
        again(updated_user, "2026-04-25"),
    ]
    source = write_source(
        tmp_path, users_raw_latest=[original_user], users_raw_changelog=changelog * 2
    )
    history = queries.participant_history(spark, source)
    assert collect_by_key(
        history,
        "version_number",
        "health_unit_key",
        "valid_from",
        "valid_to",
        "is_current",
    ) == {
        1: ("u1", at("2026-04-01"), at("2026-04-21"), False),
        2: ("u2", at("2026-04-21"), at("2026-04-22"), False),
        3: ("u2", at("2026-04-25"), None, True),
    }


def test_timeline_numbers_dated_events_per_track_and_breaks_ties_by_type(
    spark, tmp_path
):
    notification = {
        "userId": "a",
        "type": " Reminder",
        "createdAt": payload_timestamp("2026-03-01"),
    }
    source = write_source(
        tmp_path,
        users_raw_latest=[user("a", forms=[form(7, 3), form(1, date=None)])],
        sessions_raw_latest=[
            session("a", 1, True, completedDate="01/03/2026"),
            session("a", 2, True, completedDate="soon"),
            session("stranger", 1, True, completedDate="01/03/2026"),
        ],
        notifications_raw_changelog=[document("notifications/n", notification)],
    )
    timeline = queries.participant_timeline(spark, source)
    assert collect_sorted_rows(
        timeline, "track", "event_number", "event_type", "detail", "value"
    ) == [
        ("CLINICAL", 1, "SCORE", "GAD", 3),
        ("CLINICAL", 2, "SCORE", "PHQ", 7),
        ("OPERATIONAL", 1, "SIGNUP", None, None),
        ("OPERATIONAL", 2, "NOTIFICATION", "reminder", None),
        ("OPERATIONAL", 3, "SESSION_COMPLETED", "GAD", 1),
    ]


def test_score_changes_are_ordered_by_date_then_form_index(spark, tmp_path):
    forms = [
        form(12, date="2026-02-03T00:10"),
        form(0, date="2026-02-02T23:50"),
        form(5, date=None),
    ]
    forms += [form("junk"), form("9.5", date="2026-02-03T00:10")]
    changes = score_change(
        spark, write_source(tmp_path, users_raw_latest=[user("a", forms=forms)])
    )
    columns = (
        "form_index",
        "change_from_baseline",
        "change_from_previous",
        "days_since_previous",
    )
    assert collect_by_key(changes, "assessment_number", *columns) == {
        1: (1, 0, None, None),
        2: (0, 12, 12, 1),
        3: (4, 9.5, -2.5, 0),
    }


def test_split_domains_labels_rows_by_domain(spark, tmp_path):
    source = write_source(
        tmp_path,
        users_raw_latest=[
            user("a"),
            user("no unit", unit=None),
            user("pilot", created="2026-01-27"),
        ],
        sessions_raw_latest=[
            session("a", 1),
            session("a", 1, name="again"),
            session("a", 2),
        ],
    )
    assert collect_sorted_rows(
        split_domains(spark, source), "domain", "user_id", "session_number"
    ) == [
        *[("adherent", "a", 1)] * 2,
        ("adherent", "a", 2),
        ("non_adherent", "no unit", None),
        ("people", "a", None),
    ]


def test_waterfall_counts_each_participant_once_per_step(spark, tmp_path):
    users = [
        user("on the cutoff", created="2026-01-28", forms=[form(0)]),
        user("other spelling", unit_name="Centro II"),
        user("flagged", isTest=True, forms=[form(gad=3)]),
        user("no unit", unit=None),
        user("pilot", created="2026-01-27T23:59:59"),
        user("undated", created=None),
    ]
    waterfall = denominator_waterfall(
        spark, write_source(tmp_path, users_raw_latest=users)
    )
    assert collect_by_key(waterfall, "step", "n", "with_score") == {
        "post_cutoff": (4, 2),
        "flagged": (1, 1),
        "valid": (3, 1),
        "valid_unknown_unit": (1, 0),
        "valid_known_unit": (2, 1),
        "flagged_known_unit": (1, 1),
        "displayed": (3, 2),
        "residual": (0, 0),
    }
