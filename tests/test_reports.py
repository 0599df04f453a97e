"""Check reports and audits against hand-computed values, covering ties, nulls and boundary conditions."""

from datetime import date

import pytest

from caretrail.plans import catalog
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


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a job runner whose source has four adherent participants, two outside the cohort and a test account."""
    north_unit = {"unit": "u2", "unit_name": "Norte"}
    cutoff = "2026-01-28"
    users = [
        user(
            "a",
            forms=[form(9, 9.5)],
            birthDate=payload_timestamp("2008-04-26"),
            created=cutoff,
        ),
        user(
            "b",
            forms=[form(14, 15)],
            birthDate=payload_timestamp("2008-04-27"),
            isTestUser=True,
        ),
        user("c", forms=[form(19.5, 14)], birthDate=payload_timestamp("1946-04-26")),
        user("d", **north_unit),
        user(
            "early", forms=[form(27, 21)], created="2026-01-27T23:59:59", **north_unit
        ),
        user("undated", unit=None, created=None),
        user("test", city="Teste"),
    ]
    completion_dates = {
        "x": "2026-03-01T00:00:00.000Z",
        "y": " 01/03/2026",
        "z": "2026-03-01T01:30:00.000Z",
        "junk": "30/02/2026",
    }
    sessions = [
        session("c", 1, True, name=name, completedDate=raw_date)
        for name, raw_date in completion_dates.items()
    ]
    sessions += [
        again(session("a", n), day)
        for n, day in enumerate(["2026-04-23", "2026-04-22", "2026-04-21"])
    ]
    sessions += [session("b", 1), session("a", 9, journey_id="PHQ")]

    def make_notification(
        name: str, status: str, day: str = "2026-05-01", user_id: str = "a"
    ) -> dict:
        return document(
            f"notifications/{name}",
            {"userId": user_id, "channel": " SMS", "status": status},
            day,
        )

    notifications = [
        make_notification("1", "Read", "2026-05-02"),
        make_notification("1", "sent"),
        make_notification("2", "delivered"),
    ]
    notifications += [
        make_notification("3", "failed", user_id="test"),
        document("notifications/4", None),
    ]
    notifications += [
        make_notification("5", "read"),
        make_delete_event(make_notification("5", "read"), "2026-05-02"),
    ]
    ratings = [("a", "app", 1), ("a", "APP", "5"), ("x", " ", 5.5), (None, None, 0)]
    feedback = [
        document(
            f"patient_feedback/{n}",
            {
                "patientId": patient_id,
                "type": " Rating",
                "source": source,
                "rating": rating,
            },
        )
        for n, (patient_id, source, rating) in enumerate(ratings)
    ]
    source = write_source(
        tmp_path_factory.mktemp("reports"),
        users_raw_latest=users,
        journeys_raw_latest=[
            journey("a"),
            journey("b", enabled=False),
            journey("stranger", "PHQ"),
        ],
        sessions_raw_latest=sessions,
        notifications_raw_changelog=notifications,
        patient_feedback_raw_changelog=feedback + feedback,
    )
    return lambda job_name: catalog.discover_jobs()[job_name](spark, source)


def test_boundary_score_falls_in_lower_severity_band(run):
    counts = collect_sorted_rows(
        run("severity_by_unit"), "ubs_name", "instrument", "band_order", "participants"
    )
    cases = [("GAD", 1, 2), ("GAD", 2, 1), ("PHQ", 1, 1), ("PHQ", 2, 0), ("PHQ", 3, 1)]
    assert counts[:10] == [(unit, *case) for unit in (None, "CENTRO") for case in cases]
    assert counts[10:] == [
        ("NORTE", instrument, band, 0) for instrument, band, _ in cases
    ]


def test_prevalence_denominator_includes_unscored_participants(run):
    assert collect_by_key(
        run("severity_prevalence"),
        "ubs_name",
        "participants",
        "phq_cases",
        "phq_pct",
        "gad_pct",
    ) == {None: (4, 2, 50, 75), "CENTRO": (3, 2, 200 / 3, 100), "NORTE": (1, 0, 0, 0)}


def test_age_band_changes_on_birthday(run):
    band_counts = collect_by_key(run("age_distribution"), "age_band", "participants")
    assert len(band_counts) == 9
    assert {band: n for band, n in band_counts.items() if n} == {
        "< 18": 1,
        "18–29": 1,
        "80+": 1,
        "Não informado": 1,
    }


def test_signup_cutoff_is_inclusive(run):
    assert [
        row
        for row in collect_sorted_rows(run("cutoff_audit"))
        if row[1] == date(2026, 1, 28)
    ] == [
        ("CURATED", date(2026, 1, 28), 6, 1, 4, 1, 1, 0, 5, 1),
        ("RAW", date(2026, 1, 28), 7, 1, 5, 1, 2, 1, 5, 1),
    ]


def test_validation_counts_orphan_user_ids_as_journey_owners_but_not_participants(run):
    assert collect_by_key(run("validate_curated_layer"), "measure", "n") == {
        **{
            "bruto_total": 7,
            "total_participants": 6,
            "curado_participante_v1": 6,
            "distinct_participants": 6,
        },
        **{
            "total_journey_records": 3,
            "participants_with_journey": 3,
            "distinct_journey_types": 2,
        },
        **{"com_jornada": 2, "sem_jornada": 4, "com_escore": 4, "sem_escore": 2},
        **{"n_health_units": 2, "sessions_without_journey": 5},
    }


def test_session_is_overdue_only_when_past_due_in_active_journey(run):
    expected = [("UNK_UHS", 0, 0, 0, None), ("u1", 3, 2, 1, 36), ("u2", 0, 0, 0, None)]
    assert collect_sorted_rows(run("overdue_sessions_by_unit")) == expected


def test_completion_time_ties_are_broken_by_document_name(run):
    event_rows = collect_sorted_rows(
        run("session_event_times"),
        "document_name",
        "completed_at",
        "time_source",
        "hours_since_previous",
    )
    assert [row[1:] for row in event_rows] == [
        (None, "NULL_TECH", None),
        (at("2026-03-01"), "ISO", None),
        (at("2026-03-01"), "DAY", 0),
        (at("2026-03-01T01:30"), "ISO", 1.5),
    ]


def test_notifications_are_deduplicated_to_latest_status(run):
    assert collect_sorted_rows(run("notification_performance")) == [
        (None, "sms", 1, 1, 0, 0, 1, None),
        (None, "unknown", 1, 0, 0, 0, 0, None),
        ("u1", "sms", 2, 1, 2, 1, 0, 50),
    ]


def test_average_rating_excludes_out_of_range_values(run):
    assert collect_sorted_rows(run("feedback_summary")) == [
        ("SOURCE", "app", 2, 1, 2, 3),
        ("SOURCE", "unknown", 2, 1, 0, None),
        ("TYPE", "rating", 4, 2, 2, 3),
    ]
