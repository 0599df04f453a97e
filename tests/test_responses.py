"""Tests for item responses and derived tables, using synthetic data and hand-calculated expected values."""

from datetime import date

import pytest

from caretrail.operators import skew
from caretrail.plans.clinical.queries import exposure_outcome_association
from caretrail.plans.responses import queries
from tests.support import (
    at,
    attempt,
    form,
    item,
    collect_by_key,
    response,
    collect_sorted_rows,
    session,
    user,
    write_source,
)


def test_keeps_latest_response_and_quarantines_unmatched_rows(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        users_raw_latest=[user("a")],
        meta_item=[
            item(1, allowed_values=["a", "b"]),
            item(2, allowed_values=[]),
            item(3),
            item(9, template_id=2),
        ],
        flow_attempts=[attempt(1), attempt(2, "stranger")],
        flow_responses=[
            response(1, 1, "a"),
            response(1, 1, "B"),
            response(1, 2, "\tdated "),
            response(1, 2, "undated", None),
            response(1, 3, " "),
            response(2, 1, "a"),
            response(None, 1, "no attempt"),
            response(1, 77, "no item"),
            response(1, 9, "elsewhere"),
        ],
    )
    current_df = queries.cur_item_response(spark, source, str(tmp_path / "target"))
    assert collect_by_key(
        current_df, "item_id", "response_value", "response_status", "versions"
    ) == {
        1: ("B", "INVALID", 2),
        2: ("dated", "VALID", 2),
        3: (None, "BLANK", 1),
    }
    quarantined_df = spark.read.parquet(
        str(tmp_path / "target" / "quarantined_item_response")
    )
    assert collect_by_key(quarantined_df, "response_value", "reason") == {
        "no attempt": "UNKNOWN_ATTEMPT",
        "no item": "UNKNOWN_ITEM",
        "elsewhere": "OTHER_TEMPLATE",
    }


def test_salting_hot_attempt_and_owner_does_not_drop_or_duplicate_responses(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 3)
    source = write_source(
        tmp_path / "source",
        users_raw_latest=[user("a")],
        meta_item=[item(1)],
        flow_attempts=[attempt(attempt_id) for attempt_id in range(12)],
        flow_responses=[
            *(response(0, 1, f"try {version}") for version in range(20)),
            *(response(attempt_id, 1, "once") for attempt_id in range(1, 12)),
            *(response(None, 1, "no attempt") for _ in range(15)),
        ],
    )
    current_df = queries.cur_item_response(spark, source, str(tmp_path / "target"))
    expected = {0: ("try 19", 20)} | dict.fromkeys(range(1, 12), ("once", 1))
    assert (
        collect_by_key(current_df, "attempt_id", "response_value", "versions")
        == expected
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "target" / "quarantined_item_response")
        ).count()
        == 15
    )


def test_complete_dated_scores_are_numbered_and_included_in_clinical_mart(
    spark, tmp_path
):
    answers = {
        5: ("0", "0", "2026-03-01"),
        2: ("4", "3", "2026-03-08"),
        3: ("04", "4", "2026-03-08"),
        4: ("5", "1", "2026-03-09"),
        1: ("1", "1", None),
    }
    source = write_source(
        tmp_path / "source",
        users_raw_latest=[
            user(
                "a",
                forms=[form(20, date="2026-03-01"), form(4, 10, srap={"method": True})],
            ),
            user("b", forms=[form(date=None, srap={"plan": "true"})]),
            user("c"),
        ],
        meta_item=[item(1, instrument="IGI"), item(2, instrument="IGI")],
        flow_attempts=list(map(attempt, answers)),
        flow_responses=[
            response(key, n + 1, row[n], row[2])
            for key, row in answers.items()
            for n in range(2)
        ],
    )
    columns = (
        "items_scored",
        "score",
        "assessment_number",
        "change_from_baseline",
        "change_from_previous",
    )
    assert collect_by_key(
        queries.item_instrument_scores(spark, source), "attempt_id", *columns
    ) == {
        5: (2, 0, 1, 0, None),
        2: (2, 7, 2, 7, 7),
        3: (2, 8, 3, 8, 1),
        4: (1, None, None, None, None),
        1: (2, 2, None, None, None),
    }
    mart_df = queries.mart_user_clinical(spark, source, str(tmp_path / "target"))
    columns = (
        "phq_change",
        "phq_nivel",
        "gad_change",
        "igi_assessments",
        "igi_change",
        "igi_nivel",
        "srap_priority",
    )
    assert collect_by_key(
        mart_df, "participant_master_id", *columns, "last_assessed_at"
    ) == {
        "a": (16, "Grave", None, 3, 8, "Leve", False, at("2026-03-08")),
        "b": (None, "N/D", None, 0, None, "N/D", True, None),
        "c": (None, "N/D", None, 0, None, "N/D", None, None),
    }
    bands_df = spark.read.parquet(str(tmp_path / "target" / "igi_bands_by_unit"))
    assert collect_sorted_rows(bands_df) == [("u1", "Leve", 1), ("u1", "N/D", 2)]


def test_each_task_day_is_answered_opened_missed_or_pending(spark, tmp_path):
    def make_completed_session(session_number: int, day_start, day_end) -> dict:
        day_range = {"dayStart": day_start, "dayEnd": day_end}
        return session(
            "a",
            session_number,
            True,
            completedDate="2026-04-22T23:30:00.000Z",
            daily=day_range,
        )

    source = write_source(
        tmp_path,
        users_raw_latest=[user("a")],
        sessions_raw_latest=[
            make_completed_session(1, "1", 4),
            make_completed_session(2, 3, 2),
            make_completed_session(3, 0, 367),
        ],
        meta_item=[
            item(1, template_kind="DAILY_TASK", journey_id="GAD", session_number=1)
        ],
        flow_attempts=[
            attempt(1, opened="2026-04-23"),
            attempt(2, opened="2026-04-23T23:59"),
            attempt(3, opened="2026-04-24"),
        ],
        flow_responses=[response(1, 1, "x"), response(2, 1, "y"), response(3, 1, "")],
    )
    tasks_df = queries.daily_task_adherence(spark, source)
    assert collect_by_key(
        tasks_df, "task_date", "attempts", "items_answered", "task_status"
    ) == {
        date(2026, 4, 23): (2, 1, "ANSWERED"),
        date(2026, 4, 24): (1, 0, "OPENED"),
        date(2026, 4, 25): (0, 0, "MISSED"),
        date(2026, 4, 26): (0, 0, "PENDING"),
    }


def test_session_exposure_excludes_interval_start_and_includes_end(spark, tmp_path):
    scores = {"2026-03-01": 20, "2026-03-11": 14, "2026-03-15": 13, "2026-03-20": 28}
    completed_sessions = {
        "at start": (1, "01"),
        "at end": (2, "11"),
        "again": (2, "10"),
        "inside": (3, "05"),
    }
    source = write_source(
        tmp_path,
        users_raw_latest=[
            user("a", forms=[form(score, date=day) for day, score in scores.items()])
        ],
        sessions_raw_latest=[
            session(
                "a", session_number, True, name=name, completedDate=f"{day}/03/2026"
            )
            for name, (session_number, day) in completed_sessions.items()
        ],
    )
    assert collect_sorted_rows(exposure_outcome_association(spark, source)) == [
        ("PHQ", 0, 1, 1, 14, 4, -1, None, pytest.approx(-1)),
        ("PHQ", 2, 1, 1, 20, 10, -6, None, pytest.approx(-1)),
    ]
