"""Tests for which responses each step of the timeline mart scans. All test data is synthetic."""

import pytest
from pyspark.sql.functions import col

from caretrail.operators import protocol
from caretrail.plans.responses import queries
from caretrail.sources import workspace
from tests.support import (
    attempt,
    item,
    response,
    collect_sorted_rows,
    count_scanned_rows,
    session,
    user,
    write_source,
)


def test_scores_and_protocols_scan_only_relevant_responses_despite_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    task = item(4, 3, template_kind="DAILY_TASK", journey_id="GAD", session_number=1)
    ideation = item(3, 2, item_code="ideation", instrument="SRAP")
    answers = [
        (1, 1, "2"),
        (1, 2, "3"),
        (2, 3, "1"),
        (3, 3, None),
        (5, 1, "1"),
        (None, 1, "1"),
        (1, None, "1"),
    ]
    source = write_source(
        tmp_path,
        users_raw_latest=[user("a")],
        sessions_raw_latest=[
            session(
                "a",
                1,
                True,
                completedDate="01/03/2026",
                daily={"dayStart": 0, "dayEnd": 3},
            )
        ],
        meta_item=[
            item(1, instrument="IGI"),
            item(2, item_code="phq9", instrument="IGI"),
            ideation,
            ideation,
            task,
        ],
        flow_attempts=[
            *(
                attempt(1),
                attempt(1),
                attempt(2, template_id=2),
                attempt(3, template_id=2),
                attempt(5, None),
            ),
            *(
                attempt(4, template_id=3),
                attempt(1, template_id=3, opened="2026-03-02"),
            ),
            *(
                attempt(6, template_id=3, opened="2026-03-03"),
                attempt(None, template_id=3, opened="2026-03-04"),
            ),
        ],
        flow_responses=[response(*answer) for answer in [*answers, (4, 4, "done")]] * 2,
    )
    scanned_row_counts = {}

    def track_scanned_rows(module, func_name: str, arg_index: int) -> None:
        original_func = getattr(module, func_name)

        def wrapper(*args):
            args[arg_index].collect()
            scanned_row_counts[func_name] = count_scanned_rows(args[arg_index])
            return original_func(*args)

        monkeypatch.setattr(module, func_name, wrapper)

    track_scanned_rows(queries, "_instrument_scores", 2)
    track_scanned_rows(protocol, "risk_answers", 0)
    skew_check_inputs = []
    flag_hot_keys = queries.with_crowded_flag
    monkeypatch.setattr(
        queries,
        "with_crowded_flag",
        lambda df, key: skew_check_inputs.append(df) or flag_hot_keys(df, key),
    )
    assert collect_sorted_rows(
        queries.mart_user_timeline(spark, source), "event_type", "detail", "value"
    ) == [
        ("DAILY_TASK", "ANSWERED", 1),
        ("DAILY_TASK", "ANSWERED", 1),
        ("DAILY_TASK", "MISSED", 1),
        ("DAILY_TASK", "OPENED", 1),
        ("SCORE", "IGI", 5),
        ("SESSION_COMPLETED", "GAD", 1),
        ("SIGNUP", None, None),
        ("SRAP", "NOT_ASSESSED", None),
        ("SRAP", "PRIORITY", 1),
    ]
    assert scanned_row_counts == {"_instrument_scores": 2, "risk_answers": 2}
    assert skew_check_inputs and not any(
        "flow_responses" in path for df in skew_check_inputs for path in df.inputFiles()
    )


def test_daily_task_status_plan_has_no_expand_node(spark, empty):
    statuses_df = queries.daily_task_adherence(spark, empty).select(
        "task_status", "first_response_at"
    )
    assert "Expand" not in statuses_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("size", [0, 60])
def test_stage_by_flags_preserves_rows_and_session_config(spark, size):
    df = spark.range(size).withColumns(
        {"even": col("id") % 2 == 0, "third": col("id") % 3 == 0}
    )
    original_setting = spark.conf.get(workspace.OPEN_FILES_SETTING)
    staged_df = workspace.stage_by_flags(df, "numbers", ["even", "third"])
    assert spark.conf.get(workspace.OPEN_FILES_SETTING) == original_setting
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(df)
    filtered_df = staged_df.filter("third")
    assert len(filtered_df.collect()) == count_scanned_rows(filtered_df) == size // 3
