"""Test path reconstruction for forms and sessions using synthetic responses."""

from collections import defaultdict
from itertools import product
from operator import itemgetter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from caretrail.operators import flows
from caretrail.plans.responses.queries import (
    form_flow_abandonment,
    form_flow_reconstruction,
    participant_paths,
)
from tests.support import (
    attempt,
    run_reference_sql,
    documents,
    form,
    item,
    response,
    collect_sorted_rows,
    session,
    user,
    write_source,
)


def outcomes_by_attempt(paths) -> dict[str, list[str]]:
    outcomes = defaultdict(list)
    for attempt_name, _, outcome in collect_sorted_rows(
        paths, "attempt", "position", "outcome"
    ):
        outcomes[attempt_name].append(outcome)
    return outcomes


def test_all_step_combinations_match_reference_implementation(spark):
    def generate_expected_outcomes(steps_done: tuple[bool, ...], finished: bool):
        abandoned = False
        for position, answered in enumerate(steps_done):
            if answered:
                yield "ANSWERED"
            elif finished or any(steps_done[position:]):
                yield "SKIPPED"
            else:
                yield "NOT_REACHED" if abandoned else "ABANDONED"
                abandoned = True

    cases = dict(enumerate(product(product([True, False], repeat=4), [True, False])))
    sessions = [
        session(
            "a",
            1,
            finished,
            name=str(case_id),
            steps=[{"done": step} for step in steps],
            daily={"shift": "night"},
        )
        for case_id, (steps, finished) in cases.items()
    ]
    paths = flows.participant_paths(
        documents(spark, user("a")),
        documents(spark, *sessions, session("stranger", 1, steps=[{}])),
    )
    assert outcomes_by_attempt(paths) == {
        f"sessions/{case_id}": [
            *generate_expected_outcomes(steps, finished),
            "UNOBSERVED",
        ]
        for case_id, (steps, finished) in cases.items()
    }


def test_untaken_branch_is_not_marked_abandoned(spark):
    forms = [
        form(3, 4),
        form(3),
        form(3, 4, srap={"ideation": False}),
        form(gad=4, status="completed"),
    ]
    answers = [{"variable": "psychtr", "value": "0"}]
    template = [
        flows.Question("psychtr"),
        flows.Question("psychhosp", asked_if=("psychtr", "1")),
        flows.Question("ms4"),
    ]
    users = documents(spark, user("a", forms=forms, baseline=[{"answers": answers}]))
    assert outcomes_by_attempt(
        flows.participant_paths(users, documents(spark), baseline=template)
    ) == {
        "forms/0": ["ANSWERED", "ANSWERED", *["NOT_ASKED"] * 5],
        "forms/1": ["ANSWERED", "ABANDONED", *["NOT_ASKED"] * 5],
        "forms/2": [*["ANSWERED"] * 3, "ABANDONED", *["NOT_REACHED"] * 3],
        "forms/3": ["SKIPPED", "ANSWERED", *["NOT_ASKED"] * 5],
        "baseline/0": ["ANSWERED", "NOT_ASKED", "ABANDONED"],
    }


def test_empty_input_returns_no_paths(spark, empty):
    assert participant_paths(spark, empty).isEmpty()
    assert form_flow_reconstruction(spark, empty).isEmpty()


def test_paths_include_all_baseline_entries_questions_and_step_types(spark):
    first_answers = [
        {"variable": "schooling", "value": "2"},
        {"variable": "ms4", "value": [1, 2]},
    ]
    second_answers = [{"variable": "sleep", "value": 0}]
    users = documents(
        spark,
        user("a", baseline=[{"answers": first_answers}, {"answers": second_answers}]),
    )
    steps = [{"type": "video", "done": True}]
    sessions = documents(
        spark, session("a", 1, True, steps=steps, daily={"shift": "Night"})
    )
    paths = flows.participant_paths(users, sessions).filter(
        col("outcome").isin("ANSWERED", "UNOBSERVED")
    )
    assert collect_sorted_rows(
        paths, "attempt", "position", "item", "item_type", "outcome"
    ) == [
        ("baseline/0", 1, "schooling", None, "ANSWERED"),
        ("baseline/0", 2, "ms4", None, "ANSWERED"),
        ("baseline/1", 5, "sleep", None, "ANSWERED"),
        ("sessions/s1", 1, "step 1", "video", "ANSWERED"),
        ("sessions/s1", 2, "night", None, "UNOBSERVED"),
    ]


def test_response_paths_follow_templates_and_branch_rules(spark, tmp_path):
    def make_branch_rule(
        rule_id, item_id, condition_item_id, match_value, target_item_id
    ):
        item_fields = {
            "item_id": item_id,
            "based_item_id": condition_item_id,
            "go_to_item_id": target_item_id,
        }
        return {"rule_id": rule_id, "match_values": [match_value], **item_fields}

    source = write_source(
        tmp_path,
        users_raw_latest=[user("a")],
        meta_item=[
            item(1),
            item(2),
            item(3),
            item(4, is_required=False),
            item(9, template_id=2),
        ],
        meta_branch_rule=[
            make_branch_rule(1, 1, 1, "skip", 1),  # Self-loop: targets its own item
            make_branch_rule(2, 1, 1, "skip", 3),
            make_branch_rule(3, 1, 1, "skip", None),  # Overlaps an earlier rule
            make_branch_rule(4, 1, 1, "stop", None),
            make_branch_rule(5, 2, 2, "stop", None),
            make_branch_rule(6, 1, 9, "expert", 4),
        ],
        flow_attempts=[
            *map(attempt, range(1, 6)),
            attempt(6, template_id=2),
            attempt(7, opened="2026-03-09"),
            attempt(8, "stranger"),
        ],
        flow_responses=[
            *(response(1, item_id, "x") for item_id in (1, 2, 3)),
            response(2, 1, " skip"),
            response(3, 1, "stop"),
            response(4, 1, "skip"),
            response(4, 2, "stop"),
            response(6, 9, "expert", "2026-03-05"),
            response(7, 1, "x"),
        ],
    )
    assert outcomes_by_attempt(participant_paths(spark, source)) == {
        "attempts/1": ["ANSWERED", "ANSWERED", "ANSWERED", "SKIPPED"],
        "attempts/2": ["ANSWERED", "NOT_ASKED", "ABANDONED", "NOT_REACHED"],
        "attempts/3": ["ANSWERED", *["NOT_ASKED"] * 3],
        "attempts/4": ["ANSWERED", "ANSWERED", "ABANDONED", "NOT_REACHED"],
        "attempts/5": ["ABANDONED", *["NOT_REACHED"] * 3],
        "attempts/6": ["ANSWERED"],
        "attempts/7": ["ANSWERED", "NOT_ASKED", "NOT_ASKED", "SKIPPED"],
    }


def trace_reference_paths(source: str):
    def read_sorted_rows(table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(pq.read_table(f"{source}/{table}.parquet"), *columns)

    valid_responses = run_reference_sql(source, "cur_item_response").filter(
        pc.field("response_status") == "VALID"
    )
    answers = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            valid_responses, "attempt_id", "item_id", "response_value"
        )
    }
    participant_ids = set(
        run_reference_sql(source, "cur_participant")[
            "participant_master_id"
        ].to_pylist()
    )
    attempts = read_sorted_rows(
        "flow_attempts", "opened_at", "attempt_id", "user_id", "template_id"
    )
    items_by_template = defaultdict(list)
    template_by_item = {}
    required_by_item = {}
    rules_by_item = defaultdict(list)
    attempt_history = defaultdict(list)
    for _, item_id, template_id, is_required in read_sorted_rows(
        "meta_item", "item_order", "item_id", "template_id", "is_required"
    ):
        items_by_template[template_id].append(item_id)
        template_by_item[item_id], required_by_item[item_id] = template_id, is_required
    for rule in sorted(
        pq.read_table(f"{source}/meta_branch_rule.parquet").to_pylist(),
        key=itemgetter("rule_id"),
    ):
        rules_by_item[rule["item_id"]].append(
            (rule["based_item_id"], rule["match_values"] or [], rule["go_to_item_id"])
        )
    for opened_at, attempt_id, user_id, template_id in attempts:
        attempt_history[user_id, template_id] += (
            [(opened_at, attempt_id)] if opened_at else []
        )

    for opened_at, attempt_id, user_id, template_id in (
        row for row in attempts if row[2] in participant_ids
    ):
        remaining_items, path = list(items_by_template[template_id]), []
        while remaining_items:
            path.append(remaining_items.pop(0))
            for condition_item_id, match_values, target_item_id in rules_by_item[
                path[-1]
            ]:
                prior_attempt_ids = [
                    other_id
                    for other_opened_at, other_id in attempt_history[
                        user_id, template_by_item.get(condition_item_id)
                    ]
                    if opened_at and other_opened_at < opened_at
                ]
                condition_attempt_id = (
                    attempt_id
                    if template_by_item.get(condition_item_id) == template_id
                    else prior_attempt_ids[-1] if prior_attempt_ids else None
                )
                if (
                    (condition_attempt_id, condition_item_id) in answers
                    and answers[condition_attempt_id, condition_item_id] in match_values
                    and target_item_id in (None, *remaining_items)
                ):
                    remaining_items = (
                        []
                        if target_item_id is None
                        else remaining_items[remaining_items.index(target_item_id) :]
                    )
                    break
        path_answers = [answers.get((attempt_id, item_id)) for item_id in path]
        for index, (item_id, value) in enumerate(zip(path, path_answers, strict=True)):
            status = (
                "ANSWERED"
                if value
                else (
                    "STOPPED"
                    if required_by_item[item_id] and not any(path_answers[index:])
                    else "SKIPPED"
                )
            )
            yield attempt_id, user_id, template_id, index + 1, item_id, value, status
            if status == "STOPPED":
                break
