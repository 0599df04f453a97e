"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from caretrail.plans import catalog, inputs
from tests.support import at


@pytest.fixture
def plan(spark, sample):
    def explain(job_name: str) -> str:
        execution = catalog.discover_jobs()[job_name](
            spark, sample
        )._jdf.queryExecution()
        return spark._jvm.PythonSQLUtils.explainString(execution, "formatted")

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "cur_participant",
        "cur_journey",
        "cur_session",
        "score_change",
        "eligibility_allocation",
    ],
)
def test_row_level_jobs_parse_json_once_without_shuffle(plan, name):
    plan_text = plan(name)
    assert sum("from_json(" in line for line in plan_text.splitlines()) == 1
    assert "Exchange" not in plan_text


def test_curation_prunes_old_payloads_and_pii_fields(plan):
    plan_text = plan("cur_participant")
    assert re.findall(r"ReadSchema: (.*)", plan_text) == [
        "struct<document_id:string,json_data:string,data:string>"
    ]
    assert not re.search(r"email|cpf|phone|birthDate", plan_text)


def test_unit_mart_parses_each_collection_once_and_prunes_parsed_columns(
    spark, sample, monkeypatch
):
    collections_read = []
    read_stored = inputs.read_stored
    monkeypatch.setattr(
        inputs,
        "read_stored",
        lambda *args: collections_read.append(args[-1]) or read_stored(*args),
    )
    plan_text = (
        catalog.discover_jobs()["mart_unit_monitoring"](spark, sample)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert sorted(collections_read) == ["journeys", "sessions", "users"]
    assert "from_json" not in plan_text
    assert len(set(re.findall(r"ReadSchema: (.*)", plan_text))) > 2


def test_cohort_tables_share_single_sessions_scan(spark, sample):
    cohort = inputs.load_cohort(spark, sample, at("2026-01-28"))
    tables = (cohort.rows, cohort.row_totals, cohort.people_sessions)
    paths = {path for df in tables for path in df.inputFiles()}
    assert not any("sessions_raw_latest" in path for path in paths)
    assert (
        len({path.rpartition("/")[0] for path in paths if "session-tallies" in path})
        == 1
    )


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("unit_active", "journeys"),
        ("unit_abandoned", "journeys"),
        ("unit_baseline", "sessions"),
    ],
)
def test_single_measure_scans_only_required_tables(plan, name, needed):
    assert sorted(re.findall(r"Location: .*/(\w+)_raw_latest", plan(name))) == [
        needed,
        "users",
    ]


def test_changelog_latest_uses_partial_aggregation_before_shuffle(plan):
    plan_text = plan("changelog_latest")
    assert "partial_max_by" in plan_text
    assert "Window" not in plan_text
