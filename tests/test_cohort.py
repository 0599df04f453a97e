"""Test the cohort, its scores and its reports using synthetic documents."""

import pytest

from caretrail.operators import reports, roster, scores
from caretrail.operators.cohort import (
    Cohort,
    CityUnitFilter,
    participant_profiles,
    split_domains,
)
from caretrail.plans.cohort import queries
from caretrail.plans.inputs import load_cohort
from caretrail.settings import COHORT_CUTOFF
from tests.support import (
    documents,
    form,
    journey,
    collect_by_key,
    make_curated_layer,
    collect_sorted_rows,
    session,
    user,
)


def make_cohort(spark, *collections) -> Cohort:
    return Cohort(make_curated_layer(spark, *collections), COHORT_CUTOFF)


def test_cutoff_is_inclusive_and_excludes_null_creation_dates(spark):
    users = [
        user("at", created="2026-01-28"),
        user("before", created="2026-01-27T23:59:59"),
        user("undated", created=None),
    ]
    assert collect_sorted_rows(make_cohort(spark, users).rows, "user_id") == [("at",)]


def test_adherence_is_derived_from_health_unit_key(spark):
    users = [
        user("unlisted", unit="u9", city=None),
        user("no unit", unit=None),
        user("placeholder alone", unit="null", city=None),
        user("placeholder with city", unit="None"),
        user("dropped city", unit="u2", city="n/a"),
    ]
    assert collect_by_key(
        make_cohort(spark, users).rows,
        "user_id",
        "protocol_status",
        "ubs_name",
        "ubs_city",
    ) == {
        "unlisted": ("Aderiu", "NÃO RESPONDEU", "Não Respondeu"),
        "no unit": ("Não Aderiu", "NÃO RESPONDEU", "Não Respondeu"),
        "placeholder alone": ("Não Aderiu", "NÃO RESPONDEU", "Não Respondeu"),
        "placeholder with city": ("Aderiu", "CENTRO", "Lagoa"),
    }


def test_current_score_is_maximum_and_latest_score_is_most_recent(spark):
    layer = make_curated_layer(
        spark,
        [
            user("improved", forms=[form(phq=20)]),
            user("undated", forms=[form(phq=7, gad=9)]),
        ],
        [
            journey("improved", "PHQ", "2026-04-01", score=5),
            journey("undated", "PHQ", score=5),
            journey("undated", "GAD", "2026-04-01", score=12),
        ],
    )
    assert collect_sorted_rows(scores.current_scores(layer.assessments)) == [
        ("improved", 20, None, 5, None),
        ("undated", 7, 12, 7, 12),
    ]


def test_completion_rates_use_different_denominators(spark):
    cohort = make_cohort(
        spark,
        [user("a"), user("b"), user("c")],
        [],
        [session("a", 1, True), session("b", 1, True)],
    )
    for df in (cohort.row_totals, cohort.rows):
        kpis = reports.headline_kpis(
            cohort.people,
            df,
            {"all": CityUnitFilter(), "none": CityUnitFilter(units=["OTHER"])},
        )
        assert collect_by_key(kpis, "selection", "completion_pct") == {
            "all": pytest.approx(200 / 3),
            "none": 0,
        }
        assert collect_sorted_rows(reports.completion_by_unit(df)) == [("CENTRO", 100)]
        assert collect_sorted_rows(
            reports.sessions_by_unit(df, cohort.head_counts)
        ) == [("Lagoa", "CENTRO", 3, 1, 2, 200)]


def test_displayed_means_round_half_to_even(spark):
    scores_by_city = {"Down": [12] * 3 + [13], "Up": [12] * 13 + [13] * 7}
    users = [
        user(f"{city}{i}", city, city=city, forms=[form(phq)])
        for city in scores_by_city
        for i, phq in enumerate(scores_by_city[city])
    ]
    assert collect_by_key(
        reports.city_summary(make_cohort(spark, users).people), "ubs_city", "phq_mean"
    ) == {"Down": 12.2, "Up": 12.4}


def test_cohort_and_roster_exclude_different_accounts(spark):
    users = [user("flagged", isTestUser=True), user("test city", city="Teste")]
    journeys = [journey("flagged"), journey("test city")]
    patients = roster.web_roster(
        documents(spark, *users), documents(spark, *journeys), COHORT_CUTOFF
    )
    assert collect_sorted_rows(
        make_cohort(spark, users, journeys).people, "user_id"
    ) == [("flagged",)]
    assert collect_sorted_rows(patients, "patient_id", "completou_form_app") == [
        ("test city", "Não")
    ]
