"""Check coverage, progress, follow-up and profile tables against hand-computed values. All users are synthetic."""

from caretrail.operators import skew
from caretrail.plans.cohort import queries as cohort
from caretrail.plans.engagement import queries as engagement
from caretrail.plans.marts import queries as marts
from caretrail.plans.quality import queries as quality
from caretrail.plans.reports import queries as reports
from tests.support import (
    at,
    journey,
    collect_by_key,
    collect_sorted_rows,
    session,
    user,
    write_source,
)


def test_inactivity_alert_starts_on_eighth_idle_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 1)
    source = write_source(
        tmp_path,
        users_raw_latest=[user("a")],
        journeys_raw_latest=[
            journey("a", "SEVEN", "2026-04-19T00:00"),
            journey("a", "EIGHT", "2026-04-18T23:59"),
            journey("a", "UNDATED"),
            journey("a", "OFF", "2026-04-28", enabled=False),
            journey("a", "FINISHED", "2026-01-01", enabled=False, isCompleted=True),
            journey("a", "UNCLEAR", "2026-01-01", enabled=None),
            journey("stranger", "GAD", "2026-01-01"),
        ],
    )
    assert collect_by_key(
        engagement.engagement_alerts(spark, source),
        "journey_id",
        "alert_type",
        "idle_days",
    ) == {
        "EIGHT": ("INACTIVITY", 8),
        "UNDATED": ("INACTIVITY", 25),
        "OFF": ("ABANDONED", -2),
    }


def test_weeks_start_on_sunday_and_access_lag_can_be_negative(spark, tmp_path):
    source = write_source(
        tmp_path,
        users_raw_latest=[
            user("a", created="2026-01-03T23:59"),
            user("b", created="2026-01-04"),
        ],
        journeys_raw_latest=[
            journey("a", "GAD", "2026-01-04T00:01"),
            journey("a", "DEPRESSION", "2025-12-31"),
        ],
    )
    assert set(collect_sorted_rows(engagement.signup_to_access_lag(spark, source))) == {
        ("a", "GAD", 0, 1, 1),
        ("a", "DEPRESSION", 0, 52, -3),
        ("b", None, 1, None, None),
    }


def test_city_coverage_includes_only_units_with_target_population(spark, tmp_path):
    targets = {"u1": 2, "u2": 0, "unopened": 10}
    source = write_source(
        tmp_path,
        users_raw_latest=[
            user("a"),
            user("b"),
            user("c"),
            user("d", "u2"),
            user("e", "u3", city="Serra"),
        ],
        unit_population=[
            {"health_unit_key": key, "target_population": size}
            for key, size in targets.items()
        ],
    )
    coverage_df = engagement.population_coverage(spark, source)
    assert set(
        collect_sorted_rows(
            coverage_df,
            "scope",
            "health_unit_key",
            "participants",
            "target_population",
            "coverage_pct",
        )
    ) == {
        ("UNIT", "u1", 3, 2, 150.0),
        ("UNIT", "u2", 1, None, None),
        ("UNIT", "u3", 1, None, None),
        ("UNIT", "unopened", 0, 10, 0.0),
        ("CITY", None, 3, 2, 150.0),
        ("CITY", None, 0, None, None),
        ("CITY", None, 0, 10, 0.0),
    }


def test_journey_progress_counts_distinct_session_numbers(spark, tmp_path):
    source = write_source(
        tmp_path,
        users_raw_latest=[user("a"), user("b")],
        journeys_raw_latest=[
            journey("a"),
            journey("b", enabled=False),
            journey("stranger"),
        ],
        sessions_raw_latest=[
            session("a", 1, True),
            session("a", 1, True, name="repeated"),
            session("a", 4, True),
            session("a", 5),
            session("a", None, True),
        ],
    )
    progress_df = engagement.unit_journey_progress(spark, source)
    measures = (
        "journeys",
        "active_journeys",
        "abandoned_journeys",
        "mean_completed_sessions",
    )
    assert collect_sorted_rows(progress_df, *measures) == [(2, 1, 1, 1.0)]
    assert collect_sorted_rows(cohort.session_progress(spark, source)) == [
        ("a", 4, 3, 75.0),
        ("b", 1, 0, 0.0),
    ]
    assert collect_sorted_rows(quality.session_profile(spark, source)) == [
        ("GAD", 5, 1, 3, 4, 2.0, 1)
    ]


def test_unit_in_two_cities_counts_once_per_city_and_once_globally(spark, tmp_path):
    source = write_source(
        tmp_path,
        users_raw_latest=[
            user("a", city="Lagoa"),
            user("b", city="Serra"),
            user("c", "u2", city="Lagoa"),
        ],
        journeys_raw_latest=[
            journey("a", accessed="2020-01-01"),
            journey("c", enabled=False),
        ],
    )
    assert collect_sorted_rows(marts.scope_active_units(spark, source)) == [
        ("CITY", "Lagoa", 1, 2, 50.0),
        ("CITY", "Serra", 1, 1, 100.0),
        ("GLOBAL", "GLOBAL", 1, 2, 50.0),
    ]


def test_journey_count_ranking_breaks_ties_by_participant_id(spark, tmp_path):
    tied_journeys = [
        journey(f"p{i:02d}", name) for i in range(21) for name in ("GAD", "DEPRESSION")
    ]
    top_user_journeys = [
        journey("z", "GAD"),
        journey("z", "DEPRESSION"),
        journey("z", "AGAIN", type=" gad "),
    ]
    source = write_source(
        tmp_path, journeys_raw_latest=[*tied_journeys, *top_user_journeys, journey("a")]
    )
    top_rows = quality.top_multi_journey(spark, source).collect()
    assert top_rows == [("z", 3), *((f"p{i:02d}", 2) for i in range(19))]
    assert collect_sorted_rows(
        quality.journey_type_profile(spark, source), "n", "n_participants"
    ) == [(22, 22), (24, 23)]


def test_excluded_cities_are_trimmed_and_preserve_case(spark, tmp_path):
    cities = ["Teste", " Teste ", "teste", "Fake City", "Testemunha"]
    users = [user(f"p{i}", city=city) for i, city in enumerate(cities)]
    excluded_df = quality.excluded_test_cities(
        spark, write_source(tmp_path, users_raw_latest=users)
    )
    assert [row.city_in_raw for row in excluded_df.collect()] == [
        "Fake City",
        "Teste",
        "teste",
    ]


def test_users_without_unit_are_reported_by_utc_month_and_excluded_from_gender_report(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        users_raw_latest=[
            user("a", gender=" f "),
            user("b", gender="M"),
            user("c", gender="woman"),
            user("d", None, created="2026-02-28T23:59"),
            user("e", None, created="2026-03-01T00:00"),
            user("f", None, created="2026-03-15"),
        ],
    )
    assert collect_sorted_rows(reports.gender_distribution(spark, source)) == [
        ("Feminino", 1),
        ("Masculino", 1),
        ("Outro", 1),
    ]
    signup_range = (at("2026-02-28T23:59"), at("2026-03-15"))
    assert collect_sorted_rows(reports.non_adherent_monthly(spark, source)) == [
        ("2026-02", 1, *signup_range),
        ("2026-03", 2, *signup_range),
    ]
