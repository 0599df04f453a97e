"""Test edge cases in the curated tables using synthetic documents."""

import json

from caretrail.operators import curation
from tests.support import (
    document,
    documents,
    form,
    journey,
    collect_by_key,
    collect_sorted_rows,
    session,
    user,
)


def test_city_filter_drops_test_cities_and_keeps_null_cities(spark):
    users = documents(
        spark,
        user("test", city=" teste "),
        user("unknown", city=None),
        user("real"),
        user(" "),
    )
    assert collect_by_key(
        curation.cur_participant(users), "participant_master_id", "is_test_record"
    ) == {"unknown": None, "real": False}


def test_participant_with_malformed_payload_is_retained(spark):
    participant = curation.cur_participant(
        documents(spark, document("users/a", '{"gender": "F", "ri'))
    )
    assert collect_sorted_rows(
        participant, "gender", "risk", "health_unit_key", "record_quality_flag"
    ) == [("NAO_INFORMADO", "NAO_CLASSIFICADO", "UNK_UHS", "WARN")]


def test_curated_tables_exclude_pii(spark):
    users = documents(
        spark,
        user(
            "a",
            name="PRIVATE",
            email="PRIVATE",
            cpf="PRIVATE",
            phone="PRIVATE",
            forms=[form(3, 4)],
        ),
    )
    journeys = documents(spark, journey("a", score=1))
    tables = [curation.cur_participant(users), curation.cur_health_unit(users)]
    tables += [
        curation.cur_score_v1(users, journeys),
        curation.cur_score_d2(users, journeys),
    ]
    assert "PRIVATE" not in str([collect_sorted_rows(table) for table in tables])


def test_health_units_are_deduplicated_before_title_casing(spark):
    cities = ["lagoa", "LAGOA", " lagoa\t"]
    users = documents(
        spark,
        *(user(f"a{city}", city=city) for city in cities),
        user("b", unit_name=None),
        user("c", unit_name=" "),
    )
    assert (
        collect_sorted_rows(curation.cur_health_unit(users), "ubs_name", "ubs_city")
        == [("CENTRO", "Lagoa")] * 2 + [("NI", "Lagoa")] * 2
    )


def test_journey_participant_id_falls_back_to_path_only_without_path_params(spark):
    journeys = documents(
        spark,
        journey("from-path"),
        journey("overruled")
        | {"path_params": json.dumps({"userId": "from-parameters"})},
        journey("dropped") | {"path_params": "{}"},
    )
    assert collect_sorted_rows(
        curation.cur_journey(journeys), "participant_master_id"
    ) == [("from-parameters",), ("from-path",)]
    assert curation.cur_journey(journeys.drop("path_params")).count() == 3


def test_session_statuses(spark):
    cases = {
        "NOT_STARTED": (1, False),
        "IN_PROGRESS": ("02", 1),
        "UNKNOWN": ("x", False),
        "COMPLETED": ("x", " True"),
    }
    sessions = documents(
        spark, *(session("a", *fields, name=status) for status, fields in cases.items())
    )
    assert collect_by_key(
        curation.cur_session(sessions), "session_document_id", "session_status"
    ) == {status: status for status in cases}


def test_score_v1_and_d2_handle_missing_values_differently(spark):
    users = documents(
        spark,
        user("empty", forms=[form()]),
        user("zero", forms=[form(phq=0, gad="n/a", date=None)]),
    )
    journeys = documents(spark, journey("zero", score="bad"), journey("zero", "PHQ"))
    assert collect_sorted_rows(
        curation.cur_score_v1(users, journeys),
        "score_type",
        "score_value",
        "score_quality_flag",
    ) == [
        ("GAD_JOURNEY", None, "FAIL"),
        ("PHQ", 0.0, "WARN"),
    ]
    assert collect_sorted_rows(
        curation.cur_score_d2(users, journeys),
        "participant_id",
        "instrument",
        "score_total",
    ) == [
        ("empty", "GAD", None),
        ("empty", "PHQ", None),
        ("zero", "GAD", None),
        ("zero", "GAD_JOURNEY", None),
        ("zero", "PHQ", 0.0),
    ]
