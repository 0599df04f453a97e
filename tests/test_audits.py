"""Tests that each audit check passes on valid tables and fails on deliberately corrupted ones."""

import pytest
from pyspark.sql.functions import lit

from caretrail.operators import audits
from caretrail.operators.cohort import Cohort, split_domains
from caretrail.operators.layer import MARTS, CuratedLayer
from caretrail.plans.quality.queries import reconcile_marts
from caretrail.settings import AS_OF, COHORT_CUTOFF
from caretrail.sources.workspace import materialize
from tests.support import (
    at,
    form,
    journey,
    make_curated_layer,
    collect_sorted_rows,
    session,
    user,
    write_source,
)

UNIT_MART, PROJECT_MART, EXPORT = MARTS


def failed(checks_df) -> set[str]:
    return {
        name
        for name, passed in collect_sorted_rows(checks_df, "check_name", "passed")
        if not passed
    }


@pytest.fixture(scope="module")
def layer(spark):
    users = [
        user("a", forms=[form(5, 5)]),
        user("b", unit="u2", city="Serra"),
        user("c", unit=None),
    ]
    lazy_layer = make_curated_layer(
        spark, users, [journey("a")], [session("a", 1), session("a", 2)]
    )
    return CuratedLayer(lambda name: materialize(lazy_layer.table(name)))


@pytest.fixture(scope="module")
def marts(layer):
    return {name: materialize(mart) for name, mart in layer.marts(AS_OF).items()}


@pytest.fixture(scope="module")
def cohort(layer):
    return materialize(Cohort(layer, COHORT_CUTOFF).rows)


@pytest.mark.parametrize(
    ("name", "damage", "expected"),
    [
        (UNIT_MART, lambda mart: mart, set()),
        (
            UNIT_MART,
            lambda mart: mart.limit(1).withColumns(
                {"active_participants_ubs": lit(9), "gad7_score_avg_ubs": lit(22.0)}
            ),
            {"A1", "A2", "A3"},
        ),
        (
            PROJECT_MART,
            lambda mart: mart.filter("management_scope_key = 'Serra'").withColumn(
                "active_ubs_percent", lit(101.0)
            ),
            {"A4", "A5", "A6", "A7"},
        ),
        (
            EXPORT,
            lambda mart: mart.filter("scope_level != 'GLOBAL'"),
            {"A8", "A9", "A10"},
        ),
    ],
)
def test_reconciliation_detects_corrupted_mart(layer, marts, name, damage, expected):
    assert (
        failed(audits.reconcile_marts(marts | {name: damage(marts[name])}, layer))
        == expected
    )


def test_strict_reconciliation_raises_when_unit_spans_two_cities(spark, tmp_path):
    source = write_source(
        tmp_path, users_raw_latest=[user("a"), user("b", city="Serra")]
    )
    with pytest.raises(audits.AuditFailedError, match="A6: observed 4, expected 2"):
        reconcile_marts(spark, source, strict=True)


def test_domain_checks_detect_invalid_split(cohort):
    valid_domains = split_domains(cohort)

    def get_failed_checks(cutoff=COHORT_CUTOFF, **overrides):
        return failed(
            audits.check_domains(cohort, valid_domains._replace(**overrides), cutoff)
        )

    assert get_failed_checks() == set()
    assert get_failed_checks(cutoff=at("2026-03-01")) == {"before_cutoff"}
    assert get_failed_checks(adherent=cohort) == {
        "adherent_status",
        "both_sides",
        "rows_add_up",
    }
    assert get_failed_checks(non_adherent=cohort) == {
        "non_adherent_status",
        "both_sides",
        "rows_add_up",
        "users_add_up",
    }
    assert get_failed_checks(
        adherent=valid_domains.adherent.filter("user_id = 'a'")
    ) == {"people_outside", "rows_add_up"}


def test_missing_columns_raise_and_sensitive_columns_warn(cohort):
    domains = split_domains(cohort)
    with pytest.warns(UserWarning, match="sensitive_columns"):
        audits.raise_on_failed_checks(
            audits.check_domains(
                cohort.withColumn("CPF", lit("")), domains, COHORT_CUTOFF
            )
        )
    with pytest.raises(audits.AuditFailedError, match="missing_columns: observed 2"):
        audits.raise_on_failed_checks(
            audits.check_domains(
                cohort.drop("user_id", "protocol_status"), domains, COHORT_CUTOFF
            )
        )
