"""Tests for PII leak detection. All names, addresses and numbers in this file are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from caretrail.operators import leaks
from caretrail.plans.privacy.queries import pii_leak_audit
from caretrail.sources.exports import ExportFolder
from caretrail.sources.tables import create_literal_df
from tests.support import (
    documents,
    collect_by_key,
    collect_sorted_rows,
    user,
    write_source,
)

ACCOUNTS = [
    user("a", name="Ana de Teste", cpf="123.456.789-00", phone="(11) 5550-0001"),
    user("b", name="João Prova", cpf="000.000.000-00", phone="5550001"),
    user("", name="Solo"),
]


def with_check_digits(digits: str) -> str:
    for _ in range(2):
        remainder = (
            sum(
                int(digit) * weight for digit, weight in zip(digits[::-1], range(2, 12))
            )
            % 11
        )
        digits += str(0 if remainder < 2 else 11 - remainder)
    return digits


def test_cpf_detection_requires_valid_check_digits(spark):
    rng = random.Random(5)
    valid_cpfs = [with_check_digits(f"{rng.randrange(10**9):09d}") for _ in range(60)]
    expected = {
        cpf[:9] + f"{suffix:02d}": int(cpf[9:]) == suffix
        for cpf in valid_cpfs
        for suffix in range(100)
    }
    expected |= {
        "nº 123.456.789-09.": True,
        "912345678909": False,
        "111.111.111-11": False,
    }
    expected |= {"write to x@a-b.example": True, "ana***@a.example": False, "": False}
    df = create_literal_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(df.select("text", leaks.contains_pii(col("text"))).collect()) == expected
    )


def test_export_rejects_pii_in_non_pii_columns_only_with_value_inspection(
    spark, tmp_path
):
    tables = {
        "as_text": create_literal_df(
            spark,
            [("a", "ok"), ("b", "see 123.456.789-09")],
            "unit string, `a.note` string",
        ),
        "as_number": create_literal_df(spark, [(12345678909,)], "code long"),
        "wrong_digits": create_literal_df(
            spark, [("123.456.789-00", 0.5)], "note string, share double"
        ),
    }
    assert {
        attempt.status
        for attempt in ExportFolder(spark, str(tmp_path / "plain")).offer(tables)
    } == {"WRITTEN"}
    pattern_exporter = ExportFolder(
        spark, str(tmp_path), inspect=leaks.suspicious_columns
    )
    pattern_exporter.offer(tables)
    assert collect_by_key(
        pattern_exporter.audit_trail(), "export_name", "status", "blocked_columns"
    ) == {
        "as_text": ("REFUSED", "a.note"),
        "as_number": ("REFUSED", "code"),
        "wrong_digits": ("WRITTEN", None),
    }
    assert not list(tmp_path.glob("as_*")) + list(tmp_path.glob("_staging/*/as_*"))

    known_pii_exporter = ExportFolder(
        spark,
        str(tmp_path),
        inspect=leaks.KnownPiiValues(documents(spark, *ACCOUNTS)).leaking_columns,
    )
    assert (
        known_pii_exporter.offer({"a_users_own": tables["wrong_digits"]})[
            0
        ].blocked_columns
        == "note"
    )


def test_detects_known_pii_regardless_of_formatting(spark, tmp_path):
    matches = [
        '{"who": "ANA_de-teste", "n": 12345678900}',
        *["joão prova, joão prova"] * 2,
        "11 5550 0001 x@y.z",
    ]
    non_matches = [
        "Ana de",
        "Joao Prova",
        "Solo 00000000000",
        "5550001; 9 123.456.789-00",
    ]
    rows = [
        (*texts, None, 12345678900) for texts in zip(matches, non_matches, strict=True)
    ]
    df = create_literal_df(
        spark, rows, "found string, missed string, unset string, n long"
    )
    source = write_source(tmp_path / "source", users_raw_latest=ACCOUNTS)
    audit_df = pii_leak_audit(
        spark, source, str(tmp_path), tables={"t": df, "numbers": df.select("n")}
    )
    assert collect_sorted_rows(audit_df) == [
        ("t", "found", 4, 1, 1, 1, 3, False),
        ("t", "missed", 4, 0, 0, 0, 0, True),
        ("t", "unset", 0, 0, 0, 0, 0, True),
    ]
    assert spark.read.parquet(str(tmp_path / "pii_leak_audit")).count() == 3


@pytest.mark.parametrize(
    ("tables", "failing"), [("sample", {"email", "json_data_user"}), ("empty", set())]
)
def test_only_flat_snapshot_leaks_pii(spark, request, tables, failing):
    audit_rows = pii_leak_audit(spark, request.getfixturevalue(tables)).collect()
    assert len({row.table_name for row in audit_rows}) == 14
    assert {row[:2] for row in audit_rows if not row.passed} == {
        ("flat_snapshot", column) for column in failing
    }
