"""Tests for PII segregation, account linkage and fuzzy matching of spellings. All PII is synthetic."""

import pytest

from caretrail.operators import matching
from caretrail.plans.privacy.queries import pii_segregation, small_cell_export
from caretrail.sources.store import TableStore
from tests.support import (
    documents,
    collect_by_key,
    collect_sorted_rows,
    user,
    write_source,
)


def test_presence_flags_match_non_null_values_in_restricted_tables(
    spark, awkward, tmp_path
):
    analytic_df = pii_segregation(
        spark, awkward, str(tmp_path / "analytic"), str(tmp_path / "restricted")
    )
    restricted_store = TableStore(spark, str(tmp_path / "restricted"))
    for table, fields in (
        ("participant_identity", ["name", "cpf", "birth_date"]),
        ("participant_contact", ["email", "phone"]),
    ):
        presence_flags = {
            key: tuple(value is not None for value in values)
            for key, values in collect_by_key(
                restricted_store.read(table), "surrogate_key", *fields
            ).items()
        }
        assert presence_flags == collect_by_key(
            analytic_df, "surrogate_key", *(f"has_{field}" for field in fields)
        )
    assert TableStore(spark, str(tmp_path / "analytic")).names() == ["participant_keys"]


def test_deleted_user_is_removed_from_restricted_tables(spark, tmp_path):
    # The names are synthetic.
    all_users = [user("a", name="Ana Teste"), user("b", name="Bia Teste")]
    for run, users in enumerate([all_users, all_users[:1]]):
        source = write_source(tmp_path / f"source{run}", users_raw_latest=users)
        pii_segregation(
            spark, source, str(tmp_path / "analytic"), str(tmp_path / "restricted")
        )
    identities_df = spark.read.parquet(
        str(tmp_path / "restricted" / "participant_identity")
    )
    assert [row.name for row in identities_df.collect()] == ["Ana Teste"]


def test_surrogate_keys_depend_only_on_id_and_secret(spark, tmp_path):
    def generate_keys(source_name: str, users: list[dict], secret: str) -> dict:
        source = write_source(tmp_path / source_name, users_raw_latest=users)
        return collect_by_key(
            pii_segregation(spark, source, secret=secret),
            "participant_master_id",
            "surrogate_key",
        )

    initial_keys = generate_keys(
        "first", [user("a", email="one@example.org")], "made-up secret"
    )
    assert (
        generate_keys(
            "second", [user("b"), user("a", email="two@example.org")], "made-up secret"
        )["a"]
        == initial_keys["a"]
    )
    assert generate_keys("third", [user("a")], "another")["a"] != initial_keys["a"]


def test_rejects_restricted_path_inside_analytic_directory(spark, empty, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        pii_segregation(spark, empty, str(tmp_path), str(tmp_path / "restricted"))


def test_cell_at_minimum_size_is_not_suppressed(spark, tmp_path):
    source = write_source(
        tmp_path, users_raw_latest=[user("a"), user("b"), user("c", gender="M")]
    )
    cells_df = small_cell_export(spark, source, min_cell_size=2)
    assert collect_by_key(cells_df, "gender_label", "participants", "suppressed") == {
        "Feminino": (2, False),
        "Masculino": (None, True),
    }


def test_accounts_link_on_same_identifier_type_and_only_through_participants(spark):
    users_df = documents(
        spark,
        user("a", email=" Same@example.org"),
        user("b", email="same@example.org", cpf="123.456"),
        user("c", cpf="123456", phone="12"),
        user("test account", city="Teste", phone="12", email="bridge@example.org"),
        user("d", email="bridge@example.org", phone="123456", cpf="000"),
        user("e", cpf="0-00", email=" "),
    )
    assert collect_sorted_rows(matching.duplicate_account_clusters(users_df)) == [
        *((account, "a", 3) for account in "abc"),
        *((account, account, 1) for account in "de"),
    ]


def test_fuzzy_match_allows_one_edit_except_for_transpositions_and_short_names(spark):
    cities = [
        "Jaguariúna",
        "Jaguariúna",
        "JAGUARIUNA",
        "jaguarina",
        "jaguarinaa",
        "Jagauriúna",
        "Itu",
        "ITÚ",
        "Itá",
        "Lagoa",
        "Lagoas",
    ]
    users_df = documents(
        spark, *(user(f"p{i}", city=city) for i, city in enumerate(cities))
    )
    assert collect_by_key(
        matching.territory_spelling_dictionary(users_df), "spelling", "canonical_city"
    ) == {
        **dict.fromkeys(cities[:5], "Jaguariúna"),
        **dict.fromkeys(["Itu", "ITÚ"], "ITÚ"),
        **{city: city for city in ("Jagauriúna", "Itá", "Lagoa", "Lagoas")},
    }
