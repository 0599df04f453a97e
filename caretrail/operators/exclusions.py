"""Exclusion rules for test accounts, invalid keys and pilot sign-ups.

The rules differ by consumer: curation drops only test cities, the rosters filter on account
flags, and the audits use broader criteria. ``flag_suspect_records`` adds a flag for each rule.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, when

from caretrail.functions.casts import to_boolean
from caretrail.functions.text import is_filled, is_true_string, strip, upper_label
from caretrail.functions.times import instant
from caretrail.operators.flatten import with_fields
from caretrail.sources.payloads import USER

# City names used by testers, and substrings that mark a city as suspect.
TEST_CITIES = ("FAKE CITY", "TEST", "TESTE", "TESTCITY", "TESTE CITY")
SUSPECT_CITY_WORDS = ("test", "fake", "load", "carga", "break", "quebra")

# Title-cased city names excluded from reports and the flat snapshot.
UNREPORTED_CITIES = ("Fake City", "N/A", "")

ACCOUNT_FLAG_FIELDS = ("test_user_text", "test_text", "invalid_text")
SUSPECT_FIELDS = ("city", *ACCOUNT_FLAG_FIELDS, "test_environment_text")


def is_test_city() -> Column:
    """Return whether the user's city is a test city, or null if it is blank."""
    return when(is_filled("city"), upper_label("city").isin(*TEST_CITIES))


def passes_raw_flags() -> Column:
    """Return whether the account is flagged as neither test nor invalid. Never null."""
    is_test = to_boolean(col("test_user_text")).eqNullSafe(True) | to_boolean(
        col("test_text")
    ).eqNullSafe(True)
    return ~is_test & (coalesce("invalid_text", lit("false")) == "false")


def is_participant() -> Column:
    """Return whether a user document belongs in the curated layer. Never null."""
    return is_filled("document_id") & ~is_test_city().eqNullSafe(True)


def filter_valid_keys(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep documents with a non-null id and non-blank ``keys``. Values are not trimmed."""
    is_valid = col("document_id").isNotNull()
    for key in keys:
        is_valid &= is_filled(key)
    return documents.filter(is_valid)


def filter_test_city(users: DataFrame) -> DataFrame:
    """Drop users in test cities. Users without a city are kept, with a null ``is_test_record``."""
    flagged = with_fields(users, USER, "city").withColumn(
        "is_test_record", is_test_city()
    )
    return flagged.filter(~col("is_test_record").eqNullSafe(True))


def filter_raw_flags(users: DataFrame) -> DataFrame:
    """Drop accounts flagged as test or invalid."""
    return with_fields(users, USER, *ACCOUNT_FLAG_FIELDS).filter(passes_raw_flags())


def filter_cohort_cutoff(
    df: DataFrame, cutoff: datetime, signup_col: str = "created_at"
) -> DataFrame:
    """Keep sign-ups at or after the cutoff. Rows with a null timestamp are dropped."""
    return df.filter(col(signup_col) >= instant(cutoff))


def flag_suspect_records(users: DataFrame) -> DataFrame:
    """Add a flag column for each exclusion rule without dropping any rows."""
    has_suspect_city = (
        lower("city").rlike("|".join(SUSPECT_CITY_WORDS)).eqNullSafe(True)
    )
    is_flagged = (
        is_true_string("test_user_text")
        | is_true_string("invalid_text")
        | is_true_string("test_environment_text")
    )
    is_suspect = is_flagged | has_suspect_city
    return with_fields(users, USER, *SUSPECT_FIELDS).withColumns(
        {
            "is_test_record": is_test_city(),
            "passes_raw_flags": passes_raw_flags(),
            "test_invalid_flag": is_suspect,
            "test_invalid_flag_wide": is_suspect | is_true_string("test_text"),
        }
    )


def excluded_test_cities(users: DataFrame) -> DataFrame:
    """Return the distinct raw city values that curation excludes."""
    excluded_users = with_fields(users, USER, "city").filter(is_test_city())
    raw_cities = excluded_users.select(strip("city").alias("city_in_raw")).distinct()
    return raw_cities.withColumn("status", lit("ausente_no_curado")).orderBy(
        "city_in_raw"
    )
