"""Raw document jobs: ingestion, latest state, and individual field extraction and cleaning steps."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from caretrail.functions import paths, payload
from caretrail.functions.times import utc_date
from caretrail.functions.vocabularies import UNKNOWN_UNIT, UNKNOWN_UNIT_NAME
from caretrail.operators import changelog, curation, exclusions, flatten
from caretrail.operators.inventory import payload_inventory
from caretrail.operators.reshape import union_with_label
from caretrail.operators.roster import BASELINE_VARIABLES
from caretrail.plans.inputs import read_all_changes
from caretrail.settings import AS_OF
from caretrail.sources import deliveries
from caretrail.sources.documents import (
    LOGGED_COLLECTIONS,
    STORED_COLLECTIONS,
    read_documents,
    read_stored,
)
from caretrail.sources.payloads import SESSION, USER
from caretrail.sources.store import TableStore
from caretrail.sources.tables import read_snapshot
from caretrail.sources.workspace import new_output_path, run_concurrently

# Default fields to flatten: one user field of each type.
SAMPLE_FIELDS = {
    "source_text": USER["source_text"],
    "source_name": USER["source_name"],
    "city": USER["city"],
    "first_score": payload.number("forms[0].scores[0].score"),
    "is_test_user": payload.boolean("isTestUser"),
    "created_at": USER["created_at"],
    "created_at_precise": USER["created_at_precise"],
    "organization_json": USER["organization_json"],
}

# Nested objects and arrays in a user document.
SUBDOCUMENTS = {
    **{
        f"{path}_json": payload.json_object(path)
        for path in ("organization", "source", "whatsapp")
    },
    **{f"{path}_json": payload.json_array(path) for path in ("forms", "baseline")},
}


def scan_raw_documents(spark: SparkSession, source: str) -> DataFrame:
    """Profile the eight raw tables: row and document counts, duplicates, malformed records and time range."""
    table_names = [f"{name}_raw_latest" for name in STORED_COLLECTIONS] + [
        f"{name}_raw_changelog" for name in LOGGED_COLLECTIONS
    ]
    tables = run_concurrently(
        spark,
        lambda name: read_documents(spark, f"{source}/{name}.parquet"),
        table_names,
    )
    return changelog.build_ingestion_report(dict(zip(table_names, tables, strict=True)))


def payload_schema_inventory(
    spark: SparkSession, source: str, collections: Sequence[str] = LOGGED_COLLECTIONS
) -> DataFrame:
    """List every path in the stored and changelog payloads with its types, coverage and first and last occurrence."""
    changes = {name: read_all_changes(spark, source, name) for name in collections}
    return payload_inventory(union_with_label("collection", changes))


def changelog_latest(
    spark: SparkSession, source: str, collections: Sequence[str] = LOGGED_COLLECTIONS
) -> DataFrame:
    """Return the latest state of each document using only the changelogs, excluding deleted documents."""
    logs = {
        name: read_documents(spark, f"{source}/{name}_raw_changelog.parquet")
        for name in collections
    }
    return union_with_label(
        "collection",
        {name: changelog.changelog_latest(log) for name, log in logs.items()},
    )


def flat_snapshot_load(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    file_format: str = "parquet",
) -> DataFrame:
    """The retired flat export (``flat_snapshot.parquet`` or ``.csv``), typed and without personal columns."""
    return curation.parse_snapshot(
        read_snapshot(spark, f"{source}/flat_snapshot.{file_format}", file_format),
        as_of,
    )


def ingest_csv_deliveries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest new CSV files under ``source`` into ``target`` and return the raw table with its lineage."""
    store = TableStore(spark, target or new_output_path(spark, "raw"))
    deliveries.ingest_deliveries(source, store)
    return store.read(deliveries.RAW_DELIVERIES_TABLE)


def flatten_documents(
    spark: SparkSession,
    source: str,
    fields: Mapping[str, payload.Field | tuple[str, str]] = SAMPLE_FIELDS,
    collection: str = "users",
) -> DataFrame:
    """Flatten a collection's payloads into typed columns using the given paths and types."""
    return flatten.flatten_documents(
        read_stored(spark, source, collection), fields
    ).select("document_id", *fields)


def extract_subdocuments(spark: SparkSession, source: str) -> DataFrame:
    """Extract the nested objects and arrays of each user document as JSON strings."""
    return flatten_documents(spark, source, SUBDOCUMENTS)


def lookup_in_array(spark: SparkSession, source: str) -> DataFrame:
    """Look up each user's screening scores and baseline answers in their arrays by key."""
    users = flatten.with_fields(
        read_stored(spark, source, "users"),
        USER,
        "screening_scores",
        "baseline_answers",
    )
    score_keys = {"phq_score": "PHQ", "gad_score": "GAD"}
    answer_keys = {name: name for name in BASELINE_VARIABLES}
    users_with_scores = flatten.lookup_in_array(
        users, "screening_scores", "type", "score", score_keys
    )
    return flatten.lookup_in_array(
        users_with_scores, "baseline_answers", "variable", "value", answer_keys
    ).select("document_id", *score_keys, *answer_keys)


def cast_lenient(spark: SparkSession, source: str) -> DataFrame:
    """Cast the flat snapshot's string columns to their target types; invalid values become null."""
    column_types = {
        "first_form_ts": "integer",
        "last_access_seconds": "integer",
        "session_number": "number",
        "enabled": "boolean",
        "is_completed": "boolean",
    }
    snapshot = read_snapshot(spark, f"{source}/flat_snapshot.parquet")
    return flatten.cast_lenient(
        snapshot.select("user_id", "journey_id", *column_types), column_types
    )


def decode_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Parse each user's sign-up time with both the curation and roster rules, adding its date and epoch seconds."""
    return flatten.with_fields(
        read_stored(spark, source, "users"), USER, "created_at", "created_at_precise"
    ).select(
        "document_id",
        "created_at",
        "created_at_precise",
        utc_date("created_at_precise").alias("signup_date"),
        unix_seconds("created_at_precise").alias("signup_seconds"),
    )


def owner_from_path(spark: SparkSession, source: str) -> DataFrame:
    """Extract the user id from each journey document's path with both the score table and roster patterns."""
    return read_stored(spark, source, "journeys").select(
        "document_name",
        paths.extract_user_id("document_name", paths.SCORE_USER_ID_PATTERN).alias(
            "score_owner"
        ),
        paths.extract_user_id("document_name", paths.ROSTER_USER_ID_PATTERN).alias(
            "roster_owner"
        ),
    )


def normalize_text(spark: SparkSession, source: str) -> DataFrame:
    """Normalize each user's unit id, unit name and city: trim, apply case rules and fill blanks with sentinels."""
    rules = {
        "org_id": ("keep", UNKNOWN_UNIT),
        "org_name": ("upper", UNKNOWN_UNIT_NAME),
        "city": ("title", "UNK"),
    }
    users = flatten.with_fields(read_stored(spark, source, "users"), USER, *rules)
    return flatten.normalize_text(users.select("document_id", *rules), rules)


def filter_valid_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return session documents that have the document id and user id required for curation."""
    sessions = flatten.with_fields(
        read_stored(spark, source, "sessions"), SESSION, "owner_param"
    )
    valid_sessions = exclusions.filter_valid_keys(sessions, ["owner_param"])
    return valid_sessions.select(
        "document_name", "document_id", col("owner_param").alias("owner")
    )


def filter_test_city(spark: SparkSession, source: str) -> DataFrame:
    """Filter out users in test cities. Users without a city are kept, with a null flag."""
    return exclusions.filter_test_city(read_stored(spark, source, "users")).select(
        "document_id", "city", "is_test_record"
    )


def filter_raw_flags(spark: SparkSession, source: str) -> DataFrame:
    """Filter out users flagged as test or invalid in the raw payload."""
    return exclusions.filter_raw_flags(read_stored(spark, source, "users")).select(
        "document_name", "document_id"
    )


def flag_suspect_records(spark: SparkSession, source: str) -> DataFrame:
    """Return every user with a flag per exclusion rule, to show where the rules disagree."""
    return exclusions.flag_suspect_records(read_stored(spark, source, "users")).select(
        "document_id",
        "is_test_record",
        "passes_raw_flags",
        "test_invalid_flag",
        "test_invalid_flag_wide",
    )
