"""The curated layer: typed tables with controlled vocabularies and no personal data.

Each function accepts raw documents or documents with the required fields already parsed. ``keep``
lists additional columns or declared payload fields to pass through. User ids are assumed to be
unique; after a merge, deduplicate them with ``changelog.deduplicate_users_by_id``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from caretrail.functions import vocabularies
from caretrail.functions.casts import to_boolean, to_number, to_whole_number
from caretrail.functions.paths import SCORE_USER_ID_PATTERN, extract_user_id
from caretrail.functions.payload import first_match
from caretrail.functions.text import (
    fill_blank,
    is_filled,
    is_true_string,
    strip,
    title_label,
    upper_label,
)
from caretrail.functions.times import age_in_years, in_utc, utc_date
from caretrail.functions.vocabularies import INSTRUMENTS, UNKNOWN_UNIT, unit_key
from caretrail.operators.exclusions import (
    UNREPORTED_CITIES,
    filter_test_city,
    filter_valid_keys,
    is_test_city,
)
from caretrail.operators.flatten import normalize_text, with_fields
from caretrail.operators.reshape import explode_rows
from caretrail.sources.payloads import JOURNEY, SESSION, USER

PARTICIPANT = "participant_master_id"
UNIT = "health_unit_key"
JOURNEY_KEY = [PARTICIPANT, "journey_id"]

PARTICIPANT_FIELDS = (
    "source_user_id",
    "gender_text",
    "risk_text",
    "group_text",
    "source_text",
    "created_at",
    "org_id",
    "city",
)
UNIT_FIELDS = ("org_id", "org_name", "city")
SCREENING_FIELDS = ("screened_at", "screening_scores")
JOURNEY_FIELDS = (
    "owner_param",
    "type_text",
    "enabled_text",
    "last_session_number",
    "last_access",
    "score_text",
)
SESSION_FIELDS = (
    "owner_param",
    "journey_param",
    "session_number",
    "session_name",
    "completed_text",
)


def select_participant_documents(users: DataFrame, *fields: str) -> DataFrame:
    """Return user documents that qualify as participants, adding the participant id, unit key and ``fields``."""
    documents = filter_test_city(
        with_fields(
            filter_valid_keys(users, ["document_id"]), USER, "org_id", "city", *fields
        )
    )
    return documents.withColumns(
        {PARTICIPANT: col("document_id"), UNIT: unit_key("org_id")}
    )


def participant_units(users: DataFrame) -> DataFrame:
    """Return each participant's id and unit key, for jobs that need no other participant columns."""
    return select_participant_documents(users).select(PARTICIPANT, UNIT)


def cur_participant(users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one quality-flagged row per user with an id, excluding test cities."""
    participants = select_participant_documents(
        users, *PARTICIPANT_FIELDS, *keep
    ).select(
        PARTICIPANT,
        col("document_id").alias("source_document_id"),
        "source_user_id",
        lit(None).cast("string").alias("source_respondent_id"),
        _resolved_document_status(),
        vocabularies.CURATED_GENDER.recode("gender_text").alias("gender"),
        vocabularies.RISK.recode("risk_text").alias("risk"),
        UNIT,
        "is_test_record",
        "created_at",
        col("group_text").alias("participant_group"),
        col("source_text").alias("registration_source"),
        *keep,
    )
    return participant_quality(participants)


def participant_quality(participants: DataFrame) -> DataFrame:
    """Add ``record_quality_flag``: FAIL if the id is blank, WARN if gender, risk or unit is unknown, else OK."""
    is_incomplete = (
        (col("gender") == vocabularies.UNKNOWN_GENDER)
        | (col("risk") == vocabularies.UNKNOWN_RISK)
        | (col(UNIT) == UNKNOWN_UNIT)
    )
    flag = (
        when(~is_filled(PARTICIPANT), "FAIL")
        .when(is_incomplete, "WARN")
        .otherwise("OK")
    )
    return participants.withColumn("record_quality_flag", flag)


def cur_health_unit(users: DataFrame) -> DataFrame:
    """Build the health unit directory: one row per spelling variant among users with a non-blank, non-test city.

    The unit key is not unique. Deduplication runs before the city is title-cased, so the output can
    contain duplicate rows; the marts use the row count as a weight.
    """
    non_test_users = with_fields(users, USER, *UNIT_FIELDS).filter(~is_test_city())
    unit_variants = non_test_users.select(
        unit_key("org_id").alias(UNIT),
        upper_label("org_name").alias("ubs_name"),
        strip("city").alias("ubs_city"),
    )
    distinct_variants = unit_variants.filter(col(UNIT) != UNKNOWN_UNIT).distinct()
    label_rules = {
        "ubs_name": ("keep", vocabularies.UNKNOWN_UNIT_NAME),
        "ubs_city": ("title", None),
    }
    return normalize_text(distinct_variants, label_rules).withColumn(
        "health_unit_status", lit("ACTIVE")
    )


def journey_owner() -> Column:
    """Return a parsed journey's owner id. Falls back to the path, as past exports have dropped ``path_params``."""
    return when(isnull("path_params"), extract_user_id("document_name")).otherwise(
        col("owner_param")
    )


def cur_journey(journeys: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per journey document with an id and an owner. The owner need not be a participant."""
    return filter_valid_keys(
        _with_journey_owner(journeys, *JOURNEY_FIELDS, *keep), [PARTICIPANT]
    ).select(
        PARTICIPANT,
        col(PARTICIPANT).alias("source_user_id"),
        _resolved_document_status(),
        col("document_id").alias("journey_id"),
        vocabularies.JOURNEY_TYPE.recode("type_text").alias("journey_type"),
        vocabularies.JOURNEY_STATUS.recode("enabled_text").alias("journey_status"),
        "last_session_number",
        to_number(col("score_text")).alias("journey_score"),
        col("last_access").alias("journey_updated_at"),
        *keep,
    )


def cur_session(sessions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per session document with an id and an owner in its path parameters."""
    valid_sessions = filter_valid_keys(
        with_fields(sessions, SESSION, *SESSION_FIELDS, *keep), ["owner_param"]
    )
    return session_status(valid_sessions).select(
        col("owner_param").alias(PARTICIPANT),
        col("owner_param").alias("source_user_id"),
        _resolved_document_status(),
        fill_blank(strip("journey_param"), vocabularies.UNKNOWN_JOURNEY).alias(
            "journey_id"
        ),
        col("document_id").alias("session_document_id"),
        "session_number",
        "session_name",
        "is_completed",
        "session_status",
        lit(None).cast("timestamp").alias("event_timestamp"),
        *keep,
    )


def session_status(sessions: DataFrame) -> DataFrame:
    """Add ``is_completed`` and ``session_status``. Documents have no due date, so the status is never OVERDUE."""
    is_completed = col("is_completed")
    session_number = col("session_number")
    status = (
        when(is_completed, "COMPLETED")
        .when(session_number.isNull(), "UNKNOWN")
        .when(session_number == 1, "NOT_STARTED")
        .otherwise("IN_PROGRESS")
    )
    parsed = with_fields(sessions, SESSION, "session_number", "completed_text")
    return parsed.withColumn(
        "is_completed", is_true_string("completed_text")
    ).withColumn("session_status", status)


def screening_score(instrument: str) -> Column:
    """Return the score of the first entry for ``instrument`` in a user's screening form."""
    return first_match("screening_scores", "type", instrument, "score")


def cur_score_v1(
    users: DataFrame, journeys: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the score table for the marts from numeric screening scores and all journey scores."""
    form_scores = (
        _extract_screening_scores(users, keep)
        .dropna(subset="value")
        .withColumn("score_source", lit("FORM_INITIAL"))
    )
    valid_journeys = _with_journey_owner(
        journeys, "type_text", "last_access", "score_text"
    ).filter(is_filled(PARTICIPANT))
    scores = form_scores.unionByName(
        _extract_journey_scores(valid_journeys, keep).withColumn(
            "score_source", lit("JOURNEY_AGGREGATE")
        )
    )
    return score_quality(
        scores.select(
            PARTICIPANT,
            col("document_id").alias("source_document_id"),
            _resolved_document_status(),
            col("instrument").alias("score_type"),
            col("value").alias("score_value"),
            col("scored_at").alias("score_reference_date"),
            "score_source",
            *keep,
        )
    )


def score_quality(scores: DataFrame) -> DataFrame:
    """Add ``score_quality_flag``: FAIL for a null value, WARN for a null date, else OK. Range is not validated."""
    flag = (
        when(isnull("score_value"), "FAIL")
        .when(isnull("score_reference_date"), "WARN")
        .otherwise("OK")
    )
    return scores.withColumn("score_quality_flag", flag)


def cur_score_d2(
    users: DataFrame, journeys: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the score table for the reports, keeping null scores and extracting journey owners from the path."""
    form_scores = _extract_screening_scores(users, keep).withColumn(
        "score_source", lit("users_raw_latest")
    )
    valid_journeys = journeys.withColumn(
        PARTICIPANT, extract_user_id("document_name", SCORE_USER_ID_PATTERN)
    ).dropna(subset=PARTICIPANT)
    scores = form_scores.unionByName(
        _extract_journey_scores(valid_journeys, keep).withColumn(
            "score_source", lit("journeys_raw_latest")
        )
    )
    return scores.select(
        col(PARTICIPANT).alias("participant_id"),
        "score_source",
        "instrument",
        col("value").alias("score_total"),
        col("scored_at").alias("score_timestamp"),
        col("document_id").alias("source_document_id"),
        col("document_name").alias("source_document_name"),
        lit("d2_v1").alias("score_rule_version"),
        *keep,
    )


def snapshot_users(snapshot: DataFrame) -> DataFrame:
    """Rename the snapshot's user id and payload columns to match the envelope schema."""
    return snapshot.withColumnsRenamed(
        {"user_id": "document_id", "json_data_user": "json_data"}
    )


def parse_snapshot(snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Cast the flat snapshot's columns and extract user fields, dropping rows with a missing or excluded city."""
    fields = ("org_name", "city", "gender_text", "screening_scores", "born_at")
    parsed = with_fields(snapshot_users(snapshot), USER, *fields).select(
        col("document_id").alias("user_id"),
        "journey_id",
        to_whole_number(col("session_number")).alias("session_number"),
        to_boolean(strip("is_completed")).alias("is_completed"),
        "completed_date",
        upper_label("org_name").alias("ubs_name"),
        title_label("city").alias("ubs_city"),
        col("gender_text").alias("gender"),
        screening_score("PHQ").alias("phq_score"),
        screening_score("GAD").alias("gad_score"),
        age_in_years(utc_date("born_at"), in_utc(as_of).date()).alias("age"),
    )
    return parsed.filter(~col("ubs_city").isin(*UNREPORTED_CITIES))


def _resolved_document_status() -> Column:
    return lit("RESOLVED_DOCUMENT").alias("id_reconciliation_status")


def _with_journey_owner(journeys: DataFrame, *fields: str) -> DataFrame:
    if "path_params" not in journeys.columns:
        journeys = journeys.withColumn("path_params", lit(None).cast("string"))
    return with_fields(journeys, JOURNEY, "owner_param", *fields).withColumn(
        PARTICIPANT, journey_owner()
    )


def _extract_screening_scores(users: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per instrument for each user with a non-null ``screening_scores`` array."""
    screened_users = with_fields(users, USER, *SCREENING_FIELDS).filter(
        col("screening_scores").isNotNull()
    )
    return screened_users.select(
        col("document_id").alias(PARTICIPANT),
        *dict.fromkeys(["document_id", "document_name", *keep]),
        col("screened_at").alias("scored_at"),
        explode_rows(
            ("instrument", "value"),
            [(name, screening_score(name)) for name in INSTRUMENTS],
        ),
    )


def _extract_journey_scores(journeys: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per journey that has a score. Non-numeric scores are kept with a null value."""
    scored_journeys = with_fields(
        journeys, JOURNEY, "type_text", "last_access", "score_text"
    ).dropna(subset="score_text")
    return scored_journeys.select(
        PARTICIPANT,
        *dict.fromkeys(["document_id", "document_name", *keep]),
        col("last_access").alias("scored_at"),
        vocabularies.JOURNEY_INSTRUMENT.recode("type_text").alias("instrument"),
        to_number(col("score_text")).alias("value"),
    )
