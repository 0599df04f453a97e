"""The roster of patients with an enabled journey.

It is built directly from raw documents and has its own rules: accounts are excluded by account
flags rather than by city, and both field name variants of the sign-up timestamp are read.
"""

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from caretrail.functions.casts import to_boolean
from caretrail.functions.measures import any_match, percent
from caretrail.functions.paths import ROSTER_USER_ID_PATTERN, extract_user_id
from caretrail.functions.text import mask_id
from caretrail.functions.times import utc_date
from caretrail.functions.vocabularies import ROSTER_GENDER
from caretrail.operators.exclusions import (
    ACCOUNT_FLAG_FIELDS,
    filter_cohort_cutoff,
    filter_raw_flags,
)
from caretrail.operators.flatten import lookup_in_array, with_fields
from caretrail.sources.payloads import JOURNEY, USER

ALL = "Todos"
MESSAGING_ON = "Habilitado"
MESSAGING_OFF = "Desabilitado"
YES, NO = "Sim", "Não"

# Baseline questionnaire variables included in the roster.
BASELINE_VARIABLES = ("ms4", "psychtr", "psychhosp")

_PASSTHROUGH_FIELDS = (
    "org_name",
    "org_validate",
    "source_name",
    "whatsapp_id",
    "whatsapp_last_confirm",
)
ROSTER_FIELDS = (
    *ACCOUNT_FLAG_FIELDS,
    "created_at_precise",
    "gender_text",
    "notifications_text",
    "screening_status",
    *_PASSTHROUGH_FIELDS,
)


@dataclass(frozen=True)
class RosterFilter:
    """Equality filters on three roster columns; ``Todos`` disables a filter."""

    genero: str = ALL
    status_whatsapp: str = ALL
    completou_form_app: str = ALL


NO_ROSTER_FILTER = RosterFilter()
REACHABLE_AND_SCREENED = RosterFilter(
    status_whatsapp=MESSAGING_ON, completou_form_app=YES
)


def enabled_journeys(journeys: DataFrame) -> DataFrame:
    """Count enabled journeys per user and flag whether any is completed. Missing user ids are grouped as null."""
    enabled = with_fields(journeys, JOURNEY, "enabled_text", "is_finished").filter(
        to_boolean(col("enabled_text"))
    )
    return enabled.groupBy(
        extract_user_id("document_name", ROSTER_USER_ID_PATTERN).alias("user_id")
    ).agg(
        any_match("is_finished").alias("has_completed_journey"),
        count("*").alias("num_jornadas"),
    )


def web_roster(
    users: DataFrame, journeys: DataFrame, cutoff: datetime, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per non-excluded account created since the cutoff that has an enabled journey."""
    accounts = filter_raw_flags(with_fields(users, USER, *ROSTER_FIELDS, *keep))
    patients = filter_cohort_cutoff(
        accounts, cutoff, "created_at_precise"
    ).withColumnRenamed("document_id", "user_id")
    messaging_status = when(
        col("notifications_text") == "true", MESSAGING_ON
    ).otherwise(MESSAGING_OFF)
    return patients.join(enabled_journeys(journeys).hint("merge"), "user_id").select(
        col("user_id").alias("patient_id"),
        utc_date("created_at_precise").alias("data_cadastro"),
        ROSTER_GENDER.recode("gender_text").alias("genero"),
        messaging_status.alias("status_whatsapp"),
        when(col("screening_status") != "", YES)
        .otherwise(NO)
        .alias("completou_form_app"),
        col("num_jornadas").alias("jornadas"),
        *_PASSTHROUGH_FIELDS,
        *keep,
    )


def web_roster_baseline(
    users: DataFrame, journeys: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the roster with each patient's first answer to each of the ``BASELINE_VARIABLES``."""
    roster = web_roster(users, journeys, cutoff, keep=("baseline_answers",))
    variable_by_col = {
        f"baseline_{variable}": variable for variable in BASELINE_VARIABLES
    }
    return lookup_in_array(
        roster, "baseline_answers", "variable", "value", variable_by_col
    ).drop("baseline_answers")


def filter_roster(roster: DataFrame, filters: RosterFilter) -> DataFrame:
    """Return the roster rows that match all active filters."""
    for column, value in asdict(filters).items():
        if value != ALL:
            roster = roster.filter(col(column) == value)
    return roster


def sort_by_signup_date(roster: DataFrame) -> DataFrame:
    """Sort the roster by sign-up date. The id breaks ties, so a high-volume date can span partitions."""
    return roster.orderBy("data_cadastro", "patient_id")


def mask_identifiers(roster: DataFrame) -> DataFrame:
    """Select the display columns, truncating the patient id and omitting the messaging id."""
    masked_id = mask_id("patient_id").alias("patient_id_masked")
    return roster.select(
        "data_cadastro", masked_id, *asdict(RosterFilter()), "jornadas"
    )


def masked_roster(roster: DataFrame, filters: RosterFilter) -> DataFrame:
    """Filter the roster, sort it by sign-up date and mask it for display."""
    return mask_identifiers(sort_by_signup_date(filter_roster(roster, filters)))


def roster_kpis(roster: DataFrame) -> DataFrame:
    """Summarize patient count, messaging consent, form completion and journeys per patient in a single row."""
    patient_count = count("*")
    messaging_count = count_if(col("status_whatsapp") == MESSAGING_ON)
    completed_form_count = count_if(col("completou_form_app") == YES)
    return roster.agg(
        patient_count.alias("patients"),
        messaging_count.alias("messaging_enabled"),
        percent(messaging_count, patient_count).alias("messaging_pct"),
        completed_form_count.alias("form_completed"),
        percent(completed_form_count, patient_count).alias("form_pct"),
        avg("jornadas").alias("mean_journeys"),
    )


def roster_summary(roster: DataFrame) -> DataFrame:
    """Compute patient count and mean journeys by gender, messaging consent and form status, without ids."""
    return roster.groupBy(*asdict(RosterFilter())).agg(
        count_distinct("patient_id").alias("pacientes"),
        avg("jornadas").alias("jornadas_media"),
    )
