"""De-identification: PII segregation, contact masking and small-cell suppression."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, concat, count, isnotnull, lit, sha2, when

from caretrail.functions.text import is_filled, mask_email
from caretrail.functions.times import utc_date
from caretrail.operators.curation import PARTICIPANT, UNIT, select_participant_documents
from caretrail.settings import MIN_CELL_SIZE

PII_TEXT_FIELDS = ("name", "email", "cpf", "phone")


class SegregatedTables(NamedTuple):
    """Three tables with one row per participant, linked only by ``surrogate_key``."""

    analytic: DataFrame
    identity: DataFrame
    contact: DataFrame


def segregate_personal_data(users: DataFrame, secret: str = "") -> SegregatedTables:
    """Split participants into an analytic table without PII and two restricted tables.

    The surrogate key is a hash of the account id and ``secret``, so it is stable across runs.
    When a secret is set, the key cannot be derived from account ids alone. Each table parses only
    its own fields, because sharing the parsed result would write PII to the shared folder.
    """
    surrogate_key = sha2(concat(lit(f"participant:{secret}:"), PARTICIPANT), 256).alias(
        "surrogate_key"
    )
    pii = {
        field: when(is_filled(field), col(field)).alias(field)
        for field in PII_TEXT_FIELDS
    }
    return SegregatedTables(
        analytic=select_participant_documents(
            users, *PII_TEXT_FIELDS, "born_at", "consented"
        ).select(
            PARTICIPANT,
            surrogate_key,
            UNIT,
            *(is_filled(field).alias(f"has_{field}") for field in PII_TEXT_FIELDS),
            isnotnull("born_at").alias("has_birth_date"),
            "consented",
        ),
        identity=select_participant_documents(users, "name", "cpf", "born_at").select(
            surrogate_key,
            pii["name"],
            pii["cpf"],
            utc_date("born_at").alias("birth_date"),
        ),
        contact=select_participant_documents(users, "email", "phone").select(
            surrogate_key, pii["email"], pii["phone"]
        ),
    )


def mask_contact_emails(snapshot: DataFrame) -> DataFrame:
    """Return each user's distinct masked e-mail addresses for display to staff."""
    masked = snapshot.dropna(subset="user_id").select(
        "user_id", mask_email("email").alias("email_masked")
    )
    return masked.distinct()


def severity_cells(
    participants: DataFrame, min_cell_size: int = MIN_CELL_SIZE
) -> DataFrame:
    """Compute counts and mean PHQ by city, unit, gender and band, suppressing cells below ``min_cell_size``."""
    meets_min_size = count("*") >= min_cell_size
    return participants.groupBy(
        "ubs_city", "ubs_name", "gender_label", "phq_nivel"
    ).agg(
        when(meets_min_size, count("*")).alias("participants"),
        when(meets_min_size, avg("phq_score")).alias("phq_mean"),
        (~meets_min_size).alias("suppressed"),
    )
