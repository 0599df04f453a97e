"""Role- and consent-based access control for PII, with an audit log of every request."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from caretrail.functions.text import lower_label
from caretrail.operators.changelog import CHANGE_KEY
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.flatten import with_fields
from caretrail.operators.privacy import PII_TEXT_FIELDS
from caretrail.operators.reshape import min_row_per_key, union_with_label
from caretrail.operators.skew import hot_key_join, lookup_join
from caretrail.sources.payloads import FIELDS_BY_COLLECTION
from caretrail.sources.store import BUCKET_COLUMN, TableStore
from caretrail.sources.workspace import materialize

LOG = "pii_access_log"
RELEASED = "released_values"

FIELDS = (*PII_TEXT_FIELDS, "birth_date")
REQUEST_KEY = ["collection", *CHANGE_KEY]
POLICY_KEY = ["requester_role", "requested_field"]
REQUEST_COLUMNS = [*REQUEST_KEY, "requested_at", *POLICY_KEY, PARTICIPANT]

POLICY_SCHEMA = "requester_role string, requested_field string"
DEFAULT_POLICY = [("MESSAGING", "phone"), ("CARE_TEAM", "email")]


def derive_message_requests(
    notification_log: DataFrame, feedback_log: DataFrame
) -> DataFrame:
    """Derive access requests from new messages: a phone number for notifications, an email address for feedback."""
    responder_role = when(
        lower_label("type_text") == "help_request", "CARE_TEAM"
    ).otherwise("RESEARCH")
    request_sources = {
        "notifications": (notification_log, lit("MESSAGING"), "phone"),
        "patient_feedback": (feedback_log, responder_role, "email"),
    }
    requests = {
        collection: with_fields(
            log.filter(col("operation") == "CREATE"),
            FIELDS_BY_COLLECTION[collection],
            "user_id",
            "type_text",
        )
        .select(*CHANGE_KEY, "changed_at", role, lit(field), "user_id")
        .toDF(*REQUEST_COLUMNS[1:])
        for collection, (log, role, field) in request_sources.items()
    }
    return union_with_label("collection", requests)


def evaluate_requests(
    requests: DataFrame, policy: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Return each request with its ``outcome``, replacing the participant id with a surrogate key.

    ``policy`` lists the allowed (role, field) pairs. ``subjects`` is the analytic table from
    ``segregate_personal_data``, so evaluation never reads PII values.
    """
    purpose = struct(*POLICY_KEY).alias("purpose")
    allowed = (
        policy.dropna(subset=POLICY_KEY)
        .select(purpose, lit(True).alias("is_allowed"))
        .distinct()
    )
    requests_with_policy = lookup_join(
        requests.select(*REQUEST_COLUMNS, purpose),
        allowed,
        "purpose",
        REQUEST_KEY,
        "left",
    )
    has_value = coalesce(
        *(
            when(col("requested_field") == field, col(f"has_{field}"))
            for field in FIELDS
        )
    )
    outcome = (
        when(isnull("is_allowed"), "DENIED_ROLE")
        .when(isnull("surrogate_key"), "UNKNOWN_SUBJECT")
        .when(~col("consented").eqNullSafe(True), "NO_CONSENT")
        .when(~has_value.eqNullSafe(True), "NO_VALUE")
        .otherwise("GRANTED")
    )
    return hot_key_join(
        materialize(requests_with_policy), subjects, PARTICIPANT, REQUEST_KEY, "left"
    ).select(
        *REQUEST_KEY,
        "requested_at",
        *POLICY_KEY,
        "surrogate_key",
        UNIT,
        outcome.alias("outcome"),
    )


def log_requests(
    requests: DataFrame, policy: DataFrame, subjects: DataFrame, log_store: TableStore
) -> None:
    """Evaluate requests not yet in ``LOG`` and append them atomically. Existing entries are never modified."""
    with log_store.transaction() as txn:
        new_requests = min_row_per_key(
            requests.select(*REQUEST_COLUMNS), REQUEST_KEY, REQUEST_COLUMNS
        )
        if LOG in log_store:
            key = struct(*REQUEST_KEY).alias("key")
            new_requests = new_requests.select("*", key).join(
                log_store.read(LOG).select(key), "key", "left_anti"
            )
        txn.append(LOG, evaluate_requests(new_requests, policy, subjects))


def release_values(log_store: TableStore, vault: TableStore) -> None:
    """Write the requested field of every granted request to ``RELEASED``, alongside the restricted tables.

    Only committed log entries are read, so a value is never released before it is logged. Each log partition
    maps to a ``RELEASED`` partition of the same name, so an interrupted run resumes from the missing partitions.
    """
    with vault.transaction() as txn:
        pending_partitions = set(log_store.partitions(LOG)) - set(
            vault.partitions(RELEASED)
        )
        granted = log_store.read_partitions(LOG, pending_partitions).filter(
            col("outcome") == "GRANTED"
        )
        pii = vault.read("participant_identity").join(
            vault.read("participant_contact"), "surrogate_key"
        )
        value = coalesce(
            *(
                when(col("requested_field") == name, col(name).cast("string"))
                for name in FIELDS
            )
        )
        released = hot_key_join(granted, pii, "surrogate_key", REQUEST_KEY)
        released = released.select(
            *REQUEST_KEY,
            *POLICY_KEY,
            "surrogate_key",
            value.alias("value"),
            BUCKET_COLUMN,
        )
        txn.write_partitions(RELEASED, released, pending_partitions)
