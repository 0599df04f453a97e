"""Find orphaned data from deleted accounts. Deletes do not cascade to a document's children or history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, array_distinct, col, explode

from caretrail.functions.paths import extract_user_id
from caretrail.functions.text import is_filled
from caretrail.operators.changelog import (
    CHANGE_ORDER,
    DOCUMENT_NAME_COL,
    filter_live_documents,
)
from caretrail.operators.flatten import flatten_documents
from caretrail.operators.reshape import max_row_per_key
from caretrail.operators.skew import lookup_join
from caretrail.sources.payloads import FIELDS_BY_COLLECTION


def erased_ids(user_changes: DataFrame) -> DataFrame:
    """Return each stored or logged ``user_id`` that has no live user document. Restored accounts are excluded."""
    versions = user_changes.select(
        DOCUMENT_NAME_COL, *CHANGE_ORDER, "is_stored", "operation", "document_id"
    )
    live_users = filter_live_documents(
        max_row_per_key(versions, [DOCUMENT_NAME_COL], [*CHANGE_ORDER, "is_stored"])
    )
    all_ids, live_ids = (
        df.select(col("document_id").alias("user_id")).distinct()
        for df in (versions, live_users)
    )
    return all_ids.filter(is_filled("user_id")).join(live_ids, "user_id", "left_anti")


def find_documents_referencing_ids(
    collection: str, changes: DataFrame, user_ids: DataFrame
) -> DataFrame:
    """Return the names of the collection's documents that reference one of ``user_ids`` in any version."""
    schema = FIELDS_BY_COLLECTION[collection]
    if "owner_param" in schema:
        fields = {"in_parameters": schema["owner_param"]}
        envelope_ids = [extract_user_id(DOCUMENT_NAME_COL)]
    elif "user_id" in schema:
        fields = {
            "in_payload": schema["user_id"],
            "in_old": schema["user_id"].of("old_data"),
        }
        envelope_ids = []
    else:
        fields, envelope_ids = {}, [col("document_id")]
    referenced_id = explode(
        array_distinct(array_compact(array(*envelope_ids, *fields)))
    ).alias("user_id")
    references = flatten_documents(changes, fields).select(
        DOCUMENT_NAME_COL, "event_id", referenced_id
    )
    return (
        lookup_join(references, user_ids, "user_id", [DOCUMENT_NAME_COL, "event_id"])
        .select(DOCUMENT_NAME_COL)
        .distinct()
    )
