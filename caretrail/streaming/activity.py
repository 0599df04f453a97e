"""Incrementally updated daily counts of session activity per care unit."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from caretrail.operators.changelog import CHANGE_KEY
from caretrail.operators.curation import PARTICIPANT, UNIT, participant_units
from caretrail.operators.messaging import daily_activity, session_activity
from caretrail.sources.documents import read_documents
from caretrail.sources.store import TableStore, Transaction, get_affected_partitions
from caretrail.sources.tables import create_literal_df
from caretrail.streaming.runner import follow

DAILY_ACTIVITY_TABLE = "daily_activity"
_DATE_COLUMN = "activity_date"
_SEEN = "seen_changes"
_PARTICIPANTS = "participant_units"
_USERS_VERSION = "users_version"


def start_daily_activity_stream(
    session_log_df: DataFrame,
    users_path: str,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``DAILY_ACTIVITY_TABLE`` using the current care units from ``users_path``."""
    streams = {"activity": session_activity(session_log_df).drop("changed_at")}
    return follow(
        streams,
        store,
        partial(count_activity, users_path=users_path),
        DAILY_ACTIVITY_TABLE,
        trigger_interval,
    )


def count_activity(
    batch: Mapping[str, DataFrame], draft: Transaction, users_path: str
) -> None:
    """Recompute counts for the batch's dates and all active dates of added, removed or reassigned participants.

    A redelivered change has the same date as the original, so deduplication needs no other date partitions.
    """
    batch_df, store = batch["activity"], draft.store
    participants_df, stale_dates = _refresh_participants(draft, users_path)
    batch_dates = get_affected_partitions(batch_df, _DATE_COLUMN)
    changes_df = (
        store.read_partitions(_SEEN, batch_dates, like=batch_df)
        .unionByName(batch_df)
        .dropDuplicates(CHANGE_KEY)
    )
    changes_df = draft.replace_partitions(_SEEN, changes_df, batch_dates, _DATE_COLUMN)

    other_dates = set(stale_dates) - set(batch_dates)
    counts_df = daily_activity(
        changes_df.unionByName(
            store.read_partitions(_SEEN, other_dates, like=batch_df)
        ),
        participants_df,
    )
    draft.replace_partitions(
        DAILY_ACTIVITY_TABLE, counts_df, [*batch_dates, *other_dates], _DATE_COLUMN
    )


def _refresh_participants(
    draft: Transaction, users_path: str
) -> tuple[DataFrame, list[str]]:
    """Refresh the participant-to-unit mapping and return it with the dates whose counts are now stale.

    The user documents are reparsed only if their file listing has changed.
    """
    store = draft.store
    listing_df = (
        store.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(users_path)
    )
    fingerprint = listing_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    if _USERS_VERSION in store and store.read(_USERS_VERSION).first() == fingerprint:
        return store.read(_PARTICIPANTS), []

    draft.replace(
        _USERS_VERSION, create_literal_df(store.spark, [fingerprint], "version long")
    )
    participants_df = draft.replace(
        _PARTICIPANTS, participant_units(read_documents(store.spark, users_path))
    )
    if _PARTICIPANTS not in store:
        return participants_df, []
    previous_df = store.read(_PARTICIPANTS).withColumnRenamed(UNIT, "unit_before")
    changed_df = participants_df.join(previous_df, PARTICIPANT, "full").filter(
        ~col(UNIT).eqNullSafe(col("unit_before"))
    )
    active_dates_df = store.read(_SEEN).select(PARTICIPANT, _DATE_COLUMN).distinct()
    return participants_df, get_affected_partitions(
        active_dates_df.join(changed_df, PARTICIPANT, "left_semi"), _DATE_COLUMN
    )
