"""Dropout and reactivation events, corrected when a change arrives late."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from caretrail.operators.changelog import CHANGE_KEY
from caretrail.operators.timelines import journey_statuses, with_previous_status
from caretrail.sources.store import BUCKET_COLUMN, TableStore, Transaction
from caretrail.sources.workspace import materialize
from caretrail.streaming.runner import follow
from caretrail.streaming.state import bucket_count, by_day, replace_rows, rows_about

TRANSITIONS_TABLE = "journey_transitions"
_STATUSES_TABLE = "journey_statuses"


def start_transitions_stream(
    journey_log: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
    buckets: int = 1,
) -> StreamingQuery:
    """Start the stream that maintains ``TRANSITIONS_TABLE``, with one row per journey status change."""
    process_batch = partial(
        record_transitions, buckets=bucket_count(store, (), buckets)
    )
    return follow(
        {"statuses": journey_statuses(journey_log)},
        store,
        process_batch,
        TRANSITIONS_TABLE,
        trigger_interval,
    )


def record_transitions(
    batch: Mapping[str, DataFrame], draft: Transaction, buckets: int
) -> None:
    """Recompute transitions for the journeys in the batch and overwrite the daily partitions that changed."""
    day_partition = by_day("changed_at", buckets)
    incoming_statuses = batch["statuses"].withColumn(BUCKET_COLUMN, day_partition)
    existing_statuses = materialize(
        rows_about(
            draft.store,
            _STATUSES_TABLE,
            incoming_statuses,
            buckets,
            like=incoming_statuses,
        )
    )
    statuses = existing_statuses.unionByName(incoming_statuses).dropDuplicates(
        CHANGE_KEY
    )
    replace_rows(draft, _STATUSES_TABLE, CHANGE_KEY, existing_statuses, statuses)

    transitions = (
        with_previous_status(statuses)
        .filter(col("is_transition"))
        .drop("is_transition")
        .withColumn(BUCKET_COLUMN, day_partition)
    )
    existing_transitions = rows_about(
        draft.store, TRANSITIONS_TABLE, incoming_statuses, buckets, like=transitions
    )
    replace_rows(
        draft, TRANSITIONS_TABLE, CHANGE_KEY, existing_transitions, transitions
    )
