"""Match notifications to the recipient's next session completion, regardless of arrival order."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caretrail.functions.times import epoch_day
from caretrail.operators.messaging import (
    logged_completions,
    notification_followup,
    sent_notifications,
)
from caretrail.settings import FOLLOW_UP_HOURS
from caretrail.sources.store import (
    BUCKET_COLUMN,
    TableStore,
    Transaction,
    get_affected_partitions,
)
from caretrail.streaming.runner import follow

FOLLOW_UPS_TABLE = "notification_followup"
_COMPLETIONS_TABLE = "completions"


def start_follow_up_stream(
    notification_log: DataFrame,
    session_log: DataFrame,
    store: TableStore,
    within_hours: float = FOLLOW_UP_HOURS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the stream that maintains ``FOLLOW_UPS_TABLE``, with one row per notification, matched or not."""
    streams = {
        "sent": sent_notifications(notification_log),
        "completed": logged_completions(session_log),
    }
    return follow(
        streams,
        store,
        partial(match_notifications, within_hours=within_hours),
        FOLLOW_UPS_TABLE,
        trigger_interval,
    )


def match_notifications(
    batch: Mapping[str, DataFrame], draft: Transaction, within_hours: float
) -> None:
    """Recompute follow-ups for days with new notifications or with notifications a new completion could match.

    Both tables are partitioned by UTC epoch day, and only partitions within the follow-up window are read.
    """
    store = draft.store
    day_offsets = range(math.ceil(within_hours / 24) + 1)
    sent = batch["sent"].withColumn(BUCKET_COLUMN, epoch_day("sent_at"))
    completed = batch["completed"].withColumn(BUCKET_COLUMN, epoch_day("completed_at"))
    completion_days = get_affected_partitions(completed)
    completed = (
        store.read_partitions(_COMPLETIONS_TABLE, completion_days, like=completed)
        .unionByName(completed)
        .distinct()
    )
    completed = draft.replace_partitions(_COMPLETIONS_TABLE, completed, completion_days)

    affected_days = {
        *get_affected_partitions(sent),
        *(str(int(day) - offset) for day in completion_days for offset in day_offsets),
    }
    lookahead_days = {
        str(int(day) + offset) for day in affected_days for offset in day_offsets
    } - set(completion_days)
    sent = (
        store.read_partitions(FOLLOW_UPS_TABLE, affected_days, like=sent)
        .select(*sent.columns)
        .unionByName(sent)
        .distinct()
    )
    completed = completed.unionByName(
        store.read_partitions(_COMPLETIONS_TABLE, lookahead_days, like=completed)
    )
    draft.replace_partitions(
        FOLLOW_UPS_TABLE,
        notification_followup(sent, completed.drop(BUCKET_COLUMN), within_hours),
        affected_days,
    )
