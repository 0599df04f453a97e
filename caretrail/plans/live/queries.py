"""Jobs that stream the changelogs into ``target``.

Each job processes the files that have arrived since its last run and returns the stored result. To run one
continuously, pass a trigger interval as ``every`` (such as ``"15 minutes"``); the call then blocks until the stream stops.
``buckets`` sets the number of partitions per day or week for a new ``target``; the default is derived from the input.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caretrail.settings import FOLLOW_UP_HOURS, REFRESH_AS_OF
from caretrail.sources.documents import (
    FILES_PER_BATCH,
    STORED_COLLECTIONS,
    read_stored,
    stream_changes,
)
from caretrail.sources.store import TableStore
from caretrail.sources.workspace import new_output_path
from caretrail.streaming import activity, followup, risk_alerts, transitions


def stream_daily_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count session changes, completions and active participants per day and care unit."""
    store = TableStore(spark, target or new_output_path(spark, "activity"))
    session_changes = stream_changes(spark, source, "sessions")
    activity.start_daily_activity_stream(
        session_changes, f"{source}/users_raw_latest.parquet", store, every
    ).awaitTermination()
    return store.read(activity.DAILY_ACTIVITY_TABLE)


def stream_notification_followup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    within_hours: float = FOLLOW_UP_HOURS,
    every: str | None = None,
) -> DataFrame:
    """Match each notification to its recipient's next session completion within ``within_hours``, if any."""
    store = TableStore(spark, target or new_output_path(spark, "followup"))
    change_streams = (
        stream_changes(spark, source, name) for name in ("notifications", "sessions")
    )
    followup.start_follow_up_stream(
        *change_streams, store, within_hours, every
    ).awaitTermination()
    return store.read(followup.FOLLOW_UPS_TABLE)
