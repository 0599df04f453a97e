"""Priority alerts for suicide-risk answers, raised in the first micro-batch that contains them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caretrail.operators.clinical import (
    RISK_ALERT_KEY,
    find_critical_forms,
    deduplicate_risk_alerts,
)
from caretrail.sources.store import BUCKET_COLUMN, TableStore, Transaction
from caretrail.streaming.runner import follow
from caretrail.streaming.state import bucket_count, by_day, replace_rows, rows_about

ALERTS_TABLE = "suicide_risk_alerts"


def start_risk_alerts_stream(
    user_log: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
    buckets: int = 1,
) -> StreamingQuery:
    """Start the stream that maintains ``ALERTS_TABLE``, with one row per critical form and no personal fields."""
    process_batch = partial(raise_alerts, buckets=bucket_count(store, (), buckets))
    return follow(
        {"forms": find_critical_forms(user_log)},
        store,
        process_batch,
        ALERTS_TABLE,
        trigger_interval,
    )


def raise_alerts(
    batch: Mapping[str, DataFrame], draft: Transaction, buckets: int
) -> None:
    """Upsert alerts into daily partitions. Alerts are never retracted, but a late-arriving earlier change backdates them.

    Most changes only repeat an existing form and trigger no rewrite.
    """
    incoming = batch["forms"].withColumn(
        BUCKET_COLUMN, by_day("first_seen_at", buckets)
    )
    existing = rows_about(
        draft.store,
        ALERTS_TABLE,
        incoming,
        buckets,
        like=incoming.withColumnRenamed("event_id", "_event_id"),
    )
    alerts = deduplicate_risk_alerts(
        incoming.unionByName(existing.withColumnRenamed("_event_id", "event_id"))
    )
    replace_rows(
        draft,
        ALERTS_TABLE,
        RISK_ALERT_KEY,
        existing,
        alerts.withColumnRenamed("event_id", "_event_id"),
    )
