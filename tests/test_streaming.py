"""Tests that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

import json
import time
from collections import defaultdict
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from caretrail.plans.live import queries
from caretrail.sources.store import TableStore
from tests.support import (
    SCHEMAS,
    again,
    assert_tables_equal,
    append_source_file,
    document,
    form,
    journey,
    collect_sorted_rows,
    session,
    user,
    write_source,
)


def test_resumed_daily_counts_reflect_added_moved_and_removed_users(spark, tmp_path):
    unchanged_user = user("stays")
    source = write_source(
        tmp_path / "source",
        users_raw_latest=[unchanged_user, user("moves"), user("leaves")],
        sessions_raw_changelog=[
            *(
                again(session(user_id, 1), "2026-05-01")
                for user_id in ("stays", "moves", "joins")
            ),
            again(session("leaves", 1), "2026-05-02"),
        ],
    )
    target = str(tmp_path / "target")
    columns = ("activity_date", "health_unit_key", "changes")
    initial_df = queries.stream_daily_activity(spark, source, target)
    assert collect_sorted_rows(initial_df, *columns) == [
        (date(2026, 5, 1), "u1", 2),
        (date(2026, 5, 2), "u1", 1),
    ]
    current_users = [unchanged_user, user("moves", unit="u2"), user("joins", unit="u2")]
    users_table = pa.Table.from_pylist(current_users, SCHEMAS["users_raw_latest"])
    pq.write_table(users_table, f"{source}/users_raw_latest.parquet/part-000.parquet")
    resumed_df = queries.stream_daily_activity(spark, source, target)
    assert collect_sorted_rows(resumed_df, *columns) == [
        (date(2026, 5, 1), "u1", 1),
        (date(2026, 5, 1), "u2", 2),
    ]
    assert_tables_equal(resumed_df, queries.stream_daily_activity(spark, source))


@pytest.mark.parametrize(
    ("job", "large_tables", "most"),
    [
        ("stream_daily_activity", ["seen_changes"], 1),
        ("stream_notification_followup", ["completions", "notification_followup"], 5),
    ],
)
def test_single_user_batch_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, job, large_tables, most
):
    user_ids = [f"p{number}" for number in range(12)]
    days = [f"2026-05-{day:02d}" for day in range(1, 13)]
    source = write_source(
        tmp_path / "source",
        users_raw_latest=[user(user_id) for user_id in user_ids],
        journeys_raw_changelog=[
            again(journey(user_id), day) for user_id, day in zip(user_ids, days)
        ],
        sessions_raw_changelog=[
            again(session(user_id, 1, True), day)
            for user_id, day in zip(user_ids, days)
        ],
        notifications_raw_changelog=[
            document(f"notifications/{day}", {"userId": "p0"}, day, operation="CREATE")
            for day in days
        ],
    )
    target = tmp_path / "target"
    run_job = getattr(queries, job)
    run_job(spark, source, str(target))
    append_source_file(
        source,
        "journeys_raw_changelog",
        [again(journey("p0", enabled=False), "2026-05-06")],
    )
    append_source_file(
        source, "sessions_raw_changelog", [again(session("p0", 2, True), "2026-05-06")]
    )

    requested_partitions = {table: set() for table in large_tables}
    read_partitions = TableStore.read_partitions
    read = TableStore.read

    def track_partition_reads(store, name, values, like=None):
        requested_partitions.get(name, set()).update(values)
        return read_partitions(store, name, values, like)

    def reject_large_table_scans(store, name):
        is_result = job.endswith(name)
        assert name not in large_tables or is_result or "_staging" in store.root
        return read(store, name)

    monkeypatch.setattr(TableStore, "read_partitions", track_partition_reads)
    monkeypatch.setattr(TableStore, "read", reject_large_table_scans)
    files_before = {
        table: set((target / table).glob("*/*.parquet")) for table in large_tables
    }
    run_job(spark, source, str(target))
    for table in large_tables:
        rewritten_partitions = {
            path.parent
            for path in files_before[table] ^ set((target / table).glob("*/*.parquet"))
        }
        assert (
            1
            <= len(rewritten_partitions)
            <= len(requested_partitions[table])
            <= most
            < len(files_before[table])
        )


class IOTracker:
    """Track the partitions a job reads and rewrites in ``target`` after this tracker is created."""

    def __init__(self, target, monkeypatch):
        self.target = target
        self.before = set(target.glob("[!_]*/*/*.parquet"))
        self.opened = defaultdict(set)
        original_scan = TableStore._scan

        def track_partition_reads(store, snapshot, predicate):
            self.opened[snapshot.folder.rpartition("/")[2]].update(
                filter(predicate, snapshot.partitions)
            )
            return original_scan(store, snapshot, predicate)

        monkeypatch.setattr(TableStore, "_scan", track_partition_reads)

    def hashes_opened(self, table: str) -> int:
        return len({partition.rpartition("_")[2] for partition in self.opened[table]})

    def days_rewritten(self, table: str) -> list[str]:
        """Return the sorted dates of rewritten partitions, with one entry per partition."""
        changed_dirs = {
            path.parent
            for path in self.before ^ set(self.target.glob("[!_]*/*/*.parquet"))
        }
        return sorted(
            folder.name[len("bucket=") :][:10]
            for folder in changed_dirs
            if folder.parent.name == table
        )
