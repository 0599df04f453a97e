"""Tests for participant lookups and data skipping when fetching by key."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, sha2

from caretrail.plans.cohort.queries import participant_lookup
from caretrail.sources import keyed
from caretrail.sources.store import TableStore
from tests.support import count_scanned_rows

PROFILE_COLUMNS = [
    "user_id",
    "ubs_name",
    "ubs_city",
    "gender_label",
    "phq_score",
    "gad_score",
    "phq_nivel",
    "gad_nivel",
]
PROGRESS_COLUMNS = ["user_id", "total_sessions", "completed_sessions", "completion_pct"]
SCORE = ["instrument", "score", "data_avaliacao", "status_score", "contexto"]


@pytest.fixture(scope="module")
def published(spark, awkward, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("pages"))
    return target, participant_lookup(spark, awkward, target)


def test_lookup_by_id_reads_only_from_store(spark, published):
    target, lookup_df = published
    first, second, third = sorted(lookup_df.collect())[:3]
    ids = [
        first.user_id,
        second.user_id,
        second.user_id,
        f"{third.user_id}\t",
        None,
        "nobody",
    ]
    assert sorted(
        participant_lookup(spark, "/no/such/source", target, ids).collect()
    ) == [first, second]
    assert participant_lookup(spark, "/no/such/source", target, [None]).isEmpty()


def test_lookup_scans_one_row_group_for_existing_key_and_none_for_missing_key(
    spark, tmp_path, record_property
):
    store = TableStore(spark, str(tmp_path))
    key_col = format_string("user%06d", col("id") * 2).alias("key")
    df = spark.range(100_000).select(key_col).withColumn("value", sha2("key", 256))
    with store.transaction() as txn:
        keyed.write_keyed(txn, "t", df, "key", folders=4, row_group_bytes=2**16)
    footers = [pq.read_metadata(path) for path in (tmp_path / "t").glob("*/*.parquet")]
    row_group_sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]

    hit_df = keyed.fetch_by_keys(store, "t", ["user123456"])
    miss_df = keyed.fetch_by_keys(store, "t", ["user123457"])
    assert (len(hit_df.collect()), len(miss_df.collect())) == (1, 0)
    assert (
        0
        == count_scanned_rows(miss_df)
        < count_scanned_rows(hit_df)
        <= max(row_group_sizes)
        < 100_000 / 40
    )
    record_property(
        "row groups, rows read", (len(row_group_sizes), count_scanned_rows(hit_df))
    )
