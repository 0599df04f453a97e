"""Tests that TableStore keeps only current rows in plain table directories and commits all changes or none."""

from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caretrail.sources import files
from caretrail.sources.sql_names import TableVersion
from caretrail.sources.store import TableStore, get_affected_partitions
from caretrail.sources.tables import create_literal_df
from tests.support import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "the store"))


@pytest.fixture
def table(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, value long")


def test_failed_transaction_leaves_tables_unchanged(store, table):
    with store.transaction() as txn:
        txn.replace_all({"a": table(("x", 1)), "b": table(("x", 1))})
    with pytest.raises(InterruptedError), store.transaction() as txn:
        assert collect_sorted_rows(txn.replace("a", table(("x", 2)))) == [("x", 2)]
        assert collect_sorted_rows(store.read("a")) == [("x", 1)]
        raise InterruptedError
    assert (
        collect_sorted_rows(store.read("a"))
        == collect_sorted_rows(store.read("b"))
        == [("x", 1)]
    )


def test_reading_table_path_directly_returns_only_current_rows(spark, store, table):
    refresh_times = []
    for value in (1, 2):
        with store.transaction() as txn:
            txn.replace("a", table(("x", value)))
            txn.replace("b", table(("x", value)), "csv")
        refresh_times.append(store.refreshed_at("a"))
    assert collect_sorted_rows(spark.read.parquet(f"{store.root}/a")) == [("x", 2)]
    assert collect_sorted_rows(spark.read.csv(f"{store.root}/b", header=True)) == [
        ("x", "2")
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{store.root}/_history/*/a")) == [
        ("x", 1)
    ]
    assert store.names() == ["a", "b"]
    assert refresh_times[0] < refresh_times[1]


def test_replace_partitions_overwrites_or_clears_only_specified_partitions(
    store, table
):
    steps = [
        ([], [], []),
        (
            [("a", 1), ("a", 1), ("b", 1), ("c", 1)],
            "abc",
            [("a", 1), ("a", 1), ("b", 1), ("c", 1)],
        ),
        ([("a", 3), ("d", 1)], "abd", [("a", 3), ("c", 1), ("d", 1)]),
        ([], "az", [("c", 1), ("d", 1)]),
    ]
    for rows, partitions, expected in steps:
        with store.transaction() as txn:
            assert (
                collect_sorted_rows(
                    txn.replace_partitions("t", table(*rows), list(partitions), "key")
                )
                == rows
            )
        assert collect_sorted_rows(store.read("t")) == expected
    assert (
        store.partitions("t")
        == get_affected_partitions(store.read("t"), "key")
        == ["c", "d"]
    )
    assert collect_sorted_rows(store.read_partitions("t", ["d", "z"])) == [("d", 1)]


def test_rejects_rows_outside_specified_partitions(store, table):
    with pytest.raises(ValueError, match="outside"), store.transaction() as txn:
        txn.replace_partitions("t", table(("a", 1), ("b", 1)), ["a"], "key")
    assert store.names() == []


@pytest.mark.parametrize("renames_done", range(9))
def test_next_transaction_completes_interrupted_commit(
    store, table, monkeypatch, renames_done
):
    with store.transaction() as txn:
        txn.replace("whole", table(("x", 1)))
        txn.replace_partitions(
            "parted", table(("x", 1), ("y", 1), ("z", 1)), ["x", "y", "z"], "key"
        )
    original_rename = files.rename
    remaining_renames = iter(range(renames_done))

    def rename_or_fail(*args):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(
        InterruptedError
    ), store.transaction() as txn:
        patch.setattr(files, "rename", rename_or_fail)
        txn.replace("whole", table(("x", 2)))
        txn.replace_partitions("parted", table(("x", 2)), ["x", "y"], "key")
    old_values = {"whole": [1], "parted": [1, 1, 1]}
    new_rows = {"whole": [("x", 2)], "parted": [("x", 2), ("z", 1)]}

    def read_with_pyarrow(name: str) -> list[int]:
        return pq.read_table(f"{store.root.removeprefix('file:')}/{name}")[
            "value"
        ].to_pylist()

    assert (store.names(), store.partitions("parted")) == (
        ["parted", "whole"],
        ["x", "z"],
    )
    for name, rows in new_rows.items():
        assert collect_sorted_rows(store.read(name)) == rows
        with suppress(FileNotFoundError, pa.ArrowInvalid):
            assert read_with_pyarrow(name) in (
                old_values[name],
                [value for _, value in rows],
            )
    with store.transaction():
        for name, rows in new_rows.items():
            assert (collect_sorted_rows(store.read(name)), read_with_pyarrow(name)) == (
                rows,
                [value for _, value in rows],
            )


def test_each_catalog_table_switches_atomically_during_commit(
    spark, store, table, monkeypatch
):
    def publish(value: int) -> None:
        with store.transaction() as txn:
            for name, bucket_column in (("plain", None), ("bucketed", "key")):
                txn.replace(name, table(("x", value), ("y", value)))
                txn.expose(name, "stepwise", bucket_column, buckets=2)

    def query_before_call(func):
        def wrapper(*args):
            observed_values.append(
                tuple(row.value for row in spark.sql(union_query).collect())
            )
            return func(*args)

        return wrapper

    publish(1)
    observed_values = []
    union_query = (
        "SELECT value FROM stepwise.plain UNION ALL SELECT value FROM stepwise.bucketed"
    )
    pre_commit_df = spark.sql(union_query)
    with monkeypatch.context() as patch:
        for target, attr_name in (
            (files, "rename"),
            (files, "create_text"),
            (TableVersion, "take_name"),
        ):
            patch.setattr(
                target, attr_name, query_before_call(getattr(target, attr_name))
            )
        publish(2)
    assert list(dict.fromkeys(observed_values)) == [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (2, 2, 2, 2),
    ]
    assert collect_sorted_rows(pre_commit_df) == [(1,)] * 4


def test_catalog_table_supports_schema_evolution_and_reregistration(
    spark, store, table
):
    with store.transaction() as txn:
        txn.replace("t", table(("x", 1)))
        txn.expose("t", "attached", "key", buckets=2)
    for value in (2, 3):
        with store.transaction() as txn:
            txn.replace("t", table(("x", value)).selectExpr("*", "true AS added"))
    assert len(spark.sql("SHOW TABLES IN attached LIKE 't*'").collect()) == 3
    spark.sql("DROP DATABASE attached CASCADE")
    store.attach_names()
    assert collect_sorted_rows(spark.table("attached.t")) == [("x", 3, True)]


def test_expose_rejects_name_collision_with_unrelated_table(spark, store, table):
    table(("x", 1)).write.saveAsTable("theirs")
    with pytest.raises(ValueError, match="belongs to"), store.transaction() as txn:
        txn.replace("theirs", table(("x", 2)))
        txn.expose("theirs", "default")
    assert (collect_sorted_rows(spark.table("theirs")), store.names()) == (
        [("x", 1)],
        [],
    )
