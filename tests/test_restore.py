"""Tests for rolling back published tables."""

import pytest

from caretrail.operators.audits import AuditFailedError
from caretrail.plans.curated.queries import publish_layers, restore_layers
from caretrail.sources.store import TableStore
from caretrail.sources.tables import create_literal_df
from tests.support import at, collect_sorted_rows


def test_previous_versions_exist_only_for_tables_fully_overwritten_together(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    for value in (1, 2):
        df = create_literal_df(spark, [("x", value)], "key string, value long")
        with store.transaction() as txn:
            txn.replace("whole", df)
            txn.replace_partitions("parted", df, ["x"], "key")
    assert [
        collect_sorted_rows(version.read("whole"))
        for version in store.earlier(["whole"])
    ] == [[("x", 1)]]
    assert store.earlier(["whole", "parted"]) == store.earlier(["unknown"]) == []
