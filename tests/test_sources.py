"""Tests for envelope schema drift in raw tables, flat snapshot reads and the shared scratch directory."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from caretrail.plans.cohort.queries import dashboard_cohort
from caretrail.plans.raw.queries import flat_snapshot_load
from caretrail.sources import workspace
from caretrail.sources.documents import ENVELOPE_SCHEMA, EnvelopeError, read_documents
from caretrail.sources.tables import read_snapshot, write_csv
from tests.support import SCHEMAS, assert_tables_equal, at, collect_by_key, user


def write_users(path, *rows, renamed=None, dropped=()):
    table = pa.Table.from_pylist(list(rows), SCHEMAS["users_raw_latest"]).drop_columns(
        list(dropped)
    )
    path.parent.mkdir(exist_ok=True)
    pq.write_table(table.rename_columns(renamed or {}), path)


def test_read_documents_normalizes_column_names_across_files(spark, tmp_path):
    table_path = tmp_path / "users 100%"
    users = [user(user_id) for user_id in "abc"]
    write_users(
        table_path / "1.parquet",
        users[0],
        renamed={"json_data": "DATA", "changed_at": "timestamp"},
    )
    write_users(
        table_path / "2.parquet",
        users[1],
        renamed={"json_data": "data"},
        dropped=["path_params"],
    )
    write_users(table_path / "3.parquet", users[2])
    documents_df = read_documents(spark, str(table_path))
    assert documents_df.schema == ENVELOPE_SCHEMA
    assert collect_by_key(
        documents_df, "document_id", "json_data", "changed_at", "path_params"
    ) == {
        row["document_id"]: (row["json_data"], at("2026-04-01"), path_params)
        for row, path_params in zip(users, ["{}", None, "{}"], strict=True)
    }


@pytest.mark.parametrize("column", ["document_name", "document_id", "json_data"])
def test_error_names_missing_required_column(spark, tmp_path, column):
    write_users(tmp_path / "users.parquet", user("a"), dropped=[column])
    with pytest.raises(EnvelopeError, match=column):
        read_documents(spark, str(tmp_path / "users.parquet"))


def test_missing_table_raises_instead_of_returning_empty_cohort(spark, tmp_path):
    with pytest.raises(AnalysisException, match="users_raw_latest"):
        dashboard_cohort(spark, str(tmp_path))


def test_csv_snapshot_matches_parquet(spark, awkward, tmp_path):
    snapshot_df = read_snapshot(spark, f"{awkward}/flat_snapshot.parquet")
    write_csv(snapshot_df, str(tmp_path / "flat_snapshot.csv"))
    assert_tables_equal(
        read_snapshot(spark, str(tmp_path / "flat_snapshot.csv"), "csv"), snapshot_df
    )
    assert_tables_equal(
        flat_snapshot_load(spark, str(tmp_path), file_format="csv"),
        flat_snapshot_load(spark, awkward),
    )


def test_scratch_output_uses_configured_checkpoint_dir(spark):
    assert workspace.new_output_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
