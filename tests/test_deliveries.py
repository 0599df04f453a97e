"""Test CSV delivery ingestion and checksum-based file deduplication using synthetic files."""

from hashlib import sha256

import pytest

from caretrail.sources import deliveries
from caretrail.sources.store import TableStore, Transaction
from caretrail.sources.tables import SNAPSHOT_COLUMNS
from tests.support import configured, collect_by_key, collect_sorted_rows

HEADER = ",".join(SNAPSHOT_COLUMNS)
FIRST_CSV = (
    f'{HEADER}\na,"","{{""name"":\n ""São""}}", 1 ,,,,,,\nb,,,,,,,,,\nb,,,,,,,,,\n'
)
SECOND_CSV = f"{HEADER}\r\nc,,,,,,,,,last\r\n"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "raw"))


def test_ingestion_preserves_rows_and_skips_duplicate_files(inbox, store):
    (inbox / "1 first [a].csv").write_bytes(FIRST_CSV.encode())
    (inbox / "2 same load.csv").write_bytes(FIRST_CSV.encode())
    deliveries.ingest_deliveries(str(inbox), store)
    (inbox / "3 later.csv").write_bytes(FIRST_CSV.encode())
    (inbox / "4 other.CSV").write_bytes(SECOND_CSV.encode())
    deliveries.ingest_deliveries(str(inbox), store, files_per_load=1)
    deliveries.ingest_deliveries(str(inbox), store)

    raw_df = store.read(deliveries.RAW_DELIVERIES_TABLE)
    assert collect_sorted_rows(raw_df, *SNAPSHOT_COLUMNS[:4], "completed_date") == [
        ("a", "", '{"name":\n "São"}', " 1 ", None),
        *[("b", None, None, None, None)] * 2,
        ("c", None, None, None, "last"),
    ]
    assert collect_by_key(
        raw_df.select(*deliveries.LINEAGE_COLUMNS).distinct(),
        "file_name",
        "hash_checksum",
    ) == {
        "1 first [a].csv": sha256(FIRST_CSV.encode()).hexdigest(),
        "4 other.CSV": sha256(SECOND_CSV.encode()).hexdigest(),
    }
    assert list(
        collect_by_key(
            store.read(deliveries.FILE_MANIFEST_TABLE), "file_name", "loaded"
        ).values()
    ) == [True, False, False, True]


def test_checksum_matches_file_bytes_regardless_of_partitioning(spark, inbox, store):
    records = [f"user{i},,,,,,,,,é" for i in range(40)]
    contents = {
        "a.csv": "\n".join([HEADER, *records, ""]),
        "b reordered.csv": "\n".join([HEADER, *records[::-1], ""]),
        "c again.csv": "\n".join([HEADER, *records, ""]),
        "d unterminated.csv": "\n".join([HEADER, *records]),
        "e marked.csv": "\ufeff" + "\r\n".join([HEADER, *records, "", ""]),
        "f empty.csv": "",
    }
    for name, content in contents.items():
        (inbox / name).write_bytes(content.encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        deliveries.ingest_deliveries(str(inbox), store)
    manifest = collect_by_key(
        store.read(deliveries.FILE_MANIFEST_TABLE),
        "file_name",
        "loaded",
        "hash_checksum",
    )
    del contents["f empty.csv"]
    for name, content in contents.items():
        assert manifest[name] == (
            name != "c again.csv",
            sha256(content.encode()).hexdigest(),
        )
    assert store.read(deliveries.RAW_DELIVERIES_TABLE).count() == 4 * len(records)


def test_quoted_newlines_are_preserved_in_crlf_and_lf_files(inbox, store):
    for name, line_sep in (("crlf", "\r\n"), ("lf", "\n")):
        (inbox / f"{name}.csv").write_bytes(
            f'{HEADER}{line_sep}{name},"x\r\ny\nz",,,,,,,,end{line_sep}'.encode()
        )
    deliveries.ingest_deliveries(str(inbox), store)
    ingested_rows = collect_sorted_rows(
        store.read(deliveries.RAW_DELIVERIES_TABLE),
        "user_id",
        "email",
        "completed_date",
    )
    assert ingested_rows == [("crlf", "x\r\ny\nz", "end"), ("lf", "x\r\ny\nz", "end")]


def test_empty_inbox_creates_table_with_expected_columns(inbox, store):
    deliveries.ingest_deliveries(str(inbox), store)
    assert store.read(deliveries.RAW_DELIVERIES_TABLE).columns == [
        *SNAPSHOT_COLUMNS,
        *deliveries.LINEAGE_COLUMNS,
    ]


def test_invalid_header_aborts_entire_load(inbox, store):
    (inbox / "good.csv").write_bytes(SECOND_CSV.encode())
    (inbox / "bad.csv").write_bytes(
        FIRST_CSV.replace("user_id,email", "email,user_id").encode()
    )
    with pytest.raises(Exception, match="header does not conform"):
        deliveries.ingest_deliveries(str(inbox), store)
    assert store.names() == []


def test_retry_after_failure_between_data_and_manifest_writes_loads_exactly_once(
    inbox, store, monkeypatch
):
    (inbox / "first.csv").write_bytes(FIRST_CSV.encode())
    original_replace_partitions = Transaction.replace_partitions

    def fail_on_second_table(transaction, *args):
        if transaction.replaced:
            raise InterruptedError
        return original_replace_partitions(transaction, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "replace_partitions", fail_on_second_table)
        deliveries.ingest_deliveries(str(inbox), store)
    deliveries.ingest_deliveries(str(inbox), store)
    assert store.read(deliveries.RAW_DELIVERIES_TABLE).count() == 3
