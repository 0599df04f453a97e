"""Ingestion of CSV deliveries into the raw layer, with lineage and deduplication by file content.

A manifest records every discovered file. Each load adds one partition to the raw table and one to the
manifest in a single transaction, so an interrupted run neither loses a file nor loads it twice.
"""

import codecs
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    substring_index,
)
from pyspark.sql.types import StructType

from caretrail.functions.times import instant
from caretrail.sources import files
from caretrail.sources.store import TableStore, Transaction
from caretrail.sources.tables import SNAPSHOT, read_csv

RAW_DELIVERIES_TABLE = "raw_deliveries"
FILE_MANIFEST_TABLE = "delivered_files"
LINEAGE_COLUMNS = (
    "load_id",
    "file_name",
    "source_system",
    "import_timestamp",
    "hash_checksum",
    "schema_version",
)

# Maximum files per load when ingesting a backlog. Bounds the size of the broadcast file list.
FILES_PER_LOAD = 10_000

_FILE_KEY_COLUMNS = ["path", "length", "modified_at"]


def ingest_deliveries(
    input_dir: str,
    store: TableStore,
    schema: StructType = SNAPSHOT,
    source_system: str = "flat_export",
    schema_version: str = "v1",
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Append the rows of new ``*.csv`` files under ``input_dir`` to ``RAW_DELIVERIES_TABLE``, unchanged.

    The checksum is the SHA-256 of the whole file, regardless of size, so that the sender can verify it. Files
    with duplicate content are recorded in ``FILE_MANIFEST_TABLE`` but not loaded.
    """
    while True:
        with store.transaction() as txn:
            new_files = _list_files(store.spark, input_dir)
            if FILE_MANIFEST_TABLE in store:
                new_files = new_files.join(
                    store.read(FILE_MANIFEST_TABLE), _FILE_KEY_COLUMNS, "left_anti"
                )
            paths = [
                files.escape_glob(row.path)
                for row in new_files.orderBy("modified_at", "path").take(files_per_load)
            ]
            if paths or RAW_DELIVERIES_TABLE not in store:
                load_id = uuid4().hex
                load_metadata = {
                    "load_id": lit(load_id),
                    "source_system": lit(source_system),
                    "import_timestamp": instant(datetime.now(UTC)),
                    "schema_version": lit(schema_version),
                }
                _load_batch(
                    _compute_checksums(store.spark, paths).withColumns(load_metadata),
                    load_id,
                    schema,
                    txn,
                )
        if len(paths) < files_per_load:
            return


def _list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return one row of metadata per CSV file without opening the files."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    return reader.load(paths).select(
        "path",
        "length",
        col("modificationTime").alias("modified_at"),
        col("_metadata.file_path").alias("file_uri"),
        substring_index("path", "/", -1).alias("file_name"),
    )


def _compute_checksums(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the files with their SHA-256 and header ``line_end``. Each file is streamed through a single task."""

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (file_uri, file_size), file_rows in groupby(rows, itemgetter(0, 1)):
            # The text reader strips the BOM and the trailing newline. The missing byte count shows which
            # were present, but only at the end of the file, so hash both with and without a BOM.
            header = next(file_rows)[2]
            hash_without_bom = hashlib.sha256(header)
            hash_with_bom = hashlib.sha256(codecs.BOM_UTF8 + header)
            missing_bytes = file_size - len(header)
            for _, _, line in file_rows:
                hash_without_bom.update(b"\n" + line)
                hash_with_bom.update(b"\n" + line)
                missing_bytes -= len(line) + 1
            bom_count, trailing_newlines = divmod(missing_bytes, len(codecs.BOM_UTF8))
            digest = hash_with_bom if bom_count else hash_without_bom
            digest.update(b"\n" * trailing_newlines)
            line_end = re.search(rb"\r\n?|\n", header + b"\n")[0].decode()
            yield pa.record_batch(
                {
                    "file_uri": [file_uri],
                    "hash_checksum": [digest.hexdigest()],
                    "line_end": [line_end],
                }
            )

    checksums = (
        spark.read.text(paths, lineSep="\n")
        .select(
            "_metadata.*",
            monotonically_increasing_id().alias("number"),
            col("value").cast("binary"),
        )
        .repartition("file_path")
        .sortWithinPartitions("file_path", "file_block_start", "number")
        .select("file_path", "file_size", "value")
        .mapInArrow(
            hash_files, "file_uri string, hash_checksum string, line_end string"
        )
    )
    empty_file_defaults = {
        "hash_checksum": hashlib.sha256().hexdigest(),
        "line_end": "\n",
    }
    return (
        _list_files(spark, paths)
        .join(checksums, "file_uri", "left")
        .fillna(empty_file_defaults)
    )


def _load_batch(
    batch_files: DataFrame, load_id: str, schema: StructType, txn: Transaction
) -> None:
    manifest = (
        txn.store.read(FILE_MANIFEST_TABLE)
        if FILE_MANIFEST_TABLE in txn.store
        else batch_files.limit(0)
    )
    known_checksums = manifest.select(
        "hash_checksum", lit(True).alias("known")
    ).distinct()
    is_first_copy = (
        row_number().over(
            Window.partitionBy("hash_checksum").orderBy("modified_at", "path")
        )
        == 1
    )
    manifest_entries = (
        batch_files.join(known_checksums, "hash_checksum", "left")
        .withColumn("loaded", col("known").isNull() & is_first_copy)
        .drop("known")
    )
    files_to_load = txn.replace_partitions(
        FILE_MANIFEST_TABLE, manifest_entries, [load_id], "load_id"
    ).filter(col("loaded"))

    # An explicit line separator makes the CSV reader preserve line endings inside quoted fields.
    paths_by_line_end = {"\n": []}
    for path, line_end in files_to_load.select("path", "line_end").collect():
        paths_by_line_end.setdefault(line_end, []).append(files.escape_glob(path))
    all_records = None
    for line_end, paths in paths_by_line_end.items():
        records = read_csv(files_to_load.sparkSession, paths, schema, line_end)
        records = records.withColumn("file_uri", col("_metadata.file_path"))
        all_records = (
            records if all_records is None else all_records.unionByName(records)
        )
    records_with_lineage = all_records.join(
        broadcast(files_to_load), "file_uri"
    ).select(*schema.names, *LINEAGE_COLUMNS)
    txn.replace_partitions(
        RAW_DELIVERIES_TABLE, records_with_lineage, [load_id], "load_id"
    )
