"""Readers for raw collections: JSON documents in a metadata envelope, stored as snapshots or change logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from caretrail.sources import files

ENVELOPE_SCHEMA = StructType(
    [
        StructField("document_name", StringType()),
        StructField("document_id", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("event_id", StringType()),
        StructField("operation", StringType()),
        StructField("json_data", StringType()),
        StructField("old_data", StringType()),
        StructField("path_params", StringType()),
    ]
)

# Legacy names that some exports use for envelope columns. Matching is case-insensitive.
LEGACY_COLUMN_NAMES = {"json_data": "data", "changed_at": "timestamp"}

# Columns that every raw table must have. Any other missing column is read as null.
REQUIRED_COLUMNS = ("document_name", "document_id", "json_data")

STORED_COLLECTIONS = ("users", "journeys", "sessions")
LOGGED_COLLECTIONS = (*STORED_COLLECTIONS, "notifications", "patient_feedback")

# Maximum files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 10_000

# Session config for tables stored as a few non-splittable files: rows are repartitioned into this
# many partitions before parsing. If unset, raw rows are never shuffled.
PARSE_TASKS_SETTING = "spark.caretrail.parseTasks"

_READ_SCHEMA = StructType(
    [
        *ENVELOPE_SCHEMA,
        *(
            StructField(legacy_name, ENVELOPE_SCHEMA[name].dataType)
            for name, legacy_name in LEGACY_COLUMN_NAMES.items()
        ),
    ]
)


class EnvelopeError(ValueError):
    """Raised when a raw table is missing a required envelope column."""


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw table with the envelope schema. Only the column names of the file schema are validated."""
    df = spark.read.schema(_READ_SCHEMA).parquet(path)
    _check_required_columns(df, path)
    num_partitions = spark.conf.get(PARSE_TASKS_SETTING, None)
    return (
        _normalize_envelope(df).repartition(int(num_partitions))
        if num_partitions
        else _normalize_envelope(df)
    )


def read_stored(spark: SparkSession, source: str, collection: str) -> DataFrame:
    """Read a collection's stored snapshot, with one unparsed row per current document."""
    return read_documents(spark, f"{source}/{collection}_raw_latest.parquet")


def read_changes(spark: SparkSession, source: str, collection: str) -> DataFrame:
    """Read a collection's change log, with one unparsed row per delivery of a change event."""
    return read_documents(spark, f"{source}/{collection}_raw_changelog.parquet")


def stream_changes(
    spark: SparkSession,
    source: str,
    collection: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a collection's change log as a file stream."""
    path = f"{source}/{collection}_raw_changelog.parquet"
    _check_required_columns(spark.read.schema(_READ_SCHEMA).parquet(path), path)
    if files.is_file(spark, path):
        # The streaming file source accepts only directories and globs, so use a glob that matches just this file.
        path = f"{files.escape_glob(path[:-1])}[{path[-1]}]"
    return _normalize_envelope(
        spark.readStream.schema(_READ_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _check_required_columns(df: DataFrame, path: str) -> None:
    actual_columns = {name.lower() for name in files.read_parquet_column_names(df)}
    missing = [
        name
        for name in REQUIRED_COLUMNS
        if not actual_columns & {name, LEGACY_COLUMN_NAMES.get(name)}
    ]
    if actual_columns and missing:
        raise EnvelopeError(f"{path} lacks the required column(s) {', '.join(missing)}")


def _normalize_envelope(df: DataFrame) -> DataFrame:
    """Coalesce current and legacy columns, since column names can differ between files of the same table."""
    coalesced = {
        name: coalesce(name, legacy_name).alias(name)
        for name, legacy_name in LEGACY_COLUMN_NAMES.items()
    }
    return df.select(*(coalesced.get(name, name) for name in ENVELOPE_SCHEMA.names))
