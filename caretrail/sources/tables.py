"""Helpers for the flat snapshot, CSV I/O and DataFrames built from literal rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

# Legacy flat export: one row per user, journey and session. All columns are strings.
SNAPSHOT_COLUMNS = (
    "user_id",
    "email",
    "json_data_user",
    "first_form_ts",
    "journey_id",
    "enabled",
    "last_access_seconds",
    "session_number",
    "is_completed",
    "completed_date",
)
SNAPSHOT = StructType([StructField(name, StringType()) for name in SNAPSHOT_COLUMNS])

# RFC 4180 with a header. Whitespace is preserved, an unquoted empty field is null and "" is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Spark also reads "" as null unless nullValue is set to something else.
_UNUSED_NULL_SENTINEL = "\uffff\ufffe"


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read CSV with quoted multi-line fields. A header mismatch or a malformed record fails the job.

    ``line_end`` is the record separator. If None, it is auto-detected and a CRLF inside a field may be read as LF.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(paths, nullValue=_UNUSED_NULL_SENTINEL, lineSep=line_end)


def write_csv(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write CSV to a new directory, capping records per file because multi-line CSV is not splittable."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_records_per_file).csv(path)


def bloom_filter_options(column: str) -> dict[str, bool]:
    """Return Parquet writer options for a Bloom filter on ``column``, sized adaptively per row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def read_snapshot(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the flat snapshot from Parquet or CSV using its all-string schema."""
    if file_format == "csv":
        return read_csv(spark, path, SNAPSHOT, line_end=None)
    if file_format == "parquet":
        return spark.read.schema(SNAPSHOT).parquet(path)
    raise ValueError(f"The flat snapshot comes as parquet or csv, not as {file_format}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are embedded in the plan and need no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
