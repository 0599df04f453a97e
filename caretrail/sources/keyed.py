"""Tables optimized for point lookups by key without a full scan.

Rows are hash-partitioned by key. Each partition is a single file, sorted by key and split into small
row groups, so Parquet min/max statistics prune a lookup to one row group. A Bloom filter skips that
row group too when the key is absent.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from caretrail.sources.store import (
    BUCKET_COLUMN,
    TableStore,
    Transaction,
    get_affected_partitions,
)
from caretrail.sources.tables import bloom_filter_options, create_literal_df

ROW_GROUP_BYTES = 1024 * 1024


def write_keyed(
    txn: Transaction,
    name: str,
    df: DataFrame,
    key_col: str,
    folders: int,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Overwrite the table with ``df``, laid out for lookups on the string column ``key_col``."""
    partitioned_df = df.withColumn(
        BUCKET_COLUMN, _hash_bucket(key_col, folders)
    ).repartitionById(folders, BUCKET_COLUMN)
    txn.replace(
        name,
        partitioned_df.sortWithinPartitions(BUCKET_COLUMN, key_col),
        partition_by=BUCKET_COLUMN,
        options={
            **bloom_filter_options(key_col),
            "parquet.block.size": row_group_bytes,
        },
        notes={"key": key_col, "folders": folders},
    )


def fetch_by_keys(
    store: TableStore, name: str, keys: Collection[str | None]
) -> DataFrame:
    """Return the rows that exactly match ``keys``. Duplicate, null and unknown keys are ignored."""
    lookup_keys = sorted(set(keys) - {None})
    keys_df = create_literal_df(
        store.spark, [(key,) for key in lookup_keys], "key string"
    )
    while True:
        layout = store.notes(name)
        df = store.read_partitions(
            name,
            get_affected_partitions(
                keys_df, _hash_bucket("key", layout.get("folders", 1))
            ),
        )
        if (
            store.notes(name) == layout
        ):  # Otherwise retry: a concurrent overwrite changed the partitioning
            return df.filter(col(layout["key"]).isin(lookup_keys)).drop(BUCKET_COLUMN)


def _hash_bucket(key_col: str, folders: int) -> Column:
    return pmod(F.hash(key_col), lit(folders))
