"""Generic DataFrame operations shared by the other operators."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    min_by,
    named_struct,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType

from caretrail.functions.measures import total

# 1 for an added row, -1 for a removed row.
SIGN_COL = "sign"


def stack_sources(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with typed nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like ``stack_sources``, adding each DataFrame's name as the first column."""
    return stack_sources(
        *(df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def union_with_sign(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Union added and removed rows, setting ``SIGN_COL`` to 1 and -1 respectively."""
    return added.withColumn(SIGN_COL, lit(1)).unionByName(
        removed.withColumn(SIGN_COL, lit(-1))
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = stack_sources(*single_row_dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def fingerprint(*tables: DataFrame) -> str:
    """Compute a short checksum of the tables' contents, independent of row order."""
    row_json = to_json(struct("*"), {"timeZone": "UTC"})
    hashes = (
        df.select(xxhash64(lit(index), row_json).alias("hash"))
        for index, df in enumerate(tables)
    )
    hash_sum = (
        stack_sources(*hashes).agg(F.sum(col("hash").cast("decimal(28, 0)"))).first()[0]
    )
    return f"{int(hash_sum or 0) % 2**64:016x}"


def explode_rows(columns: Sequence[str], rows: Sequence[Sequence]) -> Column:
    """Build a generator column that explodes each input row into ``rows``, given as columns or literals."""
    names = [lit(name) for name in columns]
    structs = (
        named_struct(*chain(*zip(names, map(lit, row), strict=True))) for row in rows
    )
    return inline(array(*structs))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key. Nulls sort lowest.

    Uses map-side partial aggregation, so even a heavily skewed key shuffles only one row per task.
    """
    max_row = max_by(struct(*df.columns), struct(*order_by))
    return df.groupBy(*keys).agg(max_row.alias("_row")).select("_row.*")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value per key."""
    min_row = min_by(struct(*df.columns), struct(*order_by))
    return df.groupBy(*keys).agg(min_row.alias("_row")).select("_row.*")


def join_aggregates(
    base_df: DataFrame, keys: Sequence[str], *agg_dfs: DataFrame
) -> DataFrame:
    """Left-join per-key aggregates to ``base_df``.

    For unmatched keys, counts default to 0 and flags to false; means and timestamps stay null.
    Sort-merge hints prevent broadcasting, because the aggregates grow with the data while their size
    estimates, derived from compressed JSON, are far too low.
    """
    defaults_by_type = {LongType(): 0, BooleanType(): False}
    defaults = {
        field.name: defaults_by_type[field.dataType]
        for agg_df in agg_dfs
        for field in agg_df.schema
        if field.name not in keys and field.dataType in defaults_by_type
    }
    joined = reduce(
        lambda acc, agg_df: acc.join(agg_df.hint("merge"), list(keys), "left"),
        agg_dfs,
        base_df,
    )
    return joined.fillna(defaults) if defaults else joined


def with_total_row(
    counts: DataFrame, key: str, group_scope: str, total_scope: str
) -> DataFrame:
    """Return counts per ``key`` plus a grand total row with a null key.

    The ``scope`` column is ``group_scope`` for per-key rows and ``total_scope`` for the total.
    Unlike ``rollup``, this returns the total row even when the input is empty.
    """
    measures = [name for name in counts.columns if name != key]
    scoped = counts.select(
        explode_rows(("scope", key), [(group_scope, col(key)), (total_scope, None)]),
        *measures,
    )
    total_placeholder = counts.sparkSession.range(1, numPartitions=1).select(
        lit(total_scope).alias("scope")
    )
    sums = (total(name).alias(name) for name in measures)
    return (
        scoped.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("scope", key)
        .agg(*sums)
    )
