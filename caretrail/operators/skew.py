"""Joins and group aggregates for data with heavily skewed keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, and
never splits the nullable side of an outer join. These operators do not rely on AQE unless noted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from caretrail.functions.measures import total
from caretrail.sources.workspace import materialize

# A lookup table up to this size is broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum number of salt buckets per hot key.
GROUP_SALT_BUCKETS = 4096

# Target rows per salt bucket; keys at or below this count are not worth salting.
ROWS_PER_PIECE = 10_000

# Only this many of the most frequent keys are salted; any other key has a negligible share of the rows.
MAX_HOT_KEYS = 100_000

# Flags hot-key rows in a bucketed table.
HOT_KEY_FLAG_COL = "crowded"

_SALT_COL = "_salt"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a much smaller table on a key that is skewed in ``rows``, such as the care unit.

    The lookup is eagerly materialized to measure its size. If small enough, it is broadcast to avoid
    shuffling ``rows``. Otherwise, this falls back to ``hot_key_join``.
    """
    lookup = materialize(lookup)
    size_bytes = lookup.agg(total(octet_length(to_json(struct("*"))))).first()[0]
    if size_bytes <= MAX_BROADCAST_BYTES:
        joined = rows.join(broadcast(lookup), key, how)
    else:
        joined = hot_key_join(rows, lookup, key, salt_by, how)
    return joined.select(
        *rows.columns, *(name for name in lookup.columns if name != key)
    )


def hot_key_join(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
    rows_per_piece: int | None = None,
) -> DataFrame:
    """Inner- or left-join a large table with few rows per key, such as the participants, salting only hot keys.

    ``rows`` is read twice: a first pass counts rows per key to choose its number of salt buckets. Only
    parent rows with hot keys are replicated. The broadcast hot key list has at most ``MAX_HOT_KEYS`` hashes.
    """
    # Cast to the same type so equal keys hash identically on both sides.
    key_hash = xxhash64(col(key).cast(rows.schema[key].dataType.simpleString()))
    hot_keys = _find_hot_keys(rows, key_hash, rows_per_piece or ROWS_PER_PIECE)
    num_salts = least(coalesce("_pieces", lit(1)), lit(GROUP_SALT_BUCKETS)).cast("int")
    rows = rows.withColumn("_hash", key_hash).join(broadcast(hot_keys), "_hash", "left")
    parents = parents.withColumn("_hash", key_hash).join(
        broadcast(hot_keys), "_hash", "left"
    )
    salted = rows.withColumn(_SALT_COL, _salt(salt_by, num_salts)).drop(
        "_hash", "_pieces"
    )
    replicated = parents.withColumn(
        _SALT_COL, explode(sequence(lit(0), num_salts - 1))
    ).drop("_hash", "_pieces")
    return salted.join(replicated.hint("merge"), [key, _SALT_COL], how).drop(_SALT_COL)


def lookup_anti_join(
    rows: DataFrame, keys_df: DataFrame, salt_by: Sequence[str]
) -> DataFrame:
    """Anti-join using ``lookup_join``: return the rows with no match in the single-column ``keys_df``."""
    lookup = keys_df.distinct().withColumn("_listed", lit(True))
    return (
        lookup_join(rows, lookup, keys_df.columns[0], salt_by, "left")
        .filter(isnull("_listed"))
        .drop("_listed")
    )


def with_crowded_flag(rows: DataFrame, key: str) -> DataFrame:
    """Add ``HOT_KEY_FLAG_COL``, true for the most frequent keys that are worth salting. ``rows`` is read twice."""
    hot_keys = _find_hot_keys(rows, xxhash64(key), ROWS_PER_PIECE)
    joined = rows.withColumn("_hash", xxhash64(key)).join(
        broadcast(hot_keys), "_hash", "left"
    )
    return joined.select(*rows.columns, isnotnull("_pieces").alias(HOT_KEY_FLAG_COL))


def bucketed_join(
    non_hot_rows: DataFrame, hot_rows: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Inner-join a table split on ``HOT_KEY_FLAG_COL`` to ``parents``, which has the same bucketing.

    Non-hot keys use a bucketed join with no shuffle. Hot-key rows stay distributed across their files
    and are lookup-joined to their parents, which cover at most ``MAX_HOT_KEYS`` keys.
    """
    hot_keys = hot_rows.select(xxhash64(key).alias("_hash")).distinct()
    hot_parents = parents.join(
        broadcast(hot_keys), xxhash64(key) == col("_hash"), "left_semi"
    )
    non_hot_joined = non_hot_rows.join(parents.hint("merge"), key)
    return lookup_join(hot_rows, hot_parents, key, hot_rows.columns).unionByName(
        non_hot_joined
    )


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: Sequence[str],
    **aggs: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row like an unbounded window, salting to spread each group across tasks.

    Each aggregate is a (function, column) pair using ``F.sum``, ``F.min`` or ``F.max``. ``rows`` is read twice.
    """
    salted = rows.withColumn(_SALT_COL, _salt(salt_by, GROUP_SALT_BUCKETS))
    partials = salted.groupBy(key, _SALT_COL).agg(
        *(func(value).alias(name) for name, (func, value) in aggs.items())
    )
    totals = partials.withColumns(
        {
            name: func(name).over(Window.partitionBy(key))
            for name, (func, _) in aggs.items()
        }
    )
    return salted.join(totals.hint("merge"), [key, _SALT_COL]).drop(_SALT_COL)


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, salt_by: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``parents`` to ``children`` when a single parent may have most of the child rows.

    Runs as an inner join unioned with the unmatched parents. With ``salt_by``, the inner join is a
    ``hot_key_join``; otherwise, skew handling is left to AQE.
    """
    unmatched = parents.join(
        children.select(key).distinct().hint("merge"), key, "left_anti"
    )
    matched = parents.join(children.hint("merge"), key)
    if salt_by:
        matched = hot_key_join(children, parents, key, salt_by).select(*matched.columns)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row by its ``count`` column, which must be positive. Large counts are split across tasks."""
    columns = [name for name in rows.columns if name != count]
    chunk_starts = explode(sequence(lit(1), col(count), lit(ROWS_PER_PIECE)))
    chunks = rows.withColumn("_start", chunk_starts).repartition(*columns, "_start")
    repeats = explode(
        sequence("_start", least(col("_start") + (ROWS_PER_PIECE - 1), col(count)))
    )
    return chunks.select(*columns, repeats).select(*columns)


def _find_hot_keys(rows: DataFrame, key_hash: Column, rows_per_piece: int) -> DataFrame:
    return materialize(
        rows.groupBy(key_hash.alias("_hash"))
        .agg(ceil(F.count("*") / rows_per_piece).alias("_pieces"))
        .filter(col("_pieces") > 1)
        .orderBy(desc("_pieces"), "_hash")
        .limit(MAX_HOT_KEYS)
    )


def _salt(columns: Sequence[str], num_salts: Column | int) -> Column:
    """Compute a deterministic salt from ``columns``, so a retried task sends each row to the same partition."""
    return pmod(xxhash64(*columns), lit(num_salts)).cast("int")
