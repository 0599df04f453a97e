"""Skew-resistant ordered window aggregates.

A Spark window sorts each group in one task, which fails when one account owns a third of all
events. Here the table is range-partitioned by group and sort keys into evenly sized blocks, so a
large group spans many blocks. Each window runs within a block, and its result is merged with the
partial aggregates of the group's other blocks, using one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    named_struct,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from caretrail.sources.workspace import materialize

_GROUP = "_group"
_BLOCK = "_block"
_POSITION = "_position"


@dataclass(frozen=True)
class SequenceAggregate:
    """An aggregate over the rows preceding (or following) the current row in its group.

    ``aggregate`` must give the same result when applied to its own partial results. ``finish``
    merges the within-block result with the result from the other blocks; either can be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    finish: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def row_number() -> SequenceAggregate:
    """Return the 1-based row number within the group."""
    return running_count(lit(True))


def running_count(condition: Column) -> SequenceAggregate:
    """Count the rows that match the condition, up to and including the current row."""
    increment = when(condition, 1).otherwise(0)
    return SequenceAggregate(
        increment,
        F.sum,
        lambda local, carry: zeroifnull(local) + zeroifnull(carry) + increment,
    )


def previous(value: Column | str) -> SequenceAggregate:
    """Return the previous row's value (lag), or null for the first row."""
    return SequenceAggregate(
        _position_value_struct(value),
        F.max,
        lambda local, carry: coalesce(local, carry)["value"],
    )


def first_before(value: Column | str) -> SequenceAggregate:
    """Return the value from the group's first row, or null for the first row itself."""
    return SequenceAggregate(
        _position_value_struct(value),
        F.min,
        lambda local, carry: coalesce(carry, local)["value"],
    )


def next_value(value: Column | str) -> SequenceAggregate:
    """Return the next row's value (lead), or null for the last row."""
    return SequenceAggregate(
        _position_value_struct(value),
        F.min,
        lambda local, carry: coalesce(local, carry)["value"],
        looks_ahead=True,
    )


def max_before(value: Column) -> SequenceAggregate:
    """Return the maximum non-null value in the preceding rows."""
    return SequenceAggregate(value, F.max, greatest)


def min_after(value: Column) -> SequenceAggregate:
    """Return the minimum non-null value in the following rows."""
    return SequenceAggregate(value, F.min, least, looks_ahead=True)


def with_sequence_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: SequenceAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over rows partitioned by ``keys`` and sorted by ``order_by``.

    Rows that tie on ``order_by`` stay in one block, so it should end with a unique tiebreaker column.
    """
    blocks = _partition_into_blocks(df, keys, order_by).withColumn(
        _GROUP, struct(*keys)
    )
    block_summaries = blocks.groupBy(_GROUP, _BLOCK).agg(
        *(
            agg.aggregate(agg.value).alias(f"_block_{name}")
            for name, agg in aggregates.items()
        )
    )
    cross_block_aggs = block_summaries.select(
        _GROUP,
        _BLOCK,
        count("*").over(Window.partitionBy(_GROUP)).alias("_blocks"),
        *(
            agg.aggregate(col(f"_block_{name}"))
            .over(_window_spec([_GROUP], _BLOCK, agg))
            .alias(f"_far_{name}")
            for name, agg in aggregates.items()
        ),
    )
    # Only a block's first and last groups can span blocks, so the broadcast has at most two rows per block.
    boundary_aggs = broadcast(cross_block_aggs.filter(col("_blocks") > 1))
    result_columns = (
        agg.finish(
            agg.aggregate(agg.value).over(
                _window_spec([_GROUP, _BLOCK], _POSITION, agg)
            ),
            col(f"_far_{name}"),
        ).alias(name)
        for name, agg in aggregates.items()
    )
    return blocks.join(boundary_aggs, [_GROUP, _BLOCK], "left").select(
        *df.columns, *result_columns
    )


def _partition_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into sorted blocks, checkpointed so that all readers see the same sampled boundaries."""
    # Cache to avoid recomputing the input for sampling; the extra column keeps this separate from a caller's cache.
    cached = df.select("*", lit(0).alias(_BLOCK)).persist()
    try:
        partitioned = cached.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        return materialize(
            partitioned.withColumns(
                {_BLOCK: spark_partition_id(), _POSITION: monotonically_increasing_id()}
            )
        )
    finally:
        cached.unpersist()


def _window_spec(
    partition_by: Sequence[str], order_by: str, agg: SequenceAggregate
) -> WindowSpec:
    direction = desc if agg.looks_ahead else asc
    return (
        Window.partitionBy(*partition_by)
        .orderBy(direction(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _position_value_struct(value: Column | str) -> Column:
    return named_struct(lit("position"), col(_POSITION), lit("value"), value)
