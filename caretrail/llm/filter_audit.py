"""Count the documents each quality filter removes under every filter ordering, using sorted posting lists.

Filters overlap, so a document that fails several is attributed to whichever runs first. The audit reads
each text once and stores, per corpus part and id range, the sorted ids that fail each filter. A filter
removes its own list minus the union of the preceding filters' lists. These unions and differences are
galloping merges (Demaine et al., 2000). The ranges are disjoint, so their counts can be summed, which
lets a part of any size be distributed over many tasks.

Only the set of preceding filters matters, not their order, so k filters need k * 2**(k - 1) set
differences for all k! orderings.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from caretrail.llm.corpus import deduplicate_by_id, staged
from caretrail.operators.skew import hot_key_join
from caretrail.sources.tables import create_literal_df

# Thresholds for the standard filters.
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = "[#$%&*|]"

# Seven filters already produce 35,280 rows per part, one for each step of each ordering.
MAX_FILTERS = 7

_FINGER_INTERVAL = 16
_RANGES_PER_BATCH = 64
_ROWS_PER_BATCH = 8192
_CAPITALS = string.ascii_uppercase.encode()

_POSTING_LISTS_TYPE = pa.list_(pa.list_(pa.int64()))
_POSTINGS_SCHEMA = pa.schema(
    {
        "part": pa.string(),
        **dict.fromkeys(("first_id", "last_id", "documents"), pa.int64()),
        **dict.fromkeys(("failing", "marked"), _POSTING_LISTS_TYPE),
    }
)


def galloping_search(ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the left insertion point in ``ids`` for each of ``targets``. Both must be sorted ascending.

    Each search starts at a finger (the position found for a slightly smaller target), doubles its stride
    until it would overshoot, then halves it. The cost is logarithmic in the distance covered, not in the
    list length. Each stride is vectorised across all searches, and the fingers are found recursively.
    """
    positions = np.zeros(len(targets), np.int64)
    if not len(ids):
        return positions
    if len(targets) > 1:
        positions = galloping_search(ids, targets[::_FINGER_INTERVAL]).repeat(
            _FINGER_INTERVAL
        )[: len(targets)]

    def advance(searches: np.ndarray, stride: int) -> np.ndarray:
        probes = positions[searches] + (stride - 1)
        advanced = searches[
            (probes < len(ids)) & (ids.take(probes, mode="clip") < targets[searches])
        ]
        positions[advanced] += stride
        return advanced

    active = [advance(np.arange(len(targets)), 1)]
    while len(active[-1]):
        active.append(advance(active[-1], 2 ** len(active)))
    for power in reversed(range(len(active) - 1)):
        advance(active[power], 2**power)
    return positions


def isin_sorted(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` present in ``ids``, both sorted ascending. Negate it for the set difference."""
    return (
        ids.take(galloping_search(ids, values), mode="clip") == values
        if len(ids)
        else np.zeros(len(values), bool)
    )


def union(lists: Sequence[np.ndarray]) -> np.ndarray:
    """Merge and deduplicate sorted id lists, inserting the shorter ones into the longest by galloping search."""

    def merge(ids: np.ndarray, new_ids: np.ndarray) -> np.ndarray:
        return np.insert(ids, galloping_search(ids, new_ids), new_ids)

    merged = (
        reduce(merge, sorted(lists, key=len, reverse=True))
        if lists
        else np.empty(0, np.int64)
    )
    return np.delete(merged, np.flatnonzero(merged[1:] == merged[:-1]))


def build_posting_lists(
    docs: DataFrame, part: Column, filters: Sequence[Column], marks: Sequence[Column]
) -> DataFrame:
    """Return the document count and the sorted ids matching each filter and mark, per ``part`` and id range.

    Range boundaries are derived from the actual ids, so ranges stay balanced even if the ids are skewed.
    """
    conditions = [
        bool_or(condition).eqNullSafe(True) for condition in (*filters, *marks)
    ]
    num_filters = len(filters)

    def iter_range_postings(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = batch["doc_id"].to_numpy()
        parts = pc.run_end_encode(batch["part"])
        masks = (
            batch["holds"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(ids), -1)
            .T
        )
        for part_name, (start, end) in zip(
            parts.values.to_pylist(), pairwise([0, *parts.run_ends.to_pylist()])
        ):
            postings = [ids[start:end][mask[start:end]] for mask in masks]
            yield part_name, ids[start], ids[end - 1], end - start, postings[
                :num_filters
            ], postings[num_filters:]

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batched(iter_range_postings(batch), _RANGES_PER_BATCH):
                yield pa.record_batch(list(zip(*chunk)), _POSTINGS_SCHEMA)

    part_col = make_valid_utf8(coalesce(F.max(part.cast("string")), lit("")))
    filter_results = (
        docs.where(isnotnull("doc_id"))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(part_col.alias("part"), array(*conditions).alias("holds"))
    )
    df = staged(filter_results, "filter-verdicts").repartitionByRange("part", "doc_id")
    return df.sortWithinPartitions("part", "doc_id").mapInArrow(
        index_partition, from_arrow_schema(_POSTINGS_SCHEMA)
    )


def audit_filters(
    docs: DataFrame,
    part: Column,
    filters: Mapping[str, Column],
    marks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps each filter name to its failure condition. ``filter_order`` joins those names with
    ``>``, or with no separator if all are single characters. The counts are:

    - ``kept``: remaining after the step.
    - ``removed``: removed by the step.
    - ``redundant``: failing the step's filter but already removed.
    - ``unique_fails``: failing only the step's filter.
    - ``<mark>_lost``: removed by the step and matching that condition in ``marks``.
    - ``shapley``: the filter's removals summed over all orderings (its Shapley value times their number).

    A null condition is false, and a null part becomes the empty string. Rows with a null ``doc_id`` are
    dropped. Rows with the same id count as one document, which takes their maximum part and meets a
    condition if any of them does. Other columns are ignored, and an empty input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"All orders can be listed for 1 to {MAX_FILTERS} filters, not for {len(filters)}"
        )
    if any(">" in name for name in filters):
        raise ValueError(
            "No filter's name may contain '>', or different orders could be spelled alike"
        )
    marks = marks or {}
    loss_cols = [f"{name}_lost" for name in marks]
    metric_cols = ["kept", "removed", "redundant", *loss_cols]
    schema = pa.schema(
        {
            "part": pa.string(),
            **dict.fromkeys(("earlier", "filter", *metric_cols), pa.int64()),
        }
    )

    def count_removals(postings: pa.StructScalar) -> Iterator[tuple]:
        """Yield counts for each filter and each set of preceding filters, encoded as the bitmask ``earlier``."""
        name = postings["part"].as_py()
        num_docs = postings["documents"].as_py()
        failing, marked = (
            [ids.values.to_numpy() for ids in postings[kind].values]
            for kind in ("failing", "marked")
        )
        mark_masks = [
            [isin_sorted(marked_ids, ids) for marked_ids in marked] for ids in failing
        ]
        for earlier in range(2 ** len(failing) - 1):
            already_removed = union(
                [ids for i, ids in enumerate(failing) if earlier >> i & 1]
            )
            for i, ids in enumerate(failing):
                if not earlier >> i & 1:
                    is_new = ~isin_sorted(already_removed, ids)
                    removed = np.count_nonzero(is_new)
                    lost = (np.count_nonzero(is_new & mask) for mask in mark_masks[i])
                    yield name, earlier, i, num_docs - len(
                        already_removed
                    ) - removed, removed, len(ids) - removed, *lost

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for postings in batch.to_struct_array()
            for row in count_removals(postings)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema)

    counts = (
        build_posting_lists(docs, part, list(filters.values()), list(marks.values()))
        .mapInArrow(audit_partition, from_arrow_schema(schema))
        .groupBy("part", "earlier", "filter")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    filter_window = Window.partitionBy("part", "filter")
    removed_when_last = when(col("step") == len(filters), col("removed"))
    return counts.join(
        broadcast(_build_filter_steps(docs.sparkSession, list(filters))),
        ["earlier", "filter"],
    ).select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        F.max(removed_when_last).over(filter_window).alias("unique_fails"),
        *loss_cols,
        F.sum("removed").over(filter_window).alias("shapley"),
    )


def _build_filter_steps(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    separator = "" if all(len(name) == 1 for name in names) else ">"
    steps = (
        (
            separator.join(names[i] for i in order),
            position + 1,
            sum(1 << i for i in order[:position]),
            filter_index,
        )
        for order in permutations(range(len(names)))
        for position, filter_index in enumerate(order)
    )
    return create_literal_df(
        spark, steps, "filter_order string, step int, earlier long, filter long"
    )


def text_measures(docs: DataFrame, part: Column) -> DataFrame:
    """Return each document's ``part`` and the text metrics used by ``standard_filters``.

    Words are split on ASCII whitespace and are case-sensitive. ``is_copy`` is true if a document with a
    smaller id, in any part, has the same text. Null text is treated as empty, and texts are never truncated.
    Null and duplicate ids are handled by ``deduplicate_by_id``, and other columns are ignored.
    """

    @arrow_udf("array<long>")
    def text_counts_udf(texts: pa.Array) -> pa.Array:
        def compute_counts(text: bytes) -> tuple[int, int, int]:
            words = text.split()
            return (
                len(words),
                len(set(words)),
                len(text) - len(text.translate(None, _CAPITALS)),
            )

        return pa.array(
            [compute_counts(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    text = coalesce("text", lit(""))
    metrics = deduplicate_by_id(docs).select(
        "doc_id",
        part.alias("part"),
        text_counts_udf(text.cast("binary")).alias("counts"),
        length(text).cast("long").alias("chars"),
        text.rlike(SYMBOLS).alias("has_symbol"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    metrics = staged(metrics, "text-measures")
    originals = metrics.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    return hot_key_join(
        metrics, originals.where(col("copies") > 1), "digest", ["doc_id"], "left"
    ).select(
        "doc_id",
        "part",
        *(
            col("counts")[i].alias(name)
            for i, name in enumerate(("words", "distinct_words", "capitals"))
        ),
        "chars",
        "has_symbol",
        (col("doc_id") > col("original")).eqNullSafe(True).alias("is_copy"),
    )


def standard_filters() -> dict[str, Column]:
    """Return the standard failure conditions on ``text_measures`` columns.

    A: too short, B: repetitive, C: too much uppercase, D: contains ``SYMBOLS``, E: exact duplicate.
    """
    return {
        "A": col("words") < MIN_WORDS,
        "B": 100 * col("distinct_words") < MIN_DISTINCT_PERCENT * col("words"),
        "C": 100 * col("capitals") > MAX_CAPITAL_PERCENT * col("chars"),
        "D": col("has_symbol"),
        "E": col("is_copy"),
    }


def audit_standard_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the standard filters per ``source``, counting the good and toxic documents removed at each step.

    A document is good or toxic if any of its ``labels`` has ``quality`` or ``toxic`` equal to 1; nulls are ignored.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    metrics = text_measures(docs, col("source")).join(
        doc_labels.hint("merge"), "doc_id", "left"
    )
    return audit_filters(
        metrics,
        col("part"),
        standard_filters(),
        {"good": col("good"), "toxic": col("toxic")},
    )


def filter_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report removal counts per document source for all 120 orderings of the five standard filters."""
    return audit_standard_filters(
        *(
            spark.read.parquet(f"{source_dir}/{name}.parquet")
            for name in ("documents", "labels")
        )
    )
