"""Change log operators: derive the current state of each document and profile the raw tables.

Changes to a document are ordered by ``changed_at``, with ``event_id`` as the tiebreaker, so the
resulting state is unaffected by arrival order or duplicate deliveries.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from caretrail.functions.payload import is_object
from caretrail.functions.text import is_filled
from caretrail.functions.times import instant
from caretrail.operators.flatten import flatten_documents
from caretrail.operators.reshape import (
    max_row_per_key,
    union_with_label,
    join_aggregates,
)
from caretrail.sources.tables import create_literal_df

DOCUMENT_NAME_COL = "document_name"
CHANGE_ORDER = ("changed_at", "event_id")
CHANGE_KEY = [DOCUMENT_NAME_COL, "event_id"]

_READABLE_FIELD = {"readable": is_object()}


def is_deletion() -> Column:
    """Return whether a change deletes its document."""
    return col("operation").eqNullSafe("DELETE")


def change_version() -> Column:
    """Return a sort key that orders a document's changes from oldest to newest."""
    return struct(*CHANGE_ORDER)


def get_latest_changes(changelog: DataFrame) -> DataFrame:
    """Return the latest change for each document, including deletions."""
    return max_row_per_key(changelog, [DOCUMENT_NAME_COL], CHANGE_ORDER)


def filter_live_documents(state: DataFrame) -> DataFrame:
    """Drop documents whose latest change is a deletion."""
    return state.filter(~is_deletion())


def changelog_latest(changelog: DataFrame) -> DataFrame:
    """Return the current state of each live document, using only the change log."""
    return filter_live_documents(get_latest_changes(changelog))


def build_initial_state(stored_documents: DataFrame) -> DataFrame:
    """Convert stored documents to the initial state that changes are merged into."""
    return stored_documents.drop("old_data").withColumn("merge_action", lit("KEPT"))


def get_changes_to_upsert(state_index: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change for each document that is missing from the state or has an older version there.

    ``state_index`` holds the name, version and ``merge_action`` of documents in the state; other columns pass through.
    Deletions are included and must stay in the state as tombstones, or a late update would restore the document.
    """
    current_versions = state_index.withColumn("known", change_version()).drop(
        *CHANGE_ORDER
    )
    candidates = get_latest_changes(changes.drop("old_data")).join(
        current_versions, DOCUMENT_NAME_COL, "left"
    )
    upserts = candidates.filter(isnull("known") | (change_version() > col("known")))
    merge_action = when(
        col("merge_action").isin("KEPT", "UPDATED"), "UPDATED"
    ).otherwise("INSERTED")
    return upserts.withColumn("merge_action", merge_action).drop("known")


def deduplicate_users_by_id(users: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate merged user documents by id and ``extra_keys``, keeping the row with the greatest document name."""
    return max_row_per_key(users, ["document_id", *extra_keys], [DOCUMENT_NAME_COL])


def build_version_intervals(
    stored_documents: DataFrame, changelog: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return the live document versions that are current at any of ``as_of_times``, which must be ascending.

    Each version is valid for the ``as_of_times`` indices in ``[first_moment, end_moment)``.
    Stored rows apply from index 0, and changes from the first as-of time after them. Changes are
    first deduplicated to one row per document and as-of time, which keeps every window partition small.
    """
    first_index = sum(
        (col("changed_at") >= instant(as_of)).cast("int") for as_of in as_of_times
    )
    changes_in_range = changelog.withColumn("first_moment", first_index).filter(
        col("first_moment") < len(as_of_times)
    )
    latest_changes = max_row_per_key(
        changes_in_range, [DOCUMENT_NAME_COL, "first_moment"], CHANGE_ORDER
    )
    document_window = Window.partitionBy(DOCUMENT_NAME_COL).orderBy(
        "first_moment", desc_nulls_last("_stored")
    )
    max_prior_version = F.max(change_version()).over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = (
        stored_documents.withColumns({"first_moment": lit(0), "_stored": lit(True)})
        .unionByName(latest_changes, allowMissingColumns=True)
        .withColumn("_earlier", max_prior_version)
        .filter(col("_earlier").isNull() | (change_version() > col("_earlier")))
        .withColumn(
            "end_moment",
            lead("first_moment", default=len(as_of_times)).over(document_window),
        )
    )
    return filter_live_documents(versions).drop("_stored", "_earlier")


def get_documents_as_of(versions: DataFrame, as_of_index: int) -> DataFrame:
    """Return the document versions from ``build_version_intervals`` that are valid at ``as_of_index``."""
    is_current = (col("first_moment") <= as_of_index) & (
        col("end_moment") > as_of_index
    )
    return versions.filter(is_current).drop("first_moment", "end_moment")


def build_ingestion_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each raw table's counts of rows, documents, duplicates and malformed rows, and its time range."""
    quality_flags = {
        "blank_ids": ~is_filled("document_id"),
        "null_path_params": col("path_params").isNull(),
        "unreadable_payloads": ~is_deletion() & ~col("readable"),
    }
    rollup_aggs = [
        *(F.sum(name).alias(name) for name in ("row_count", *quality_flags)),
        F.min("first_change").alias("first_change"),
        F.max("last_change").alias("last_change"),
    ]
    row_metrics = flatten_documents(
        union_with_label("table_name", tables), _READABLE_FIELD
    ).select(
        "table_name",
        *CHANGE_KEY,
        lit(1).alias("row_count"),
        *(flag.cast("int").alias(name) for name, flag in quality_flags.items()),
        col("changed_at").alias("first_change"),
        col("changed_at").alias("last_change"),
    )
    # Aggregate one level at a time to get both distinct counts without expanding the rows.
    per_change = row_metrics.groupBy("table_name", *CHANGE_KEY).agg(*rollup_aggs)
    per_document = per_change.groupBy("table_name", DOCUMENT_NAME_COL).agg(
        count("*").alias("changes"), *rollup_aggs
    )
    per_table = per_document.groupBy("table_name").agg(
        count("*").alias("documents"),
        (F.sum("row_count") - F.sum("changes")).alias("repeated_rows"),
        *rollup_aggs,
    )
    table_names = create_literal_df(
        row_metrics.sparkSession, [(name,) for name in tables], "table_name string"
    )
    return join_aggregates(table_names, ["table_name"], per_table).select(
        "table_name",
        "row_count",
        "documents",
        "repeated_rows",
        *quality_flags,
        "first_change",
        "last_change",
    )
