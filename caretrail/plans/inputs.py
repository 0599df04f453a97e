"""Helpers for loading job inputs from raw or published sources."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caretrail.functions.times import instant
from caretrail.operators.changelog import (
    CHANGE_ORDER,
    DOCUMENT_NAME_COL,
    filter_live_documents,
    deduplicate_users_by_id,
)
from caretrail.operators.cohort import Cohort
from caretrail.operators.curation import participant_units
from caretrail.operators.flatten import with_fields
from caretrail.operators.layer import PARSERS, CuratedLayer
from caretrail.operators.reshape import max_row_per_key
from caretrail.sources.documents import STORED_COLLECTIONS, read_changes, read_stored
from caretrail.sources.payloads import FIELDS_BY_COLLECTION, USER
from caretrail.sources.store import TableStore
from caretrail.sources.workspace import submit_in_background, stage


class PublishedSource(str):
    """The output path of ``publish_layers`` or ``incremental_refresh``, passed to a job instead of a raw source."""


def open_layer(
    spark: SparkSession, source: str, shared: Sequence[str] = ()
) -> CuratedLayer:
    """Read the curated layer from a ``PublishedSource``, or build it from a raw source."""
    if isinstance(source, PublishedSource):
        return CuratedLayer(TableStore(spark, source).read)
    return build_curated_layer(spark, source, shared)


def build_curated_layer(
    spark: SparkSession, source: str, shared: Sequence[str] = (), **parsed: DataFrame
) -> CuratedLayer:
    """Build the curated layer from the raw tables in ``source``, reading only those that are used.

    JSON parsing dominates a job's cost. The collections in ``shared`` feed several tables, so they are parsed
    once and staged as Parquet, which lets each reader prune columns. Staging starts immediately and runs in
    the background. ``parsed`` supplies collections that the caller has already parsed.
    """

    def parse_and_stage(name: str) -> DataFrame:
        return stage(PARSERS[name](read_stored(spark, source, name)), f"parsed-{name}")

    def load_documents(name: str) -> DataFrame:
        if name in staging_futures:
            return staging_futures[name].result()
        return parsed[name] if name in parsed else read_stored(spark, source, name)

    staging_futures = {
        name: submit_in_background(spark, parse_and_stage, name) for name in shared
    }
    return CuratedLayer.from_documents(load_documents)


def load_cohort(spark: SparkSession, source: str, cutoff: datetime) -> Cohort:
    """Load the reporting cohort from ``source``."""
    return Cohort(open_layer(spark, source, shared=["users"]), cutoff)


def read_participants(spark: SparkSession, source: str) -> DataFrame:
    """Return the ID and unit key of each participant in ``source``."""
    return participant_units(read_stored(spark, source, "users"))


def materialize_users(spark: SparkSession, source: str, *fields: str) -> DataFrame:
    """Parse ``fields`` from the user documents in ``source`` and materialize the result for reuse."""
    users = with_fields(read_stored(spark, source, "users"), USER, *fields)
    return stage(
        users.select("document_name", "document_id", *dict.fromkeys(fields)),
        "parsed-users",
    )


def read_all_changes(spark: SparkSession, source: str, collection: str) -> DataFrame:
    """Union a collection's stored rows, if any, with its changelog. ``is_stored`` breaks exact ties for the stored row."""
    changelog = read_changes(spark, source, collection).withColumn(
        "is_stored", lit(False)
    )
    if collection not in STORED_COLLECTIONS:
        return changelog
    return (
        read_stored(spark, source, collection)
        .withColumn("is_stored", lit(True))
        .unionByName(changelog)
    )


def materialize_changes(
    spark: SparkSession, source: str, collection: str, *fields: str
) -> DataFrame:
    """Parse ``fields`` from ``read_all_changes``, drop the JSON payloads and materialize the result for reuse."""
    parsed = with_fields(
        read_all_changes(spark, source, collection),
        FIELDS_BY_COLLECTION[collection],
        *fields,
    )
    return stage(parsed.drop("json_data", "old_data"), f"parsed-{collection}")


def read_merged_documents(
    spark: SparkSession,
    source: str,
    collection: str,
    fields: Sequence[str],
    before: datetime | None = None,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Return the non-deleted documents with ``fields`` after applying all changes, or those earlier than ``before``.

    Every version is parsed first to avoid shuffling or storing JSON payloads. ``changes`` accepts the output
    of ``materialize_changes``.
    """
    if changes is None:
        changes = read_all_changes(spark, source, collection)
    if before:
        changes = changes.filter(
            col("is_stored") | (col("changed_at") < instant(before))
        )
    parsed = with_fields(changes, FIELDS_BY_COLLECTION[collection], *fields).drop(
        "json_data", "old_data"
    )
    latest = filter_live_documents(
        max_row_per_key(parsed, [DOCUMENT_NAME_COL], [*CHANGE_ORDER, "is_stored"])
    )
    return stage(
        deduplicate_users_by_id(latest) if collection == "users" else latest,
        f"merged-{collection}",
    )
