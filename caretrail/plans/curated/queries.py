"""Jobs that build, publish and restore the curated tables, and profile their recoding rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from caretrail.functions import vocabularies
from caretrail.operators import curation
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.flatten import with_fields
from caretrail.operators.layer import MARTS
from caretrail.operators.profiling import unit_directory
from caretrail.operators.reshape import union_with_label
from caretrail.plans.curated.publication import (
    PUBLISHED_TABLES,
    QualityGate,
    publish,
    read_check_log,
    restore,
)
from caretrail.plans.inputs import PublishedSource, build_curated_layer, open_layer
from caretrail.settings import AS_OF
from caretrail.sources.documents import read_stored
from caretrail.sources.payloads import JOURNEY, USER
from caretrail.sources.store import TableStore
from caretrail.sources.workspace import new_output_path


def publish_layers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
    database: str | None = None,
    buckets: int | None = None,
    gate: QualityGate = QualityGate(),
) -> DataFrame:
    """Rebuild the six curated tables and three marts in ``target``, and return their row and column counts.

    Once all nine are written and pass the quality ``gate``, each replaces its previous version, both as the
    plain Parquet directory ``<target>/<name>`` and as a catalog table in ``database`` (default: the current
    database). Catalog tables with a participant key are bucketed on it, all with the same number of ``buckets``.
    """
    store = TableStore(spark, target or new_output_path(spark, "layers"))
    layer = build_curated_layer(spark, source, shared=["users", "journeys"])
    publish(
        layer, store, as_of, database or spark.catalog.currentDatabase(), buckets, gate
    )
    return _get_table_sizes(store)


def restore_layers(spark: SparkSession, source: str, before: datetime) -> DataFrame:
    """Roll back all nine tables to the latest publication earlier than ``before``; return their row and column counts.

    ``source`` is the target of ``publish_layers``. No raw tables are read, so this works even if they are corrupt.
    """
    store = TableStore(spark, source)
    restore(store, before)
    return _get_table_sizes(store)


def publication_checks(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the row-count and range check results collected while writing the nine tables.

    For a ``PublishedSource``, return the results of all its publication attempts. For a raw source, do a
    dry run that publishes to a scratch directory without updating the catalog.
    """
    if isinstance(source, PublishedSource):
        return read_check_log(TableStore(spark, source))
    store = TableStore(spark, new_output_path(spark, "trial"))
    publish(
        build_curated_layer(spark, source, shared=["users", "journeys"]), store, as_of
    )
    return read_check_log(store).drop("checked_at", "refused")


def cur_participant(spark: SparkSession, source: str) -> DataFrame:
    """Return one typed, quality-flagged row per participant, excluding test cities and PII."""
    return open_layer(spark, source).participants


def cur_health_unit(spark: SparkSession, source: str) -> DataFrame:
    """Return the care units referenced by users, one row per spelling, listed by city and name."""
    return unit_directory(open_layer(spark, source).units)


def cur_journey(spark: SparkSession, source: str) -> DataFrame:
    """Return one typed row per journey with its owner, type, status, progress and last access."""
    return open_layer(spark, source).journeys


def cur_session(spark: SparkSession, source: str) -> DataFrame:
    """Return one typed row per session with its owner, journey, number and status."""
    return open_layer(spark, source).sessions


def cur_score_v1(spark: SparkSession, source: str) -> DataFrame:
    """Return the quality-flagged screening and journey scores used by the marts."""
    return open_layer(spark, source).scores


def cur_score_d2(spark: SparkSession, source: str) -> DataFrame:
    """Return the screening and journey scores used by the reports, including missing scores."""
    return open_layer(spark, source).assessments


def stack_sources(spark: SparkSession, source: str) -> DataFrame:
    """Union the curated journeys, sessions and scores into one long-format fact table with the participant ID."""
    layer = open_layer(spark, source, shared=["journeys"])
    return union_with_label(
        "fact",
        {
            "JOURNEY": layer.journeys.select(
                PARTICIPANT, "journey_id", "journey_status"
            ),
            "SESSION": layer.sessions.select(
                PARTICIPANT, "journey_id", "session_number", "session_status"
            ),
            "SCORE": layer.scores.select(PARTICIPANT, "score_type", "score_value"),
        },
    )


def participant_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each participant's quality flag and the fields it is derived from, as a worklist for data entry."""
    return curation.participant_quality(
        open_layer(spark, source).participants.select(
            PARTICIPANT, "gender", "risk", UNIT
        )
    )


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each score's quality flag with the value and date it is derived from."""
    scores = open_layer(spark, source).scores
    return curation.score_quality(
        scores.select(PARTICIPANT, "score_type", "score_value", "score_reference_date")
    )


def session_status(spark: SparkSession, source: str) -> DataFrame:
    """Return the completion flag and status of every session document, including those dropped by curation."""
    sessions = curation.session_status(read_stored(spark, source, "sessions"))
    return sessions.select(
        "document_name", "session_number", "is_completed", "session_status"
    )


def recode_gender(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw gender value with its count and its mapping in each of the three vocabularies."""
    return _spellings(
        with_fields(read_stored(spark, source, "users"), USER, "gender_text"),
        "gender_text",
    ).withColumns(
        {
            "curated": vocabularies.CURATED_GENDER.recode("gender_text"),
            "roster": vocabularies.ROSTER_GENDER.recode("gender_text"),
            "display": vocabularies.DISPLAY_GENDER.recode("gender_text"),
        }
    )


def recode_risk(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw risk level with its count and curated value."""
    value_counts = _spellings(
        with_fields(read_stored(spark, source, "users"), USER, "risk_text"), "risk_text"
    )
    return value_counts.withColumn("risk", vocabularies.RISK.recode("risk_text"))


def recode_journey(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw (journey type, enabled flag) pair with its count, recoded type, status and instrument."""
    fields = ("type_text", "enabled_text")
    return _spellings(
        with_fields(read_stored(spark, source, "journeys"), JOURNEY, *fields), *fields
    ).withColumns(
        {
            "journey_type": vocabularies.JOURNEY_TYPE.recode("type_text"),
            "journey_status": vocabularies.JOURNEY_STATUS.recode("enabled_text"),
            "instrument": vocabularies.JOURNEY_INSTRUMENT.recode("type_text"),
        }
    )


def _get_table_sizes(store: TableStore) -> DataFrame:
    tables = {name: store.read(name) for name in PUBLISHED_TABLES}

    def get_table_size(name: str) -> DataFrame:
        df = tables[name]
        return df.agg(
            lit("MART" if name in MARTS else "CURATED").alias("layer"),
            count("*").alias("row_count"),
            lit(len(df.columns)).cast("long").alias("column_count"),
        )

    return union_with_label(
        "table_name", {name: get_table_size(name) for name in tables}
    )


def _spellings(documents: DataFrame, *fields: str) -> DataFrame:
    return documents.groupBy(*fields).agg(count("*").alias("n"))
