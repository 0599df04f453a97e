"""Jobs that build the marts, their weekly history and the intermediate facts and metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from caretrail.operators import facts, marts
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.layer import CURATED_TABLE_BUILDERS, CuratedLayer
from caretrail.operators.skew import bucketed_join, hot_key_join
from caretrail.plans.curated.queries import publish_layers
from caretrail.plans.inputs import PublishedSource, open_layer
from caretrail.settings import AS_OF, REPORTING_WEEKS
from caretrail.sources.documents import STORED_COLLECTIONS, read_changes, read_stored
from caretrail.sources.store import TableStore
from caretrail.sources.workspace import materialize, new_output_path
from caretrail.streaming.backfill import WEEKLY_MART_TABLE, backfill_weeks


def mart_unit_monitoring(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the care unit mart: participant counts, engagement, mean screening scores, severity bands and data quality."""
    layer = _open(spark, source)
    return marts.mart_unit_monitoring(
        layer.unit_totals(as_of), layer.overdue_sessions, as_of
    )


def mart_project_management(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the city and programme mart: funnel counts, active units, data quality and days to first app access."""
    layer = _open(spark, source)
    return marts.mart_project_management(
        layer.unit_totals(as_of), layer.units, layer.overdue_sessions, as_of
    )


def mart_metric_export(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per scope (unit, city or programme) and metric, flagging unavailable metrics."""
    layer = _open(spark, source)
    return marts.mart_metric_export(
        materialize(layer.unit_totals(as_of)),
        layer.units,
        layer.overdue_sessions,
        as_of,
    )


def weekly_mart_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    weeks: Sequence[datetime] = REPORTING_WEEKS,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill a snapshot of the management mart as of each of ``weeks``, and return all weeks in ``target``.

    Weeks that already exist are skipped unless ``rebuild`` is set.
    """
    store = TableStore(spark, target or new_output_path(spark, "weekly"))
    stored_documents = {
        name: read_stored(spark, source, name) for name in STORED_COLLECTIONS
    }
    changelogs = {
        name: read_changes(spark, source, name) for name in STORED_COLLECTIONS
    }
    backfill_weeks(stored_documents, changelogs, store, weeks, rebuild)
    return store.read(WEEKLY_MART_TABLE)


def participant_facts(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per participant with the engagement counts and flags that the marts aggregate."""
    return _open(spark, source).participant_facts(as_of).select(*facts.ENGAGEMENT_FACTS)


def journey_completion(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether the last session reached in each participant's journey is completed."""
    layer = open_layer(spark, source)
    return facts.journey_completion(layer.participants, layer.journeys, layer.sessions)


def participant_with_unit(spark: SparkSession, source: str) -> DataFrame:
    """Left join participants to all matching unit directory rows; name and city are null for unlisted units."""
    layer = open_layer(spark, source, shared=["users"])
    return facts.join_unit_directory(
        layer.participants.select(
            PARTICIPANT, UNIT, "record_quality_flag", "created_at"
        ),
        layer.units,
    )


def facts_with_unit(
    spark: SparkSession, source: str, table: str = "cur_journey"
) -> DataFrame:
    """Inner join ``cur_journey``, ``cur_session`` or ``cur_score_v1`` to participants to add the unit key.

    The tables written by ``publish_layers`` are bucketed by participant, so joining them requires no shuffle.
    """
    if isinstance(source, PublishedSource):
        fact_version, participant_version = map(
            TableStore(spark, source).version, (table, "cur_participant")
        )
        if fact_version and participant_version:
            return bucketed_join(
                *fact_version.split(spark),
                participant_version.read(spark).select(PARTICIPANT, UNIT),
                PARTICIPANT
            )
    _, collections = CURATED_TABLE_BUILDERS[table]
    layer = open_layer(spark, source, shared=collections)
    fact_df = layer.table(table)
    return hot_key_join(
        fact_df,
        layer.participants.select(PARTICIPANT, UNIT),
        PARTICIPANT,
        fact_df.columns,
    )


def published_sessions_with_unit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run ``publish_layers``, then join sessions to their participant's unit using the bucketed tables."""
    target = target or new_output_path(spark, "layers")
    publish_layers(spark, source, target)
    return facts_with_unit(spark, PublishedSource(target), "cur_session")


def first_journey_access(spark: SparkSession, source: str) -> DataFrame:
    """Return the sign-up time and earliest journey access per participant and city."""
    layer = open_layer(spark, source, shared=["users"])
    return facts.first_journey_access(layer.participants, layer.units, layer.journeys)


def unit_participants(spark: SparkSession, source: str) -> DataFrame:
    """Return each unit's name, city, participant count and share of complete records."""
    layer = open_layer(spark, source, shared=["users"])
    return marts.unit_participants(
        marts.unit_totals(facts.participant_facts(layer.participants), layer.units)
    )


def stamp_period(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return ``unit_participants`` with the reporting week added, ready to be written."""
    return marts.with_reporting_period(unit_participants(spark, source), as_of)


def unit_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Count the participants per unit who were assigned a first session."""
    layer = open_layer(spark, source)
    numbered_sessions = layer.sessions.filter(col("session_number") >= 1)
    return marts.count_owners_per_unit(
        layer.participants, numbered_sessions, "baseline_completed_count_ubs"
    )


def unit_active(spark: SparkSession, source: str, as_of: datetime = AS_OF) -> DataFrame:
    """Count the participants per unit with an active journey that is undated or was accessed in the last week."""
    layer = open_layer(spark, source)
    active_journeys = layer.journeys.filter(
        facts.is_recent(facts.last_active_day(), as_of)
    )
    return marts.count_owners_per_unit(
        layer.participants, active_journeys, "active_participants_ubs"
    )


def unit_abandoned(spark: SparkSession, source: str) -> DataFrame:
    """Count the participants per unit with an abandoned (disabled) journey."""
    layer = open_layer(spark, source)
    abandoned_journeys = layer.journeys.filter(facts.is_abandoned())
    return marts.count_owners_per_unit(
        layer.participants, abandoned_journeys, "abandoned_participants_count_ubs"
    )


def unit_completed_journeys(spark: SparkSession, source: str) -> DataFrame:
    """Count the journeys per unit in which the last session reached is completed."""
    layer = open_layer(spark, source)
    journeys = facts.journey_facts(layer.journeys, facts.session_facts(layer.sessions))
    completed_counts = journeys.groupBy(PARTICIPANT).agg(
        count_if("is_complete").alias("completed")
    )
    counts_with_unit = facts.participant_facts(layer.participants, completed_counts)
    return counts_with_unit.groupBy(UNIT).agg(
        F.sum("completed").alias("completed_journeys_count_ubs")
    )


def unit_overdue(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions with curated status OVERDUE for each unit that has sessions.

    See ``overdue_sessions_by_unit`` for counts based on due times.
    """
    layer = open_layer(spark, source)
    session_owners = facts.join_owner_unit(
        layer.session_facts.select(PARTICIPANT).distinct(), layer.participants
    )
    return marts.unit_overdue(
        session_owners.unionByName(layer.overdue_sessions, allowMissingColumns=True)
    )


def unit_score_bands(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean screening scores and severity band counts per unit."""
    layer = open_layer(spark, source, shared=["users"])
    participant_scores = facts.participant_facts(
        layer.participants, facts.score_facts(layer.scores)
    )
    return marts.unit_score_bands(marts.unit_totals(participant_scores, layer.units))


def stitch_unit_metrics(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join all unit metrics into one wide table, without the mart's reporting period and notes."""
    layer = _open(spark, source)
    return marts.join_unit_metrics(layer.unit_totals(as_of), layer.overdue_sessions)


def scope_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the participants at each funnel stage from sign-up to an active journey, per city and overall."""
    layer = _open(spark, source)
    return marts.scope_funnel(
        layer.unit_totals(AS_OF), layer.units, layer.overdue_sessions
    )


def scope_days_to_app(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean days from sign-up to first journey access per city and overall, with and without the mart's weighting."""
    layer = _open(spark, source)
    return marts.scope_days_to_app(layer.unit_totals(AS_OF), layer.units)


def scope_active_units(spark: SparkSession, source: str) -> DataFrame:
    """Count the listed units that have a participant in an active journey, per city and overall."""
    layer = open_layer(spark, source, shared=["users"])
    return marts.scope_active_units(_compute_active_totals(layer), layer.units)


def attach_scope_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return participant, active unit and listed unit counts for each city with participants and overall."""
    layer = open_layer(spark, source, shared=["users"])
    return marts.attach_scope_totals(_compute_active_totals(layer), layer.units)


def _open(spark: SparkSession, source: str) -> CuratedLayer:
    return open_layer(spark, source, shared=["users", "journeys"])


def _compute_active_totals(layer: CuratedLayer) -> DataFrame:
    active_flags = layer.journeys.groupBy(PARTICIPANT).agg(
        bool_or(facts.is_active()).alias("active")
    )
    return marts.unit_totals(
        facts.participant_facts(layer.participants, active_flags), layer.units
    )
