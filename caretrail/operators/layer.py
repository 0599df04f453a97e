"""A single interface to the six curated tables and the facts and marts derived from them."""

from collections.abc import Callable
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from caretrail.operators import curation, facts, marts
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.flatten import with_fields
from caretrail.operators.skew import hot_key_join
from caretrail.sources.payloads import JOURNEY, SESSION, USER
from caretrail.sources.workspace import submit_in_background, materialize, stage

# Maps each curated table to its builder function and input collections.
CURATED_TABLE_BUILDERS = {
    "cur_participant": (curation.cur_participant, ["users"]),
    "cur_health_unit": (curation.cur_health_unit, ["users"]),
    "cur_journey": (curation.cur_journey, ["journeys"]),
    "cur_session": (curation.cur_session, ["sessions"]),
    "cur_score_v1": (curation.cur_score_v1, ["users", "journeys"]),
    "cur_score_d2": (curation.cur_score_d2, ["users", "journeys"]),
}

CURATED_TABLES = tuple(CURATED_TABLE_BUILDERS)
MARTS = ("mart_unit_monitoring", "mart_project_management", "mart_metric_export")

# User fields required by the curated tables.
USER_FIELDS = (
    *curation.PARTICIPANT_FIELDS,
    *curation.UNIT_FIELDS,
    *curation.SCREENING_FIELDS,
)


def parse_users(users: DataFrame, *extra: str) -> DataFrame:
    """Parse user documents, selecting the fields the curated tables need plus any ``extra`` columns or fields."""
    fields = dict.fromkeys((*USER_FIELDS, *extra))
    return with_fields(users, USER, *fields).select(
        "document_name", "document_id", *fields
    )


def parse_journeys(journeys: DataFrame, *extra: str) -> DataFrame:
    """Parse journey documents, selecting the fields the curated tables need plus any ``extra`` columns or fields."""
    fields = (*curation.JOURNEY_FIELDS, *extra)
    return with_fields(journeys, JOURNEY, *fields).select(
        "document_name", "document_id", "path_params", *fields
    )


def parse_sessions(sessions: DataFrame, *extra: str) -> DataFrame:
    """Parse session documents, selecting the fields the curated table needs plus any ``extra`` columns or fields."""
    fields = (*curation.SESSION_FIELDS, *extra)
    return with_fields(sessions, SESSION, *fields).select(
        "document_name", "document_id", *fields
    )


PARSERS = {"users": parse_users, "journeys": parse_journeys, "sessions": parse_sessions}


class CuratedLayer:
    """Curated tables, loaded lazily through ``table(name)`` and memoized."""

    def __init__(self, table: Callable[[str], DataFrame]):
        self.table = cache(table)

    @classmethod
    def from_documents(
        cls, load_documents: Callable[[str], DataFrame]
    ) -> "CuratedLayer":
        """Build the layer from ``load_documents(name)``, which returns raw or parsed users, journeys or sessions."""
        load_documents = cache(load_documents)

        def build_table(name: str) -> DataFrame:
            builder, collections = CURATED_TABLE_BUILDERS[name]
            return builder(*map(load_documents, collections))

        return cls(build_table)

    @property
    def participants(self) -> DataFrame:
        """One row per participant."""
        return self.table("cur_participant")

    @property
    def units(self) -> DataFrame:
        """The health unit lookup table, with one row per spelling variant."""
        return self.table("cur_health_unit")

    @property
    def journeys(self) -> DataFrame:
        """One row per journey document."""
        return self.table("cur_journey")

    @property
    def sessions(self) -> DataFrame:
        """One row per session document."""
        return self.table("cur_session")

    @property
    def scores(self) -> DataFrame:
        """The score table used by the marts."""
        return self.table("cur_score_v1")

    @property
    def assessments(self) -> DataFrame:
        """The score table used by the reports, which retains missing values."""
        return self.table("cur_score_d2")

    @cached_property
    def session_facts(self) -> DataFrame:
        """Sessions aggregated to about one row per journey, staged once for both the facts and the overdue counts."""
        return stage(facts.session_facts(self.sessions), "session-facts")

    @cached_property
    def overdue_sessions(self) -> DataFrame:
        """The participant, unit and ``overdue_session`` id of each participant session with status OVERDUE.

        The emptiness check uses Parquet null counts. If no session is overdue, the optimizer prunes downstream steps.
        """
        overdue = self.session_facts.filter(isnotnull("overdue_session")).select(
            PARTICIPANT, "overdue_session"
        )
        participant_units = self.participants.select(PARTICIPANT, UNIT)
        if overdue.isEmpty():
            return overdue.join(participant_units, PARTICIPANT).limit(0)
        return hot_key_join(
            overdue, participant_units, PARTICIPANT, ["overdue_session"]
        )

    def participant_facts(self, as_of: datetime) -> DataFrame:
        """Return one row per participant with all activity and score facts."""
        session_facts_future = submit_in_background(
            self.sessions.sparkSession, lambda: self.session_facts
        )
        participants = self.participants
        journeys = self.journeys
        score_facts = facts.score_facts(self.scores)
        return facts.participant_facts(
            participants,
            facts.activity_facts(journeys, session_facts_future.result(), as_of),
            score_facts,
        )

    def unit_totals(self, as_of: datetime) -> DataFrame:
        """Sum all participant facts by unit key."""
        return marts.unit_totals(
            marts.with_access_lag(self.participant_facts(as_of)), self.units
        )

    def marts(self, as_of: datetime) -> dict[str, DataFrame]:
        """Return the three marts by name, eagerly materializing their shared aggregation of the curated tables."""
        return marts.build_all_marts(
            materialize(self.unit_totals(as_of)),
            self.units,
            self.overdue_sessions,
            as_of,
        )
