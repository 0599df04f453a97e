"""The reporting cohort: participants since the cutoff, split by whether they provided a valid unit.

The cohort has one row per participant, session and matching unit directory row. That join is
large, and reports need only aggregates over it, so ``Cohort`` keeps the three inputs separate
and expands the full join only when row-level data is requested.
"""

from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    unix_seconds,
    when,
)

from caretrail.functions.bands import SEVERITY
from caretrail.functions.text import title_label, upper_label
from caretrail.functions.vocabularies import DISPLAY_GENDER, UNKNOWN_UNIT
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.exclusions import UNREPORTED_CITIES, filter_cohort_cutoff
from caretrail.operators.layer import CuratedLayer
from caretrail.operators.reshape import min_row_per_key, join_aggregates
from caretrail.operators.scores import current_scores
from caretrail.operators.skew import lookup_join, repeat_rows
from caretrail.sources.workspace import submit_in_background, stage

ADHERENT, NON_ADHERENT = "Aderiu", "Não Aderiu"
WITH_UNIT = "UBS/município informado"
WITHOUT_UNIT = "Sem UBS/município informado"
NO_ANSWER = "Não respondeu"

# Missing keys never identify a unit; placeholder keys do so only when both a name and a city are present.
UNMATCHED_UNIT = "NO_MATCH"
MISSING_UNIT_KEYS = (UNKNOWN_UNIT, UNMATCHED_UNIT)
PLACEHOLDER_UNIT_KEYS = ("", "NONE", "NULL", "NAN")

# Optional weight column: the number of cohort rows that each row represents.
ROW_WEIGHT_COL = "copies"

COHORT_COLUMNS = (
    "user_id",
    UNIT,
    "session_number",
    "is_completed",
    "completed_date",
    "ubs_name",
    "ubs_city",
    "gender",
    "phq_score",
    "gad_score",
    "created_at",
    "created_at_seconds",
    "is_test_record",
)


class CohortDomains(NamedTuple):
    """The adherent and non-adherent cohort rows, plus one row per adherent user."""

    adherent: DataFrame
    non_adherent: DataFrame
    people: DataFrame


@dataclass(frozen=True)
class CityUnitFilter:
    """A report filter on exact city and unit names. An empty list matches all values."""

    cities: Sequence[str] = ()
    units: Sequence[str] = ()

    def matches(self) -> Column:
        """Return whether a row matches the filter."""
        condition = lit(True)
        for column, allowed_values in (
            ("ubs_city", self.cities),
            ("ubs_name", self.units),
        ):
            if allowed_values:
                condition &= col(column).isin(*allowed_values)
        return condition


NO_CITY_UNIT_FILTER = CityUnitFilter()


def copies(df: DataFrame) -> Column:
    """Return the row weight column, or a literal 1 if ``df`` is unweighted."""
    return col(ROW_WEIGHT_COL) if ROW_WEIGHT_COL in df.columns else lit(1)


def is_adherent() -> Column:
    """Return whether a row is classified as adherent."""
    return col("protocol_status") == ADHERENT


def filter_city_unit(df: DataFrame, city_unit_filter: CityUnitFilter) -> DataFrame:
    """Filter cohort rows or users to the selected cities and units."""
    return df.filter(city_unit_filter.matches())


def clean_territory(df: DataFrame) -> DataFrame:
    """Fill null unit and city names with ``NO_ANSWER``, normalize their case and drop placeholder cities."""
    normalized = df.withColumns(
        {
            "ubs_name": upper_label(coalesce("ubs_name", lit(NO_ANSWER))),
            "ubs_city": title_label(coalesce("ubs_city", lit(NO_ANSWER))),
        }
    )
    return normalized.filter(~col("ubs_city").isin(*UNREPORTED_CITIES))


def classify_adherence(df: DataFrame) -> DataFrame:
    """Add ``protocol_status`` and ``ubs_status``. Rows without a valid unit are non-adherent."""
    unit_key = upper_label(coalesce(UNIT, lit("")))
    is_unanswered = lit(NO_ANSWER.upper()).isin(
        upper_label("ubs_name"), upper_label("ubs_city")
    )
    is_unit_missing = unit_key.isin(*MISSING_UNIT_KEYS) | (
        unit_key.isin(*PLACEHOLDER_UNIT_KEYS) & is_unanswered
    )
    return df.withColumns(
        {
            "protocol_status": when(is_unit_missing, NON_ADHERENT).otherwise(ADHERENT),
            "ubs_status": when(is_unit_missing, WITHOUT_UNIT).otherwise(WITH_UNIT),
        }
    )


def split_domains(df: DataFrame) -> CohortDomains:
    """Split classified rows by adherence. ``people`` keeps each user's adherent row with the minimum (name, city)."""
    adherent = df.filter(is_adherent())
    user_rows = adherent.drop(
        "session_number", "is_completed", "completed_date", ROW_WEIGHT_COL
    )
    people = min_row_per_key(user_rows, ["user_id"], ["ubs_name", "ubs_city"])
    return CohortDomains(
        adherent, df.filter(col("protocol_status") == NON_ADHERENT), people
    )


def severity_bands(users: DataFrame) -> DataFrame:
    """Add ``phq_nivel`` and ``gad_nivel``, the severity bands of the current scores."""
    return users.withColumns(
        {
            f"{name.lower()}_nivel": bands.label(col(f"{name.lower()}_score"))
            for name, bands in SEVERITY.items()
        }
    )


def participant_profiles(users: DataFrame, user_ids: Sequence[str] = ()) -> DataFrame:
    """Return each user's unit, display gender, current scores and severity bands. Empty ``user_ids`` selects all."""
    selected_users = users.filter(col("user_id").isin(*user_ids)) if user_ids else users
    gender = DISPLAY_GENDER.recode("gender").alias("gender_label")
    return severity_bands(
        selected_users.select(
            "user_id",
            UNIT,
            "ubs_name",
            "ubs_city",
            "created_at",
            gender,
            "phq_score",
            "gad_score",
        )
    )


class Cohort:
    """Lazy cohort views over a curated layer. Each view reads only the curated tables that it needs."""

    def __init__(self, layer: CuratedLayer, cutoff: datetime):
        self.layer = layer
        self.cutoff = cutoff

    @cached_property
    def users(self) -> DataFrame:
        """One row per user. ``is_adherent`` and ``is_non_adherent`` flag whether they have rows with each status."""
        return self._with_scores(self._placed_members)

    @cached_property
    def people(self) -> DataFrame:
        """One profile per adherent user, used as the denominator in reports."""
        return participant_profiles(self.users.filter(col("is_adherent")))

    @cached_property
    def people_sessions(self) -> DataFrame:
        """Distinct session numbers and completion statuses per adherent user; null for users without sessions."""
        user_sessions = _join_session_counts(
            self._tallies,
            self._placed_members.filter(col("is_adherent")).select("user_id"),
        )
        return user_sessions.drop("sessions")

    @cached_property
    def head_counts(self) -> DataFrame:
        """User count and adherence status for each (name, city) variant of each unit."""
        return (
            self._members.groupBy(UNIT)
            .agg(count("*").alias("users"))
            .join(self._placements.drop(ROW_WEIGHT_COL), UNIT)
        )

    @cached_property
    def row_totals(self) -> DataFrame:
        """Cohort row counts, in ``ROW_WEIGHT_COL``, by unit variant, session number and completion status.

        ``created_at`` is the earliest sign-up time in each group.
        """
        grouped_sessions = _join_session_counts(self._tallies, self._members).groupBy(
            UNIT, "session_number", "is_completed"
        )
        per_unit = grouped_sessions.agg(
            F.sum("sessions").alias("sessions"), F.min("created_at").alias("created_at")
        )
        return _weight_by_session_count(per_unit.join(self._placements, UNIT))

    @cached_property
    def counted_rows(self) -> DataFrame:
        """Distinct cohort rows, with their counts in ``ROW_WEIGHT_COL``."""
        weighted_rows = self._joined(self._tallies, self._placements)
        return weighted_rows.select(
            *COHORT_COLUMNS, "protocol_status", "ubs_status", ROW_WEIGHT_COL
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All cohort rows, cleaned and classified."""
        return repeat_rows(self.counted_rows, ROW_WEIGHT_COL)

    @cached_property
    def unclassified_rows(self) -> DataFrame:
        """All cohort rows before cleaning: unmatched units have a null name and city, and placeholder cities remain."""
        return repeat_rows(
            self._joined(self._tallies, self._spellings).select(
                *COHORT_COLUMNS, ROW_WEIGHT_COL
            ),
            ROW_WEIGHT_COL,
        )

    @cached_property
    def domains(self) -> CohortDomains:
        """The adherent rows, non-adherent rows and adherent user profiles."""
        adherent, non_adherent, _ = split_domains(self.counted_rows)
        return CohortDomains(
            repeat_rows(adherent, ROW_WEIGHT_COL),
            repeat_rows(non_adherent, ROW_WEIGHT_COL),
            self.people,
        )

    @cached_property
    def _members(self) -> DataFrame:
        post_cutoff = filter_cohort_cutoff(self.layer.participants, self.cutoff)
        return post_cutoff.select(
            col(PARTICIPANT).alias("user_id"),
            UNIT,
            "gender",
            "created_at",
            "is_test_record",
        )

    @cached_property
    def _spellings(self) -> DataFrame:
        """Distinct (name, city) variants for the members' unit keys. Keys not in the directory get one null variant."""
        unit_variants = self.layer.units.groupBy(UNIT, "ubs_name", "ubs_city").agg(
            count("*").alias(ROW_WEIGHT_COL)
        )
        return (
            self._members.select(UNIT)
            .distinct()
            .join(unit_variants, UNIT, "left")
            .fillna({ROW_WEIGHT_COL: 1})
        )

    @cached_property
    def _placements(self) -> DataFrame:
        return classify_adherence(clean_territory(self._spellings))

    @cached_property
    def _placed_members(self) -> DataFrame:
        """Members with adherence flags, which depend only on the unit key and so are aggregated before the join."""
        unit_adherence = self._placements.groupBy(UNIT).agg(
            F.min(when(is_adherent(), struct("ubs_name", "ubs_city"))).alias("label"),
            bool_or(is_adherent()).alias("is_adherent"),
            bool_or(~is_adherent()).alias("is_non_adherent"),
        )
        return lookup_join(
            self._members,
            unit_adherence.select("*", "label.*").drop("label"),
            UNIT,
            ["user_id"],
        )

    @cached_property
    def _tallies(self) -> Future[DataFrame]:
        """Session counts by user, number and completion status, from one background scan while users are read."""

        def count_sessions() -> DataFrame:
            sessions = self.layer.sessions.withColumnRenamed(PARTICIPANT, "user_id")
            grouped_sessions = sessions.groupBy(
                "user_id", "session_number", "is_completed"
            )
            return stage(
                grouped_sessions.agg(count("*").alias("sessions")), "session-tallies"
            )

        return submit_in_background(SparkSession.active(), count_sessions)

    def _with_scores(self, users: DataFrame) -> DataFrame:
        scores = current_scores(self.layer.assessments).withColumnRenamed(
            "participant_id", "user_id"
        )
        return join_aggregates(
            users, ["user_id"], scores.select("user_id", "phq_score", "gad_score")
        )

    def _joined(
        self, session_counts: Future[DataFrame], unit_variants: DataFrame
    ) -> DataFrame:
        user_sessions = _join_session_counts(
            session_counts, self._with_scores(self._members)
        )
        derived_cols = {
            "completed_date": lit(None).cast("string"),
            "created_at_seconds": unix_seconds("created_at"),
        }
        return _weight_by_session_count(
            lookup_join(
                user_sessions, unit_variants, UNIT, ["user_id", "session_number"]
            )
        ).withColumns(derived_cols)


def _join_session_counts(
    session_counts: Future[DataFrame], users: DataFrame
) -> DataFrame:
    """Left join users to their session counts. Users without sessions get one null-filled row with ``sessions`` = 1."""
    return users.join(session_counts.result().hint("merge"), "user_id", "left").fillna(
        {"sessions": 1}
    )


def _weight_by_session_count(df: DataFrame) -> DataFrame:
    return df.withColumn(ROW_WEIGHT_COL, col(ROW_WEIGHT_COL) * col("sessions")).drop(
        "sessions"
    )
