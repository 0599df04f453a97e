"""Counts, frequencies and referential integrity checks for profiling the curated layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from caretrail.functions.measures import percent, total
from caretrail.functions.payload import integer, present, text
from caretrail.operators.curation import JOURNEY_KEY, PARTICIPANT, UNIT
from caretrail.operators.flatten import flatten_documents
from caretrail.operators.layer import CuratedLayer
from caretrail.operators.reshape import (
    explode_rows,
    combine_single_rows,
    stack_sources,
    join_aggregates,
)
from caretrail.operators.skew import with_group_totals
from caretrail.sources.workspace import materialize

PARTICIPANT_CATEGORIES = (
    "id_reconciliation_status",
    "record_quality_flag",
    "gender",
    "risk",
    UNIT,
)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value in the given string columns, in a single pass."""
    pairs = explode_rows(
        ("column_name", "value"), [(name, col(name)) for name in columns]
    )
    return df.select(pairs).groupBy("column_name", "value").agg(count("*").alias("n"))


def rank_value_counts(*counts: DataFrame) -> DataFrame:
    """Union ``value_counts`` results and sort by descending count within each column."""
    return stack_sources(*counts).orderBy("column_name", desc("n"), "value")


def share_of_total(counts: DataFrame) -> DataFrame:
    """Add each value's percentage of its column total, rounded half up to one decimal."""
    with_totals = with_group_totals(
        materialize(counts), "column_name", ["value"], whole=(F.sum, "n")
    )
    return with_totals.select(
        *counts.columns, F.round(percent("n", "whole"), 1).alias("pct")
    )


def category_shares(layer: CuratedLayer) -> DataFrame:
    """Compute counts and percentages for the categorical columns and the unit keys."""
    counts = stack_sources(
        value_counts(layer.participants, PARTICIPANT_CATEGORIES),
        value_counts(layer.journeys, ["journey_status"]),
        value_counts(layer.sessions, ["session_status"]),
    )
    return rank_value_counts(share_of_total(counts))


def unit_directory(units: DataFrame) -> DataFrame:
    """Return the care units sorted by city, then name."""
    return units.orderBy("ubs_city", "ubs_name", UNIT)


def journey_type_profile(journeys: DataFrame) -> DataFrame:
    """Count journeys and participants per type, largest first. Unmapped types keep their original name."""
    counts = journeys.groupBy("journey_type").agg(
        count("*").alias("n"), count_distinct(PARTICIPANT).alias("n_participants")
    )
    return counts.orderBy(desc("n"), "journey_type")


def top_multi_journey(journeys: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` participants by distinct journey count, among those with more than one."""
    counts = journeys.groupBy(PARTICIPANT).agg(
        count_distinct("journey_id").alias("n_journeys")
    )
    return (
        counts.filter(col("n_journeys") > 1)
        .orderBy(desc("n_journeys"), PARTICIPANT)
        .limit(k)
    )


def session_profile(sessions: DataFrame) -> DataFrame:
    """Compute session counts and completion progress per journey id."""
    is_completed = col("session_status") == "COMPLETED"
    completed_number = when(is_completed, col("session_number"))
    return sessions.groupBy("journey_id").agg(
        count("*").alias("n_sessions"),
        count_distinct(PARTICIPANT).alias("n_participants"),
        count_distinct("session_number").alias("distinct_session_numbers"),
        F.max(completed_number).alias("max_completed_number"),
        avg(completed_number).alias("avg_completed_number"),
        count_distinct(when(is_completed, col(PARTICIPANT))).alias(
            "completed_participants"
        ),
    )


def completed_session_profile(sessions: DataFrame) -> DataFrame:
    """Compute completion progress for journey ids with at least one completed session."""
    profile = session_profile(sessions.filter(col("session_status") == "COMPLETED"))
    return profile.select(
        "journey_id",
        "max_completed_number",
        "avg_completed_number",
        "completed_participants",
    )


def score_profile(scores: DataFrame) -> DataFrame:
    """Compute the range, mean and quality flag counts per score type and source."""
    return scores.groupBy("score_type", "score_source").agg(
        count("*").alias("n"),
        F.round(avg("score_value"), 2).alias("avg_score"),
        F.min("score_value").alias("min_score"),
        F.max("score_value").alias("max_score"),
        *(
            count_if(col("score_quality_flag") == flag).alias(f"n_{flag.lower()}")
            for flag in ("OK", "WARN", "FAIL")
        ),
    )


def score_quality_profile(scores: DataFrame) -> DataFrame:
    """Count scores per type and quality flag."""
    return scores.groupBy("score_type", "score_quality_flag").agg(count("*").alias("n"))


def entity_counts(
    participants: DataFrame, units: DataFrame, journeys: DataFrame
) -> DataFrame:
    """Return the tables' row counts and distinct key counts as a single row."""
    return combine_single_rows(
        participants.agg(
            count("*").alias("total_participants"),
            count_distinct(PARTICIPANT).alias("distinct_participants"),
        ),
        units.agg(count("*").alias("n_health_units")),
        journeys.agg(
            count("*").alias("total_journey_records"),
            count_distinct(PARTICIPANT).alias("participants_with_journey"),
            count_distinct("journey_id").alias("distinct_journey_types"),
        ),
    )


def raw_vs_curated(users: DataFrame, participants: DataFrame) -> DataFrame:
    """Count users before and after curation."""
    return _unpivot_measures(
        users.agg(count("*").alias("bruto_total")),
        participants.agg(count("*").alias("curado_participante_v1")),
    )


def journey_coverage(participants: DataFrame, journeys: DataFrame) -> DataFrame:
    """Count participants with and without a journey. Always returns two rows."""
    return _count_coverage(participants, journeys, "com_jornada", "sem_jornada")


def score_coverage(participants: DataFrame, scores: DataFrame) -> DataFrame:
    """Count participants with and without a score of any quality. Always returns two rows."""
    return _count_coverage(participants, scores, "com_escore", "sem_escore")


def orphan_sessions(sessions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Count sessions with no matching journey document, as a single row."""
    orphans = (
        sessions.groupBy(*JOURNEY_KEY)
        .count()
        .join(journeys.select(*JOURNEY_KEY).distinct(), JOURNEY_KEY, "left_anti")
    )
    return orphans.agg(total("count").alias("sessions_without_journey"))


def validation_counts(users: DataFrame, layer: CuratedLayer) -> DataFrame:
    """Report the layer's row counts, key uniqueness and referential integrity, one measure per row."""
    return stack_sources(
        raw_vs_curated(users, layer.participants),
        _unpivot_measures(
            entity_counts(layer.participants, layer.units, layer.journeys)
        ),
        journey_coverage(layer.participants, layer.journeys),
        score_coverage(layer.participants, layer.scores),
        _unpivot_measures(orphan_sessions(layer.sessions, layer.journeys)),
    )


def json_field_coverage(documents: DataFrame, paths: Sequence[str]) -> DataFrame:
    """For each JSON path, count the documents where it is present, is a scalar and casts to an integer."""
    checks = {"present": present, "scalar": text, "castable": integer}
    fields = {
        f"{check}_{index}": func(path)
        for index, path in enumerate(paths)
        for check, func in checks.items()
    }
    counts = flatten_documents(documents, fields).agg(
        count("*").alias("total_rows"),
        count_distinct("document_id").alias("distinct_ids"),
        *(
            (count_if if name.startswith("present") else count)(name).alias(name)
            for name in fields
        ),
    )
    per_path = [
        (
            path,
            col("total_rows"),
            col("distinct_ids"),
            *(col(f"{check}_{index}") for check in checks),
        )
        for index, path in enumerate(paths)
    ]
    return counts.select(
        explode_rows(("json_path", "total_rows", "distinct_ids", *checks), per_path)
    )


def _count_coverage(
    participants: DataFrame, facts: DataFrame, covered_label: str, uncovered_label: str
) -> DataFrame:
    covered_ids = facts.select(PARTICIPANT).distinct().withColumn("covered", lit(True))
    coverage = join_aggregates(
        participants.select(PARTICIPANT).distinct(), [PARTICIPANT], covered_ids
    )
    return _unpivot_measures(
        coverage.agg(
            count_if("covered").alias(covered_label),
            count_if(~col("covered")).alias(uncovered_label),
        )
    )


def _unpivot_measures(*single_row_dfs: DataFrame) -> DataFrame:
    return stack_sources(
        *(df.unpivot([], df.columns, "measure", "n") for df in single_row_dfs)
    )
