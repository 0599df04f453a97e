"""Latest, current and historical scores, derived from the score table that retains null values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, greatest, lit, struct, when

from caretrail.functions.paths import score_context
from caretrail.functions.vocabularies import INSTRUMENTS
from caretrail.operators.ordering import with_sequence_aggregates, row_number
from caretrail.operators.reshape import max_row_per_key

# Sort key that orders scores from oldest to newest; null timestamps sort as oldest.
RECENCY_ORDER = ("score_timestamp", "source_document_id", "source_document_name")

SERIES_KEY = ["participant_id", "instrument"]


def latest_score(assessments: DataFrame) -> DataFrame:
    """Return the latest row per participant and instrument, even if its score is null."""
    return max_row_per_key(assessments, SERIES_KEY, RECENCY_ORDER).select(
        *SERIES_KEY,
        "score_total",
        "score_timestamp",
        "score_source",
        "source_document_id",
    )


def current_scores(assessments: DataFrame) -> DataFrame:
    """Select each participant's current PHQ and GAD values from their latest form and journey scores.

    ``*_score`` is the higher of the two and is used in reports. ``*_latest`` is the more recent.
    """

    def get_latest(instrument: str) -> Column:
        return F.max(
            when(col("instrument") == instrument, struct(*RECENCY_ORDER, "score_total"))
        )

    def to_sort_key(row: Column, is_form: bool) -> Column:
        sort_key = struct(
            row["score_timestamp"].alias("time"),
            row["source_document_id"].alias("document"),
            lit(is_form).alias("is_form"),
            row["score_total"].alias("value"),
        )
        return when(row["score_total"].isNotNull(), sort_key)

    max_cols, latest_cols = [], []
    for name in INSTRUMENTS:
        form = get_latest(name)
        journey = get_latest(f"{name}_JOURNEY")
        max_cols.append(
            greatest(form["score_total"], journey["score_total"]).alias(
                f"{name.lower()}_score"
            )
        )
        latest_cols.append(
            greatest(to_sort_key(form, True), to_sort_key(journey, False))[
                "value"
            ].alias(f"{name.lower()}_latest")
        )
    return assessments.groupBy("participant_id").agg(*max_cols, *latest_cols)


def score_history(
    assessments: DataFrame, participant_ids: Sequence[str] = ()
) -> DataFrame:
    """Number each participant's PHQ and GAD scores, newest first. Empty ``participant_ids`` selects everyone."""
    scores = assessments.filter(
        col("instrument").isin(
            *INSTRUMENTS, *(f"{name}_JOURNEY" for name in INSTRUMENTS)
        )
    )
    if participant_ids:
        scores = scores.filter(col("participant_id").isin(*participant_ids))
    return with_sequence_aggregates(
        scores,
        SERIES_KEY,
        [desc_nulls_last(name) for name in RECENCY_ORDER],
        rn=row_number(),
    ).select(
        *SERIES_KEY,
        "rn",
        col("score_total").alias("score"),
        col("score_timestamp").alias("data_avaliacao"),
        col("score_source").alias("fonte"),
        "source_document_name",
        when(col("rn") == 1, "Atual").otherwise("Histórico").alias("status_score"),
        score_context(col("source_document_name")).alias("contexto"),
    )
