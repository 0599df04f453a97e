"""Derive a stage and priority per assessment from the suicide-risk protocol (S-RAP) item responses.

Stages are only item positions. They are not clinical guidance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, isnull, when

from caretrail.operators.curation import PARTICIPANT
from caretrail.operators.skew import lookup_join

INSTRUMENT = "SRAP"

# Maps each item code to its column name, in default stage order.
ITEMS = {
    "ideation": "ideation",
    "method": "method",
    "plan": "plan",
    "means": "means",
    "meansAvailable": "means_available",
    "timing": "timing",
    "recentAttempt": "recent_attempt",
}
STAGES = tuple(ITEMS)
PRIORITY_ITEMS = ("ideation", "plan", "means", "meansAvailable", "recentAttempt")

# The PHQ-9 item on thoughts of self-harm, and the answers that trigger the protocol.
SCREENING_ITEM = "phq9"
POSITIVE_ANSWERS = ("1", "2", "3")


def is_relevant_item() -> Column:
    """Return whether a ``meta_item`` row belongs to the protocol or is the screening item."""
    return (col("instrument") == INSTRUMENT) | (col("item_code") == SCREENING_ITEM)


def risk_answers(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Return valid responses that are a protocol ``answer`` (yes or no), a positive screening, or both."""
    value = col("response_value")
    risk_items = items.filter(is_relevant_item()).select("item_id", "instrument")
    answers = lookup_join(
        responses.filter(col("response_status") == "VALID"),
        risk_items,
        "item_id",
        ["attempt_id"],
    )
    return answers.select(
        "attempt_id",
        "item_id",
        PARTICIPANT,
        "item_code",
        "responded_at",
        when(
            (col("instrument") == INSTRUMENT) & value.isin("0", "1"), value == "1"
        ).alias("answer"),
        (
            col("item_code").eqNullSafe(SCREENING_ITEM) & value.isin(*POSITIVE_ANSWERS)
        ).alias("phq9_positive"),
    ).filter(isnotnull("answer") | col("phq9_positive"))


def assessments(answers: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Pivot ``risk_answers`` to one row per attempt, with each item, the ``stage`` and the ``protocol_status``.

    The stage is the highest 1-based position in ``stages`` answered yes, 0 if all answers are no, and null if
    no item was answered. A positive screening with no protocol answers is therefore NOT_ASSESSED.
    For duplicate item codes, yes takes precedence.
    """
    if sorted(stages) != sorted(ITEMS):
        raise ValueError(f"The stages must be an order of {', '.join(ITEMS)}")
    stage = greatest(
        *(
            col(ITEMS[code]).cast("long") * position
            for position, code in enumerate(stages, 1)
        )
    )
    status = (
        when(greatest(*map(ITEMS.get, PRIORITY_ITEMS)), "PRIORITY")
        .when(isnull("stage"), "NOT_ASSESSED")
        .otherwise("NO_PRIORITY")
    )
    per_attempt = answers.groupBy("attempt_id", PARTICIPANT).agg(
        F.max("responded_at").alias("assessed_at"),
        bool_or("phq9_positive").alias("phq9_positive"),
        *(
            bool_or(when(col("item_code") == code, col("answer"))).alias(name)
            for code, name in ITEMS.items()
        ),
    )
    return per_attempt.withColumn("stage", stage).withColumn("protocol_status", status)
