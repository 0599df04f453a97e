"""Clinical rules for questionnaire data: eligibility, score changes, worsening and suicide risk.

Cutoffs and thresholds are read from rule tables rather than hardcoded.
``keep`` lists additional user document columns to pass through to the output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from caretrail.functions.bands import SEVERITY
from caretrail.functions.payload import first_match
from caretrail.functions.text import is_true_string
from caretrail.functions.times import days_between
from caretrail.functions.vocabularies import INSTRUMENTS, unit_key
from caretrail.operators.changelog import DOCUMENT_NAME_COL, is_deletion
from caretrail.operators.curation import (
    PARTICIPANT,
    SCREENING_FIELDS,
    UNIT,
    select_participant_documents,
    screening_score,
)
from caretrail.operators.flatten import with_fields
from caretrail.operators.ordering import max_before, with_sequence_aggregates
from caretrail.operators.reshape import explode_rows, min_row_per_key
from caretrail.operators.skew import lookup_join
from caretrail.sources.payloads import USER

# Up to this many rule versions are inlined as literals in the query plan to avoid shuffling participants.
MAX_INLINE_RULES = 100

# Protocol items that mark a form as critical. Reporting a method alone is not sufficient.
CRITICAL_ITEMS = ("ideation", "plan", "means", "recent_attempt")

WORSENING_ALERT_KEY = [PARTICIPANT, "form_index", "rule_id"]
RISK_ALERT_KEY = [DOCUMENT_NAME_COL, "form_index"]

_RULE_SCHEMA = (
    "struct<since: long, rule_version: string, phq_cutoff: double, gad_cutoff: double>"
)


def eligibility_allocation(
    users: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Determine each participant's eligibility and journey using the rule version in effect at screening."""
    phq = screening_score("PHQ")
    gad = screening_score("GAD")
    screenings = select_participant_documents(users, *SCREENING_FIELDS).select(
        PARTICIPANT,
        when(coalesce(phq, gad).isNotNull(), col("screened_at")).alias("screened_at"),
        phq.alias("phq_score"),
        gad.alias("gad_score"),
    )
    meets_phq, meets_gad = (
        col(f"{name}_score") >= col(f"rule.{name}_cutoff") for name in ("phq", "gad")
    )

    def build_decision(status: str, reason: str, journey: str | None = None) -> Column:
        return struct(
            lit(status).alias("eligibility_status"),
            lit(reason).alias("eligibility_reason"),
            lit(journey).cast("string").alias("journey_type"),
        )

    decision = (
        when(
            coalesce("phq_score", "gad_score").isNull(),
            build_decision("UNDECIDED", "NO_SCORE"),
        )
        .when(isnull("rule"), build_decision("UNDECIDED", "NO_RULE"))
        .when(meets_phq & meets_gad, build_decision("ELIGIBLE", "PHQ_AND_GAD", "BOTH"))
        .when(meets_phq, build_decision("ELIGIBLE", "PHQ", "DEPRESSION"))
        .when(meets_gad, build_decision("ELIGIBLE", "GAD", "ANXIETY"))
        .otherwise(build_decision("NOT_ELIGIBLE", "BELOW_CUTOFF"))
    )
    allocations = _with_effective_rule(screenings, rules, max_inline_rules).withColumn(
        "decision", decision
    )
    return allocations.select(*screenings.columns, "rule.rule_version", "decision.*")


def assessment_series(users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build ``series``, a chronological array of dated form scores, for each participant and instrument.

    All of a participant's forms are in one document, so the array is sorted within the row, without a shuffle.
    """

    def build_series(instrument: str) -> Column:
        entries = transform(
            "forms",
            lambda form, index: struct(
                form["date"].alias("assessed_at"),
                index.cast("long").alias("form_index"),
                first_match(form["scores"], "type", instrument, "score").alias("score"),
            ),
        )
        return sort_array(
            F.filter(
                entries,
                lambda entry: entry["assessed_at"].isNotNull()
                & entry["score"].isNotNull(),
            )
        )

    per_instrument = explode_rows(
        ("instrument", "series"), [(name, build_series(name)) for name in INSTRUMENTS]
    )
    return select_participant_documents(users, "forms").select(
        PARTICIPANT, UNIT, per_instrument, *keep
    )


def score_change(users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compare each dated PHQ and GAD submission with the participant's baseline and previous submissions."""

    def compute_changes(entry: Column, index: Column) -> Column:
        baseline = get("series", 0)
        previous = get("series", index - 1)
        return struct(
            entry["form_index"].alias("form_index"),
            (index + 1).cast("long").alias("assessment_number"),
            entry["assessed_at"].alias("assessed_at"),
            entry["score"].alias("score"),
            (entry["score"] - baseline["score"]).alias("change_from_baseline"),
            (entry["score"] - previous["score"]).alias("change_from_previous"),
            days_between(previous["assessed_at"], entry["assessed_at"]).alias(
                "days_since_previous"
            ),
        )

    submissions = inline(transform("series", compute_changes))
    return assessment_series(users, keep).select(
        PARTICIPANT, UNIT, "instrument", submissions, *keep
    )


def severity_transitions(users: DataFrame) -> DataFrame:
    """Count participants with a follow-up by unit, instrument, and baseline and latest severity band."""
    baseline_score = get("series", 0)["score"]
    latest_score = try_element_at("series", lit(-1))["score"]
    with_follow_up = assessment_series(users).filter(array_size("series") > 1)
    band_cols = (
        _severity_band(baseline_score).alias("baseline_band"),
        _severity_band(latest_score).alias("latest_band"),
    )
    transitions = with_follow_up.groupBy(UNIT, "instrument", *band_cols).agg(
        count("*").alias("participants"),
        avg(latest_score - baseline_score).alias("mean_change"),
    )
    is_same_band = col("baseline_band") == col("latest_band")
    return transitions.withColumn(
        "direction",
        when(is_same_band, "SAME")
        .when(col("mean_change") > 0, "WORSE")
        .otherwise("BETTER"),
    )


def find_severity_increases(users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return assessments that fall in a higher severity band than the previous assessment."""
    score = col("entry.score")
    previous_score = get("series", col("index") - 1)["score"]
    return (
        assessment_series(users, keep)
        .select("*", posexplode("series").alias("index", "entry"))
        .filter(
            (score > previous_score)
            & (_severity_band(score) != _severity_band(previous_score))
        )
        .select(
            PARTICIPANT,
            UNIT,
            "instrument",
            "entry.form_index",
            "entry.assessed_at",
            *keep,
        )
    )


def _severity_band(score: Column) -> Column:
    return coalesce(
        *(
            when(col("instrument") == name, bands.label(score))
            for name, bands in SEVERITY.items()
        )
    )


def worsening_alerts(
    score_changes: DataFrame, rules: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one alert per ``score_change`` follow-up and active rule where the increase meets the threshold."""
    increases = [
        ("BASELINE", col("change_from_baseline")),
        ("PREVIOUS", col("change_from_previous")),
    ]
    follow_ups = score_changes.filter(col("assessment_number") > 1).select(
        "*", explode_rows(("compared_with", "increase"), increases)
    )
    join_key = struct("instrument", "compared_with").alias("subject")
    thresholds = rules.filter(col("is_active")).select(
        join_key, "rule_id", "min_increase", "alert_priority"
    )
    matched = lookup_join(
        follow_ups.select("*", join_key), thresholds, "subject", [PARTICIPANT]
    )
    return matched.filter(col("increase") >= col("min_increase")).select(
        *WORSENING_ALERT_KEY,
        UNIT,
        "instrument",
        "assessed_at",
        "score",
        "increase",
        "alert_priority",
        *keep,
    )


def find_critical_forms(user_changes: DataFrame) -> DataFrame:
    """Return one row per change and form with any critical suicide-risk item answered yes. Includes test accounts."""
    changes = with_fields(
        user_changes.filter(~is_deletion()), USER, "org_id", "protocols"
    )
    forms = changes.select(
        "*", posexplode("protocols").alias("position", "answers")
    ).select(
        DOCUMENT_NAME_COL,
        col("position").cast("long").alias("form_index"),
        col("changed_at").alias("first_seen_at"),
        unit_key("org_id").alias(UNIT),
        *(is_true_string(f"answers.{item}").alias(item) for item in CRITICAL_ITEMS),
        "event_id",
    )
    return forms.filter(greatest(*CRITICAL_ITEMS))


def deduplicate_risk_alerts(forms: DataFrame) -> DataFrame:
    """Deduplicate the output of ``find_critical_forms`` to one alert per form, keeping the earliest change."""
    return min_row_per_key(forms, RISK_ALERT_KEY, ["first_seen_at", "event_id"])


def _with_effective_rule(
    screenings: DataFrame, rules: DataFrame, max_inline_rules: int
) -> DataFrame:
    """Add ``rule``, the latest rule version as of ``screened_at``, breaking ties by greatest version name."""
    rule = struct(
        unix_micros("valid_from").alias("since"),
        "rule_version",
        "phq_cutoff",
        "gad_cutoff",
    )
    rule_versions = rules.select(rule.alias("rule"))
    screened_at_micros = unix_micros("screened_at")
    collected_rules = rule_versions.take(max_inline_rules + 1)
    if len(collected_rules) <= max_inline_rules:
        inline_rules = array(
            *(struct(*map(lit, row.rule)).cast(_RULE_SCHEMA) for row in collected_rules)
        ).cast(f"array<{_RULE_SCHEMA}>")
        return screenings.withColumn(
            "rule",
            array_max(
                F.filter(
                    inline_rules, lambda version: version["since"] <= screened_at_micros
                )
            ),
        )
    # As-of join: union rules and screenings in time order. On ties, rules sort first because their participant is null.
    rule_events = rule_versions.withColumn("at", col("rule.since"))
    timeline = screenings.withColumn("at", screened_at_micros).unionByName(
        rule_events, allowMissingColumns=True
    )
    with_rules = with_sequence_aggregates(
        timeline, [], ["at", PARTICIPANT], in_force=max_before(col("rule"))
    )
    return with_rules.dropna(subset=PARTICIPANT).select(
        *screenings.columns, col("in_force").alias("rule")
    )
