"""Report tables built from the cohort.

``profiles`` holds participant profiles and ``users`` is ``Cohort.users``. ``cohort_rows`` can be
individual rows or pre-aggregated with a ``copies`` weight column. Units are grouped by name, so units
that share a name are merged. Display values are rounded half to even, to one decimal.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    substring,
    unix_micros,
    when,
)

from caretrail.functions.bands import AGE, MILD_LIMIT, SEVERITY
from caretrail.functions.measures import any_match, percent, percent_or_zero, total
from caretrail.functions.times import age_in_years, in_utc, utc_date
from caretrail.functions.vocabularies import INSTRUMENTS, UNKNOWN_UNIT
from caretrail.operators.cohort import (
    ROW_WEIGHT_COL,
    UNMATCHED_UNIT,
    WITHOUT_UNIT,
    CityUnitFilter,
    copies,
)
from caretrail.operators.curation import UNIT
from caretrail.operators.ordering import with_sequence_aggregates, row_number
from caretrail.operators.reshape import (
    explode_rows,
    combine_single_rows,
    stack_sources,
    join_aggregates,
    with_total_row,
)

# Each instrument's moderate-or-worse severity bands, as (instrument, band, 1-based position).
CASE_BANDS = [
    (instrument, band, position)
    for instrument, bands in SEVERITY.items()
    for position, band in enumerate(bands.above(MILD_LIMIT), 1)
]


def headline_kpis(
    profiles: DataFrame,
    cohort_rows: DataFrame,
    selections: Mapping[str, CityUnitFilter],
) -> DataFrame:
    """Compute one row of headline KPIs per named selection, in a single pass.

    The completion rate's denominator includes all rows, so participants with no sessions lower it.
    """
    combined = stack_sources(
        profiles.select("ubs_city", "ubs_name", "user_id", "phq_score", "gad_score"),
        cohort_rows.select(
            "ubs_city",
            "ubs_name",
            "is_completed",
            copies(cohort_rows).alias(ROW_WEIGHT_COL),
        ),
    )

    def build_kpis(name: str, is_selected: Column) -> Column:
        weight = when(is_selected, col(ROW_WEIGHT_COL))
        return struct(
            lit(name).alias("selection"),
            count(when(is_selected, col("user_id"))).alias("participants"),
            avg(when(is_selected, col("phq_score"))).alias("phq_mean"),
            avg(when(is_selected, col("gad_score"))).alias("gad_mean"),
            percent_or_zero(_completed_count(weight), F.sum(weight)).alias(
                "completion_pct"
            ),
        )

    per_selection = array(
        *(
            build_kpis(name, selection.matches())
            for name, selection in selections.items()
        )
    )
    return combined.agg(per_selection.alias("figures")).select(inline("figures"))


def participants_by_unit(profiles: DataFrame) -> DataFrame:
    """Count participants per unit, largest first."""
    return _sort_by_participant_count(
        profiles.groupBy("ubs_name").agg(_participant_count()), "ubs_name"
    )


def mean_scores_by_unit(profiles: DataFrame) -> DataFrame:
    """Compute the unrounded mean of the current scores per unit."""
    return profiles.groupBy("ubs_name").agg(
        avg("phq_score").alias("phq_mean"), avg("gad_score").alias("gad_mean")
    )


def mean_scores_long(profiles: DataFrame) -> DataFrame:
    """Unpivot ``mean_scores_by_unit`` to one row per unit and scale, keeping null means."""
    scales = explode_rows(
        ("scale", "mean_score"),
        [("PHQ-9", col("phq_mean")), ("GAD-7", col("gad_mean"))],
    )
    return mean_scores_by_unit(profiles).select("ubs_name", scales)


def completion_by_unit(cohort_rows: DataFrame) -> DataFrame:
    """Compute the unrounded completion rate per unit over rows that have a session, or 0 if there are none."""
    weight = when(col("is_completed").isNotNull(), copies(cohort_rows))
    return cohort_rows.groupBy("ubs_name").agg(
        percent_or_zero(_completed_count(weight), F.sum(weight)).alias("completion_pct")
    )


def unit_summary(profiles: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """Summarize participant count, mean scores and session completion per unit, largest first."""
    summary = profiles.groupBy("ubs_name").agg(
        _participant_count(), *_rounded_score_means()
    )
    completion = bround(coalesce("completion_pct", lit(0.0)), 1)
    joined = summary.join(completion_by_unit(cohort_rows), "ubs_name", "left")
    return _sort_by_participant_count(
        joined.withColumn("completion_pct", completion), "ubs_name"
    )


def city_summary(profiles: DataFrame) -> DataFrame:
    """Summarize participant count, distinct unit names and mean scores per city, largest first."""
    summary = profiles.groupBy("ubs_city").agg(
        _participant_count(),
        count_distinct("ubs_name").alias("units"),
        *_rounded_score_means(),
    )
    return _sort_by_participant_count(summary, "ubs_city")


def gender_distribution(profiles: DataFrame) -> DataFrame:
    """Count participants per gender label."""
    return profiles.groupBy("gender_label").agg(_participant_count())


def age_bands(df: DataFrame, birth_date_col: str, as_of: datetime) -> DataFrame:
    """Replace the birth date with ``age`` in completed years and its ``age_band``."""
    with_age = df.withColumn(
        "age", age_in_years(utc_date(birth_date_col), in_utc(as_of).date())
    ).drop(birth_date_col)
    return with_age.withColumn("age_band", AGE.label(col("age")))


def age_distribution(profiles_with_age: DataFrame) -> DataFrame:
    """Count participants per age band, in band order and including empty bands."""
    bands = [*AGE.limits, AGE.missing]
    counts = profiles_with_age.agg(
        array(*(count_if(col("age_band") == band) for band in bands)).alias("counts")
    )
    band_rows = [
        (lit(index + 1).cast("long"), band, col("counts")[index])
        for index, band in enumerate(bands)
    ]
    return counts.select(
        explode_rows(("band_order", "age_band", "participants"), band_rows)
    )


def severity_totals(profiles: DataFrame) -> DataFrame:
    """Count participants per instrument and moderate-or-worse band, including empty bands."""
    return profiles.agg(*_case_counts()).select(_unpivot_case_counts())


def severity_by_unit(profiles: DataFrame) -> DataFrame:
    """Compute ``severity_totals`` per unit and overall."""
    counts = with_total_row(
        profiles.groupBy("ubs_name").agg(*_case_counts()), "ubs_name", "UNIT", "TOTAL"
    )
    return counts.select("scope", "ubs_name", _unpivot_case_counts())


def severity_pivot(profiles: DataFrame) -> DataFrame:
    """Pivot unit counts to one column per moderate-or-worse band. Bands an instrument lacks are null."""
    bands = SEVERITY["PHQ"].above(MILD_LIMIT)
    columns = [band.lower().replace(" ", "_") for band in bands]
    cells = {
        (instrument, band): col(f"{instrument}_{position}")
        for instrument, band, position in CASE_BANDS
    }
    rows = [
        (name, col("ubs_name"), *(cells.get((name, band)) for band in bands))
        for name in INSTRUMENTS
    ]
    wide = (
        profiles.groupBy("ubs_name")
        .agg(*_case_counts())
        .select(explode_rows(("instrument", "ubs_name", *columns), rows))
    )
    return wide.filter(greatest(*columns) > 0)


def severity_prevalence(profiles: DataFrame) -> DataFrame:
    """Compute moderate-or-worse prevalence per unit and overall. The denominator includes unscored participants."""
    names = [name.lower() for name in INSTRUMENTS]
    cases = (
        count_if(col(f"{name}_score") > MILD_LIMIT).alias(f"{name}_cases")
        for name in names
    )
    counts = with_total_row(
        profiles.groupBy("ubs_name").agg(_participant_count(), *cases),
        "ubs_name",
        "UNIT",
        "TOTAL",
    )
    prevalence_cols = [
        column
        for name in names
        for column in (
            f"{name}_cases",
            percent(f"{name}_cases", "participants").alias(f"{name}_pct"),
        )
    ]
    return counts.select("scope", "ubs_name", "participants", *prevalence_cols)


def sessions_by_unit(cohort_rows: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Count participants, distinct session numbers and completed rows per city and unit.

    The rate is completions per distinct session number, so it can far exceed 100.
    """
    combined = stack_sources(
        cohort_rows.select(
            "ubs_city",
            "ubs_name",
            "session_number",
            "is_completed",
            copies(cohort_rows).alias(ROW_WEIGHT_COL),
        ),
        user_counts.select("ubs_city", "ubs_name", "users"),
    )
    counts = combined.groupBy("ubs_city", "ubs_name").agg(
        total("users").alias("participantes"),
        count_distinct("session_number").alias("total_sessoes"),
        _completed_count(col(ROW_WEIGHT_COL)).alias("sessoes_concluidas"),
    )
    return counts.withColumn(
        "taxa_conclusao_pct", bround(percent("sessoes_concluidas", "total_sessoes"), 1)
    )


def session_timeline(cohort_rows: DataFrame) -> DataFrame:
    """List each user's sessions by number. A number counts as completed if it was completed in any journey."""
    timeline = _aggregate_by_session_number(
        cohort_rows.dropna(subset="session_number")
    ).select(
        "user_id",
        "session_number",
        concat(lit("Sessão "), col("session_number").cast("string")).alias(
            "session_label"
        ),
        _completion_label(),
    )
    return timeline.orderBy("user_id", "session_number")


def session_progress(cohort_rows: DataFrame) -> DataFrame:
    """Count distinct and completed session numbers per user. Null counts as one distinct number."""
    return (
        _aggregate_by_session_number(cohort_rows)
        .groupBy("user_id")
        .agg(*_progress_measures())
    )


def participant_pages(
    profiles: DataFrame, cohort_rows: DataFrame, history: DataFrame
) -> DataFrame:
    """Build one record per profile with its ``session_progress``, ``score_history`` and ``session_timeline``.

    Scores are sorted newest first and sessions by number. Both arrays are untruncated, and empty rather than null.
    """
    session = when(
        isnotnull("session_number"), struct("session_number", _completion_label())
    )
    sorted_sessions = sort_array(collect_list(session)).alias("sessions")
    progress = (
        _aggregate_by_session_number(cohort_rows)
        .groupBy("user_id")
        .agg(*_progress_measures(), sorted_sessions)
    )

    score = struct(
        "instrument", "score", "data_avaliacao", "status_score", "contexto"
    ).alias("entry")
    sortable_score = struct(
        isnull("data_avaliacao"),
        -unix_micros("data_avaliacao"),
        "instrument",
        "rn",
        score,
    )
    scores = history.groupBy(col("participant_id").alias("user_id")).agg(
        sort_array(collect_list(sortable_score))["entry"].alias("scores")
    )
    profile_cols = (
        "user_id",
        "ubs_name",
        "ubs_city",
        "gender_label",
        "phq_score",
        "gad_score",
        "phq_nivel",
        "gad_nivel",
    )
    return join_aggregates(
        profiles.select(*profile_cols), ["user_id"], progress, scores
    ).select(
        *profile_cols,
        *progress.drop("user_id", "sessions").columns,
        coalesce("scores", array()).alias("scores"),
        "sessions",
    )


def non_adherent_kpis(users: DataFrame) -> DataFrame:
    """Summarize users with no valid unit in a single row: count, percentage, score coverage and cause."""
    is_non_adherent = col("is_non_adherent")
    has_score = coalesce("phq_score", "gad_score").isNotNull()
    non_adherent_count = count_if(is_non_adherent)
    adherent_count = count_if("is_adherent")
    return users.agg(
        non_adherent_count.alias("non_adherent_users"),
        adherent_count.alias("adherent_users"),
        percent_or_zero(non_adherent_count, non_adherent_count + adherent_count).alias(
            "non_adherent_pct"
        ),
        count_if(is_non_adherent & has_score).alias("with_score"),
        count_if(is_non_adherent & ~has_score).alias("without_score"),
        count_if(is_non_adherent & (col(UNIT) == UNKNOWN_UNIT)).alias("unk_uhs_users"),
        count_if(is_non_adherent & (col(UNIT) == UNMATCHED_UNIT)).alias(
            "no_match_users"
        ),
    )


def non_adherent_report(users: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """Return ``non_adherent_kpis`` plus the number of cohort rows with no unit."""
    no_unit_count = total(when(col("ubs_status") == WITHOUT_UNIT, copies(cohort_rows)))
    return combine_single_rows(
        non_adherent_kpis(users),
        cohort_rows.agg(no_unit_count.alias("rows_without_unit")),
    )


def non_adherent_monthly(users: DataFrame) -> DataFrame:
    """Count non-adherent sign-ups per month, with the earliest and latest sign-up across all months."""
    month = substring(utc_date("created_at").cast("string"), 1, 7).alias("signup_month")
    by_month = users.filter(col("is_non_adherent")).groupBy("is_non_adherent", month)
    overall_window = Window.partitionBy("is_non_adherent")
    return by_month.agg(
        _participant_count(),
        F.min(F.min("created_at")).over(overall_window).alias("first_signup"),
        F.max(F.max("created_at")).over(overall_window).alias("last_signup"),
    ).drop("is_non_adherent")


def non_adherent_territory(non_adherent_rows: DataFrame) -> DataFrame:
    """Count non-adherent rows (not users) per territorial status."""
    return non_adherent_rows.groupBy("ubs_status").agg(
        total(copies(non_adherent_rows)).alias("n")
    )


def adherence_sensitivity(users: DataFrame) -> DataFrame:
    """Compute each instrument's mean score for all users and for adherent users, and the difference."""

    def compare_means(instrument: str) -> Column:
        score = col(f"{instrument.lower()}_score")
        adherent_score = when(col("is_adherent"), score)
        return struct(
            lit(instrument).alias("instrument"),
            count(score).alias("scored_all"),
            avg(score).alias("mean_all"),
            count(adherent_score).alias("scored_adherent"),
            avg(adherent_score).alias("mean_adherent"),
            (avg(adherent_score) - avg(score)).alias("delta"),
        )

    return users.agg(
        array(*map(compare_means, INSTRUMENTS)).alias("instruments")
    ).select(inline("instruments"))


def facet_values(profiles: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the distinct report filter values, numbered in code-point order within each facet and parent."""
    facets = [
        ("CITY", None, col("ubs_city")),
        ("UNIT", col("ubs_city"), col("ubs_name")),
        ("PARTICIPANT", None, col("user_id")),
    ]
    values = stack_sources(
        profiles.select(explode_rows(("facet", "parent", "value"), facets)),
        roster.select(lit("GENDER").alias("facet"), col("genero").alias("value")),
    )
    return with_sequence_aggregates(
        values.dropna(subset="value").distinct(),
        ["facet", "parent"],
        ["value"],
        sort_order=row_number(),
    )


def _participant_count() -> Column:
    return count("*").alias("participants")


def _completed_count(weight: Column) -> Column:
    return total(when(col("is_completed"), weight))


def _rounded_score_means() -> list[Column]:
    return [
        bround(avg(f"{name.lower()}_score"), 1).alias(f"{name.lower()}_mean")
        for name in INSTRUMENTS
    ]


def _sort_by_participant_count(summary: DataFrame, tiebreaker_col: str) -> DataFrame:
    return summary.orderBy(desc("participants"), tiebreaker_col)


def _case_counts() -> list[Column]:
    return [
        count_if(col(f"{instrument.lower()}_nivel") == band).alias(
            f"{instrument}_{position}"
        )
        for instrument, band, position in CASE_BANDS
    ]


def _unpivot_case_counts() -> Column:
    return explode_rows(
        ("instrument", "band", "band_order", "participants"),
        [
            (name, band, lit(position).cast("long"), col(f"{name}_{position}"))
            for name, band, position in CASE_BANDS
        ],
    )


def _aggregate_by_session_number(cohort_rows: DataFrame) -> DataFrame:
    return cohort_rows.groupBy("user_id", "session_number").agg(
        any_match("is_completed").alias("completed")
    )


def _completion_label() -> Column:
    return (
        when(col("completed"), "Concluída").otherwise("Não concluída").alias("status")
    )


def _progress_measures() -> list[Column]:
    session_count = count("*")
    completed_count = count_if("completed")
    return [
        session_count.alias("total_sessions"),
        completed_count.alias("completed_sessions"),
        percent(completed_count, session_count).alias("completion_pct"),
    ]
