"""Cross-table reconciliation checks and participant count audits.

Each check result is a row of ``check_name``, ``observed``, ``expected`` and ``passed``. Failed checks
do not raise on their own; pass the results to ``raise_on_failed_checks`` to enforce them.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from warnings import warn

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from caretrail.functions.measures import total
from caretrail.functions.times import instant, utc_date
from caretrail.functions.vocabularies import INSTRUMENTS
from caretrail.operators.cohort import ADHERENT, NON_ADHERENT, CohortDomains, copies
from caretrail.operators.curation import (
    PARTICIPANT,
    UNIT,
    select_participant_documents,
    snapshot_users,
)
from caretrail.operators.exclusions import (
    SUSPECT_FIELDS,
    filter_cohort_cutoff,
    flag_suspect_records,
    is_participant,
)
from caretrail.operators.facts import MART_PREFIXES
from caretrail.operators.flatten import with_fields
from caretrail.operators.layer import MARTS, CuratedLayer
from caretrail.operators.marts import SCOPE, UNAVAILABLE_METRICS
from caretrail.operators.reshape import (
    SIGN_COL,
    explode_rows,
    combine_single_rows,
    union_with_sign,
    union_with_label,
    stack_sources,
    join_aggregates,
)
from caretrail.sources.payloads import USER
from caretrail.sources.tables import create_literal_df

# Columns required to split the cohort, and PII columns that it should not contain.
REQUIRED_COHORT_COLUMNS = ("user_id", "protocol_status")
SENSITIVE_COLUMNS = ("cpf", "phone", "telefone", "whatsapp", "address", "endereco")

# Checks that warn on failure instead of blocking a report.
WARNING_CHECKS = ("sensitive_columns",)

# Round before comparing, because floating-point sums depend on summation order.
COMPARISON_DECIMALS = 6


class AuditFailedError(RuntimeError):
    """Raised when one or more critical checks fail."""


def raise_on_failed_checks(
    checks: DataFrame, warning_checks: Collection[str] = WARNING_CHECKS
) -> None:
    """Raise ``AuditFailedError`` if any check failed. Checks listed in ``warning_checks`` only warn."""
    critical_failures = []
    for check in checks.filter(~col("passed")).collect():
        message = (
            f"{check.check_name}: observed {check.observed}, expected {check.expected}"
        )
        if check.check_name in warning_checks:
            warn(message, stacklevel=2)
        else:
            critical_failures.append(message)
    if critical_failures:
        raise AuditFailedError("; ".join(critical_failures))


def reconcile_marts(marts: Mapping[str, DataFrame], layer: CuratedLayer) -> DataFrame:
    """Run ten checks that reconcile the given marts with the curated tables and with each other.

    A1-A3 cover the unit mart, A4-A7 the management mart and A8-A10 the export. A6 fails when a
    unit is listed under multiple cities, because its participants are counted once per city.
    """
    mart_metrics = (marts[name].agg(*MART_METRICS[name](marts[name])) for name in MARTS)
    metrics = combine_single_rows(*mart_metrics, _compute_expected_metrics(layer))
    return _evaluate_checks(
        metrics,
        A1=(col("unit_rows"), col("unit_keys")),
        A2=(col("units_with_excess"), 0),
        A3=(col("units_off_scale"), 0),
        A4=(col("city_rows"), col("cities")),
        A5=(col("global_participants"), col("participants")),
        A6=(col("city_participants"), col("global_participants")),
        A7=(col("implausible_scopes"), 0),
        A8=(
            col("export_rows"),
            col("unit_metrics") + col("cities") + 2 + len(UNAVAILABLE_METRICS),
        ),
        A9=(col("exported_participants"), col("participants")),
        A10=(col("unavailable_metrics"), len(UNAVAILABLE_METRICS)),
    )


def find_unmatched_rows(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return rows that occur more often in one ``version`` of a table, with the count difference in ``copies``.

    The comparison is null-safe, and double columns are rounded to ``COMPARISON_DECIMALS`` places.
    """
    rounded_cols = {
        name: F.round(name, COMPARISON_DECIMALS)
        for name, dtype in rebuilt.dtypes
        if dtype == "double"
    }
    count_diffs = (
        union_with_sign(rebuilt, published)
        .withColumns(rounded_cols)
        .groupBy(*rebuilt.columns)
        .agg(F.sum(SIGN_COL).alias(SIGN_COL))
    )
    version = when(col(SIGN_COL) > 0, "REBUILT").otherwise("PUBLISHED").alias("version")
    return count_diffs.filter(col(SIGN_COL) != 0).select(
        version, F.abs(SIGN_COL).alias("copies"), *rebuilt.columns
    )


def check_adherent_rows(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Check the two report preconditions: all rows are adherent, and none was created before the cutoff."""
    counts = df.agg(
        *(
            total(weight).alias(name)
            for name, weight in _adherent_violations(df, cutoff).items()
        )
    )
    return _evaluate_checks(counts, **{name: (col(name), 0) for name in counts.columns})


def check_domains(
    cohort: DataFrame, domains: CohortDomains, cutoff: datetime
) -> DataFrame:
    """Run nine checks that the given domains are a valid and complete split of the cohort."""

    def select_row_counts(
        df: DataFrame, count_name: str, **violations: Column
    ) -> DataFrame:
        missing_cols = {
            column: lit(None).cast("string")
            for column in REQUIRED_COHORT_COLUMNS
            if column not in df.columns
        }
        counts = {count_name: copies(df), **violations}
        return df.withColumns(missing_cols).select(
            "user_id", *(count.alias(label) for label, count in counts.items())
        )

    adherent, non_adherent, people = domains
    row_counts = stack_sources(
        select_row_counts(cohort, "cohort"),
        select_row_counts(
            adherent, "adherent", **_adherent_violations(adherent, cutoff)
        ),
        select_row_counts(
            non_adherent,
            "non_adherent",
            non_adherent_status=_status_mismatch_weight(non_adherent, NON_ADHERENT),
        ),
        select_row_counts(people, "people"),
    )
    sum_exprs = [
        total(name).alias(name) for name in row_counts.columns if name != "user_id"
    ]

    def is_user_in(table: str) -> Column:
        return col("user_id").isNotNull() & (col(table) > 0)

    metrics = (
        row_counts.groupBy("user_id")
        .agg(*sum_exprs)
        .agg(
            count_if(is_user_in("adherent") & is_user_in("non_adherent")).alias(
                "both_sides"
            ),
            total(when(~is_user_in("adherent"), col("people"))).alias("people_outside"),
            count_if(is_user_in("non_adherent")).alias("non_adherent_users"),
            count_if(is_user_in("cohort")).alias("cohort_users"),
            *sum_exprs,
        )
    )
    violation_names = (
        "adherent_status",
        "non_adherent_status",
        "before_cutoff",
        "both_sides",
        "people_outside",
    )
    return _evaluate_checks(
        metrics,
        **{name: (col(name), 0) for name in violation_names},
        missing_columns=(
            sum(name not in cohort.columns for name in REQUIRED_COHORT_COLUMNS),
            0,
        ),
        sensitive_columns=(
            sum(name.lower() in SENSITIVE_COLUMNS for name in cohort.columns),
            0,
        ),
        rows_add_up=(col("adherent") + col("non_adherent"), col("cohort")),
        users_add_up=(col("people") + col("non_adherent_users"), col("cohort_users")),
    )


def cutoff_audit(users: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Count raw and curated users on either side of each cutoff, and the suspect users that it retains."""
    flagged_users = flag_suspect_records(
        with_fields(users, USER, "created_at", *SUSPECT_FIELDS)
    )
    layer_filters = {"RAW": lit(True), "CURATED": is_participant()}
    user_aggs = [
        F.min("created_at").alias("earliest"),
        F.max("created_at").alias("latest"),
        F.max(when(col("test_invalid_flag"), col("created_at"))).alias(
            "latest_flagged"
        ),
        bool_or(isnull("created_at")).alias("undated"),
        bool_or("is_test_record").alias("test_true"),
        bool_or(~col("is_test_record")).alias("test_false"),
        bool_or(isnull("is_test_record")).alias("test_null"),
    ]
    cutoff_aggs = [
        F.count("document_id").alias("users"),
        count_if(col("earliest") < col("cutoff")).alias("before_cutoff"),
        count_if(col("latest") >= col("cutoff")).alias("from_cutoff"),
        count_if("undated").alias("undated"),
        count_if(col("latest_flagged") >= col("cutoff")).alias("flagged_from_cutoff"),
        *(
            count_if(name).alias(name)
            for name in ("test_true", "test_false", "test_null")
        ),
    ]
    layer_members = flagged_users.select(
        "*", explode_rows(("layer", "is_member"), list(layer_filters.items()))
    ).filter(col("is_member"))
    per_user = layer_members.groupBy("layer", "document_id").agg(*user_aggs)
    # Add a placeholder row per layer so that layers with no users still appear in the output.
    layer_placeholders = create_literal_df(
        users.sparkSession, [(layer,) for layer in layer_filters], "layer string"
    )
    with_placeholders = per_user.unionByName(
        layer_placeholders, allowMissingColumns=True
    )
    per_user_cutoff = with_placeholders.withColumn(
        "cutoff", explode(array(*map(instant, cutoffs)))
    )
    return per_user_cutoff.groupBy(
        "layer", utc_date("cutoff").alias("cutoff_date")
    ).agg(*cutoff_aggs)


def denominator_waterfall(
    users: DataFrame, units: DataFrame, current_scores: DataFrame, cutoff: datetime
) -> DataFrame:
    """Count participants at each step from the post-cutoff total to the displayed total. The residual must be 0."""
    post_cutoff = filter_cohort_cutoff(
        select_participant_documents(users, "created_at", *SUSPECT_FIELDS), cutoff
    )
    participants = flag_suspect_records(post_cutoff).select(
        PARTICIPANT, UNIT, col("test_invalid_flag_wide").alias("flagged")
    )
    score_flags = current_scores.select(
        col("participant_id").alias(PARTICIPANT),
        coalesce("phq_score", "gad_score").isNotNull().alias("scored"),
    )
    per_unit = (
        join_aggregates(participants, [PARTICIPANT], score_flags)
        .groupBy(UNIT, "flagged")
        .agg(F.count("*").alias("n"), count_if("scored").alias("with_score"))
    )
    unit_counts = join_aggregates(
        per_unit, [UNIT], units.select(UNIT).distinct().withColumn("known", lit(True))
    )

    is_flagged = col("flagged")
    is_known_unit = col("known")
    step_filters = {
        "post_cutoff": lit(True),
        "flagged": is_flagged,
        "valid": ~is_flagged,
        "valid_unknown_unit": ~is_flagged & ~is_known_unit,
        "valid_known_unit": ~is_flagged & is_known_unit,
        "flagged_known_unit": is_flagged & is_known_unit,
        "displayed": is_known_unit,
    }

    def sum_by_step(measure: str) -> Column:
        sums = {
            step: total(when(condition, col(measure)))
            for step, condition in step_filters.items()
        }
        residual = (
            sums["post_cutoff"]
            - sums["flagged"]
            - sums["valid_unknown_unit"]
            - sums["valid_known_unit"]
        )
        return array(*sums.values(), residual).alias(f"{measure}_by_step")

    step_rows = [
        (
            lit(index + 1).cast("long"),
            step,
            col("n_by_step")[index],
            col("with_score_by_step")[index],
        )
        for index, step in enumerate([*step_filters, "residual"])
    ]
    return unit_counts.agg(sum_by_step("n"), sum_by_step("with_score")).select(
        explode_rows(("step_number", "step", "n", "with_score"), step_rows)
    )


def audit_snapshot_filter(
    snapshot: DataFrame, users: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare the results of the active-user filter on the flat snapshot and on the live users."""
    # The snapshot repeats a user's payload on each of their rows; deduplicate so it is parsed only once.
    sources = {
        "SNAPSHOT": snapshot_users(snapshot)
        .groupBy("document_id", "json_data")
        .count(),
        "LIVE": users.select("document_id", "json_data", lit(1).alias("count")),
    }
    flagged_users = flag_suspect_records(
        with_fields(
            union_with_label("source", sources), USER, "created_at", *SUSPECT_FIELDS
        )
    )
    is_post_cutoff = col("created_at") >= instant(cutoff)
    is_flagged = col("test_invalid_flag_wide")
    count_filters = {
        "total_rows": lit(True),
        "undated_rows": isnull("created_at"),
        "rows_before": ~is_post_cutoff,
        "rows_from": is_post_cutoff,
        "flagged_rows": is_post_cutoff & is_flagged,
        "kept_rows": is_post_cutoff & ~is_flagged,
    }
    per_user = flagged_users.groupBy("document_id").agg(
        F.sum("count").alias("all_rows"),
        *(
            total(when((col("source") == source) & condition, col("count"))).alias(
                f"{source}_{name}"
            )
            for source in sources
            for name, condition in count_filters.items()
        ),
    )

    def summarize_source(source: str) -> Column:
        has_id = col("document_id").isNotNull()
        source_row_count = col(f"{source}_total_rows")
        return struct(
            lit(source).alias("source"),
            *(total(f"{source}_{name}").alias(name) for name in count_filters),
            count_if(has_id & (source_row_count > 0)).alias("total_users"),
            count_if(has_id & (col(f"{source}_kept_rows") > 0)).alias("kept_users"),
            count_if(has_id & (source_row_count == col("all_rows"))).alias(
                "users_only_here"
            ),
        )

    return per_user.agg(array(*map(summarize_source, sources)).alias("lines")).select(
        inline("lines")
    )


def _evaluate_checks(
    metrics: DataFrame, **checks: tuple[Column | int, Column | int]
) -> DataFrame:
    check_rows = [
        (name, *(lit(operand).cast("long") for operand in operands))
        for name, operands in checks.items()
    ]
    results = metrics.select(
        explode_rows(("check_name", "observed", "expected"), check_rows)
    )
    return results.withColumn(
        "passed", (col("observed") == col("expected")).eqNullSafe(True)
    )


def _status_mismatch_weight(df: DataFrame, expected_status: str) -> Column:
    return when(~col("protocol_status").eqNullSafe(expected_status), copies(df))


def _adherent_violations(df: DataFrame, cutoff: datetime) -> dict[str, Column]:
    return {
        "adherent_status": _status_mismatch_weight(df, ADHERENT),
        "before_cutoff": when(col("created_at") < instant(cutoff), copies(df)),
    }


def _unit_mart_metrics(mart: DataFrame) -> list[Column]:
    max_subgroup_count = greatest(
        "baseline_completed_count_ubs",
        "active_participants_ubs",
        "abandoned_participants_count_ubs",
    )
    out_of_range = [
        ~col(f"{MART_PREFIXES[name]}_score_avg_ubs").between(0, max_score)
        for name, max_score in INSTRUMENTS.items()
    ]
    return [
        F.count("*").alias("unit_rows"),
        total("participant_count_ubs").alias("unit_participants"),
        count_if(max_subgroup_count > col("participant_count_ubs")).alias(
            "units_with_excess"
        ),
        count_if(greatest(*out_of_range)).alias("units_off_scale"),
    ]


def _project_mart_metrics(mart: DataFrame) -> list[Column]:
    scope = col(SCOPE[0])
    participant_count = col("participant_count")
    exceeds_total = (
        greatest("active_in_journey_count", "abandoned_participants_count")
        > participant_count
    )
    out_of_range = [
        ~col(name).between(0, 100) for name in mart.columns if name.endswith("_percent")
    ]
    return [
        count_if(scope == "CITY").alias("city_rows"),
        F.sum(when(scope == "GLOBAL", participant_count)).alias("global_participants"),
        total(when(scope == "CITY", participant_count)).alias("city_participants"),
        count_if(greatest(exceeds_total, *out_of_range)).alias("implausible_scopes"),
    ]


def _export_metrics(export: DataFrame) -> list[Column]:
    participant_count = when(
        export["metric_name"] == "participant_count_global", export["metric_value"]
    )
    return [
        F.count("*").alias("export_rows"),
        F.sum(participant_count).alias("exported_participants"),
        count_if(col("metric_status") == "INDISPONIVEL").alias("unavailable_metrics"),
    ]


# Aggregates used to validate each mart, either by reading it or as observed metrics during the write.
MART_METRICS = dict(
    zip(
        MARTS, (_unit_mart_metrics, _project_mart_metrics, _export_metrics), strict=True
    )
)


def _compute_expected_metrics(layer: CuratedLayer) -> DataFrame:
    """Compute the expected mart metrics independently of the participant facts that the marts are built from."""
    fact_tables = {
        "journeys": layer.journeys,
        "sessions": layer.sessions,
        "scores": layer.scores,
    }
    participant_flags = [
        df.select(PARTICIPANT).distinct().withColumn(name, lit(True))
        for name, df in fact_tables.items()
    ]
    has_rows = {name: bool_or(name).cast("int") for name in fact_tables}
    per_unit = (
        join_aggregates(
            layer.participants.select(PARTICIPANT, UNIT),
            [PARTICIPANT],
            *participant_flags,
        )
        .groupBy(UNIT)
        .agg(
            F.count("*").alias("people"),
            (
                1 + has_rows["journeys"] + has_rows["sessions"] + 2 * has_rows["scores"]
            ).alias("metrics"),
        )
    )
    cities = (
        layer.participants.select(UNIT)
        .distinct()
        .join(layer.units, UNIT, "left")
        .select("ubs_city")
        .distinct()
    )
    return combine_single_rows(
        per_unit.agg(
            F.count("*").alias("unit_keys"),
            total("people").alias("participants"),
            total("metrics").alias("unit_metrics"),
        ),
        cities.agg(F.count("*").alias("cities")),
    )
