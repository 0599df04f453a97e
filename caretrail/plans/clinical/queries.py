"""Jobs for eligibility, score changes, worsening alerts, and model training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    get,
    posexplode,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from caretrail.functions.times import days_between
from caretrail.operators import clinical, models
from caretrail.operators.curation import PARTICIPANT, UNIT
from caretrail.operators.skew import hot_key_join
from caretrail.operators.timelines import session_completions
from caretrail.plans.inputs import build_curated_layer
from caretrail.sources.documents import read_stored
from caretrail.sources.store import TableStore
from caretrail.sources.workspace import materialize, new_output_path

# The highest possible score of each instrument.
MAX_SCALE_SCORES = {"PHQ": 27, "GAD": 21}


def eligibility_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Return each participant's eligibility and allocated journey, using the cutoffs in effect at screening."""
    rules = spark.read.parquet(f"{source}/cfg_eligibility_rules.parquet")
    return clinical.eligibility_allocation(read_stored(spark, source, "users"), rules)


def score_change(spark: SparkSession, source: str) -> DataFrame:
    """Compare each dated PHQ and GAD submission with the participant's baseline and previous submission."""
    return clinical.score_change(read_stored(spark, source, "users")).drop(UNIT)


def severity_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return severity band transitions from baseline to the latest assessment, per unit."""
    return clinical.severity_transitions(read_stored(spark, source, "users"))


def worsening_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the alerts raised by the worsening rules into ``target`` and return the updated table."""
    score_changes = clinical.score_change(read_stored(spark, source, "users"))
    alerts = clinical.worsening_alerts(
        score_changes, spark.read.parquet(f"{source}/cfg_worsening_rules.parquet")
    )
    store = TableStore(spark, target or new_output_path(spark, "alerts"))
    with store.transaction() as txn:
        if "worsening_alerts" in store:
            alerts = materialize(alerts)
            retained_alerts = store.read("worsening_alerts").join(
                alerts, clinical.WORSENING_ALERT_KEY, "left_anti"
            )
            alerts = alerts.unionByName(retained_alerts)
        txn.replace("worsening_alerts", alerts)
    return store.read("worsening_alerts")


def exposure_outcome_association(spark: SparkSession, source: str) -> DataFrame:
    """Summarize score changes between consecutive assessments by the number of sessions completed in between.

    Intervals exclude their start and include their end. Those with zero length or an out-of-range score
    are dropped. The correlation is computed over all of an instrument's intervals and does not imply causation.
    """
    start, end = col("start"), col("end")
    max_score = coalesce(
        *(
            when(col("instrument") == name, scale_max)
            for name, scale_max in MAX_SCALE_SCORES.items()
        )
    )
    interval_key = [PARTICIPANT, "instrument", "index"]
    intervals = materialize(
        clinical.assessment_series(read_stored(spark, source, "users"))
        .select("*", posexplode("series").alias("index", "end"))
        .select(*interval_key, get("series", col("index") - 1).alias("start"), "end")
        .filter(end["assessed_at"] > start["assessed_at"])
        .filter(
            start["score"].between(0, max_score) & end["score"].between(0, max_score)
        )
    )
    completions = materialize(
        session_completions(read_stored(spark, source, "sessions")).dropna(
            subset=["session_number", "completed_at"]
        )
    )
    exposure = (
        hot_key_join(completions, intervals, PARTICIPANT, ["document_name"])
        .filter(
            (col("completed_at") > start["assessed_at"])
            & (col("completed_at") <= end["assessed_at"])
        )
        .groupBy(*interval_key)
        .agg(count_distinct("journey_id", "session_number").alias("sessions_completed"))
    )
    observations = materialize(
        intervals.join(exposure, interval_key, "left").fillna({"sessions_completed": 0})
    )

    session_count = col("sessions_completed")
    score_delta = end["score"] - start["score"]
    has_variance = (F.min(session_count) < F.max(session_count)) & (
        F.min(score_delta) < F.max(score_delta)
    )
    pearson = try_divide(
        covar_pop(session_count, score_delta),
        stddev_pop(session_count) * stddev_pop(score_delta),
    )
    return (
        observations.groupBy("instrument", "sessions_completed")
        .agg(
            count("*").alias("intervals"),
            count_distinct(PARTICIPANT).alias("participants"),
            avg(start["score"]).alias("mean_start_score"),
            avg(days_between(start["assessed_at"], end["assessed_at"])).alias(
                "mean_days"
            ),
            avg(score_delta).alias("mean_change"),
            stddev_samp(score_delta).alias("stddev_change"),
        )
        .join(
            observations.groupBy("instrument").agg(
                when(has_variance, pearson).alias("correlation")
            ),
            "instrument",
        )
    )


def abandonment_risk_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a journey abandonment model on intake data and return every enrolled participant's predicted risk.

    Writes the model (``abandonment_model``) and its holdout evaluation metrics
    (``abandonment_model_quality``) to ``target``.
    """
    dataset = materialize(
        models.build_abandonment_dataset(
            read_stored(spark, source, "users"),
            build_curated_layer(spark, source).journeys,
        )
    )
    model = models.fit_abandonment_model(dataset)
    predictions = models.score_abandonment(dataset, model)
    with TableStore(
        spark, target or new_output_path(spark, "model")
    ).transaction() as txn:
        txn.replace_all(
            {
                "abandonment_model": model.to_table(spark),
                "abandonment_model_quality": models.evaluate_model(predictions),
            }
        )
    return predictions


def abandonment_risk(spark: SparkSession, source: str, model_path: str) -> DataFrame:
    """Score all participants, enrolled or not, with the model saved by ``abandonment_risk_model``."""
    model = models.AbandonmentModel.from_table(
        TableStore(spark, model_path).read("abandonment_model")
    )
    features = models.intake_features(read_stored(spark, source, "users"))
    return features.select(PARTICIPANT, model.probability().alias("probability"))


def unit_casemix_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare each unit's observed change in depression scores with the change expected from its case mix."""
    return models.unit_casemix_comparison(read_stored(spark, source, "users"))
