"""Regression models for journey abandonment risk and case-mix-adjusted score change per unit."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    covar_pop,
    exp,
    get,
    lit,
    sha2,
    try_element_at,
    when,
    zeroifnull,
)

from caretrail.functions.casts import to_boolean
from caretrail.functions.measures import total, weighted_mean
from caretrail.functions.times import days_between
from caretrail.functions.vocabularies import INSTRUMENTS
from caretrail.operators.clinical import assessment_series
from caretrail.operators.curation import (
    PARTICIPANT,
    UNIT,
    select_participant_documents,
    screening_score,
)
from caretrail.operators.facts import is_abandoned
from caretrail.sources.tables import create_literal_df
from caretrail.sources.workspace import materialize

# Abandonment predictors available at intake. Gender, group, source and unit add no predictive power.
INTAKE_FEATURES = ("phq", "gad", "reachable")

_INTERCEPT = "intercept"


@dataclass(frozen=True)
class AbandonmentModel:
    """Logistic regression model that imputes missing features with their training means."""

    intercept: float
    weights: dict[str, float]
    means: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted abandonment probability for rows of ``intake_features``."""
        terms = (
            coalesce(name, lit(self.means[name])) * self.weights[name]
            for name in INTAKE_FEATURES
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row per term so that it can be stored as a regular table."""
        terms = [
            (name, weight, self.means[name]) for name, weight in self.weights.items()
        ]
        return create_literal_df(
            spark,
            [(_INTERCEPT, self.intercept, None), *terms],
            "term string, weight double, mean double",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "AbandonmentModel":
        """Load a model from a table produced by ``to_table``."""
        terms = {row.term: row for row in table.collect()}
        intercept = terms.pop(_INTERCEPT).weight
        return cls(
            intercept,
            {name: row.weight for name, row in terms.items()},
            {name: row.mean for name, row in terms.items()},
        )


def intake_features(users: DataFrame) -> DataFrame:
    """Return each participant's screening scores, clipped to their valid ranges, and notification opt-in flag."""

    def clip_score(instrument: str) -> Column:
        score = screening_score(instrument)
        return (
            when(score < 0, 0.0)
            .when(score > INSTRUMENTS[instrument], INSTRUMENTS[instrument])
            .otherwise(score)
        )

    return select_participant_documents(
        users, "screening_scores", "notifications_text"
    ).select(
        PARTICIPANT,
        clip_score("PHQ").alias("phq"),
        clip_score("GAD").alias("gad"),
        to_boolean(col("notifications_text"))
        .eqNullSafe(True)
        .cast("double")
        .alias("reachable"),
    )


def build_abandonment_dataset(users: DataFrame, journeys: DataFrame) -> DataFrame:
    """Build features and labels for enrolled participants, with a deterministic 25% test split by id hash."""
    labels = journeys.groupBy(PARTICIPANT).agg(
        bool_or(is_abandoned()).alias("abandoned")
    )
    split = when(sha2(PARTICIPANT, 256) < "4", "TEST").otherwise("TRAIN")
    return intake_features(users).join(labels, PARTICIPANT).withColumn("split", split)


def fit_abandonment_model(examples: DataFrame) -> AbandonmentModel:
    """Fit on the TRAIN split, collapsing identical rows into weights so iterations do not scan every participant."""
    train_df = examples.filter(col("split") == "TRAIN")
    counts = train_df.groupBy(
        *INTAKE_FEATURES, col("abandoned").cast("double").alias("label")
    ).count()
    weighted_df = materialize(counts.withColumnRenamed("count", "weight"))
    mean_exprs = (
        zeroifnull(weighted_mean(col(name), col("weight"))).alias(name)
        for name in INTAKE_FEATURES
    )
    means = weighted_df.agg(*mean_exprs).first().asDict()
    # One pseudo-observation per class (mean features, weight 0.5) keeps the fit defined when a class is absent.
    prior = create_literal_df(
        examples.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    assembler = VectorAssembler(inputCols=list(INTAKE_FEATURES), outputCol="features")
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, family="binomial"
    )
    model = regression.fit(
        assembler.transform(
            weighted_df.unionByName(prior, allowMissingColumns=True).fillna(means)
        )
    )
    return AbandonmentModel(
        model.intercept,
        dict(zip(INTAKE_FEATURES, map(float, model.coefficients), strict=True)),
        means,
    )


def score_abandonment(examples: DataFrame, model: AbandonmentModel) -> DataFrame:
    """Predict the abandonment probability for each example."""
    return examples.select(
        PARTICIPANT, "split", "abandoned", model.probability().alias("probability")
    )


def evaluate_model(predictions: DataFrame) -> DataFrame:
    """Return one row of TEST split metrics: calibration, Brier score and ROC AUC (null for a single class)."""
    test_df = predictions.filter(col("split") == "TEST")
    weighted_df = materialize(
        test_df.groupBy(
            "probability", col("abandoned").cast("double").alias("label")
        ).count()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="count", numBins=0
    )
    label = col("label")
    probability = col("probability")
    count = col("count")
    return weighted_df.agg(
        total("count").alias("test_rows"),
        weighted_mean(label, count).alias("abandoned_share"),
        weighted_mean(probability, count).alias("mean_probability"),
        weighted_mean((probability - label) ** 2, count).alias("brier_score"),
        when(F.min(label) < F.max(label), evaluator.evaluate(weighted_df)).alias(
            "area_under_roc"
        ),
    )


def unit_casemix_comparison(users: DataFrame) -> DataFrame:
    """Compare each unit's observed mean PHQ change with the change expected from starting score and follow-up time.

    Expected values come from one least-squares fit over all participants, solved from covariances
    computed in a single aggregation. The comparison is descriptive, not causal.
    """
    first = get("series", 0)
    last = try_element_at("series", lit(-1))
    in_range = first["score"].between(0, INSTRUMENTS["PHQ"]) & last["score"].between(
        0, INSTRUMENTS["PHQ"]
    )
    with_followup = assessment_series(users).filter(
        (col("instrument") == "PHQ") & (array_size("series") > 1) & in_range
    )
    cases = materialize(
        with_followup.select(
            UNIT,
            (last["score"] - first["score"]).alias("change"),
            first["score"].alias("starting_score"),
            days_between(first["assessed_at"], last["assessed_at"]).alias("days"),
        )
    )
    observed = avg("change")
    expected = avg(_fit_least_squares(cases, "change", ["starting_score", "days"]))
    return cases.groupBy(UNIT).agg(
        F.count("*").alias("participants"),
        observed.alias("observed_change"),
        expected.alias("expected_change"),
        (observed - expected).alias("adjusted_difference"),
    )


def _fit_least_squares(df: DataFrame, outcome: str, predictors: list[str]) -> Column:
    """Return the least-squares fitted values, which are unique even with constant or collinear predictors."""
    variables = [*predictors, outcome]
    means = array(*(zeroifnull(avg(name)) for name in variables))
    cov_matrix = array(
        *(array(*(zeroifnull(covar_pop(a, b)) for b in variables)) for a in predictors)
    )
    moments = df.agg(means.alias("means"), cov_matrix.alias("covariances")).first()
    covariances = np.array(moments.covariances)
    slopes = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=1e-13)[0]
    *x_means, y_mean = moments.means
    terms = (
        (col(name) - mean) * float(slope)
        for name, mean, slope in zip(predictors, x_means, slopes, strict=True)
    )
    return sum(terms, lit(y_mean))
