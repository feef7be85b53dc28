"""Model of the probability of an emergency within 90 days, as a challenger to the rule-based EHR risk score."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit, log1p, try_divide

from airward.functions.scoring import RECORD_SCORE_CAP
from airward.operators.features import Extracts
from airward.operators.outcomes import HORIZON_DAYS, build_labelled_snapshots
from airward.operators.records import Snapshots, get_latest_encounter_date
from airward.schemas import ENCOUNTER_COUNTS, SUB_SCORES
from airward.session import materialize, run_concurrently

log = logging.getLogger(__name__)

# Training snapshot offsets, in days before the reference date. All their labels are known by the
# holdout snapshot date, which prevents leakage of later data into the model.
TRAINING_DAYS_BACK = (2 * HORIZON_DAYS, 3 * HORIZON_DAYS)
SCORE_FEATURE_COLUMNS = ("ehr_risk_score", *SUB_SCORES)
REGULARIZATION = 0.03
# Probabilities are clipped to [epsilon, 1 - epsilon], even if the training data has only one class.
PROBABILITY_EPSILON = 1e-6
ROC_NUM_BINS = 10_000


def _with_feature_vector(features: DataFrame) -> DataFrame:
    """Add a feature vector of the rule-based score, its sub-scores and the log-scaled, uncapped encounter counts."""
    inputs = array(*SCORE_FEATURE_COLUMNS, *map(log1p, ENCOUNTER_COUNTS))
    return features.withColumn("features", array_to_vector(inputs))


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to feature rows with a had_emergency label.

    The features are small integers, so most patients have duplicate values. Identical rows are aggregated
    into one weighted row, so the solver iterates over those instead of the full population.
    """
    weighted_rows = labelled.groupBy(
        *SCORE_FEATURE_COLUMNS, *ENCOUNTER_COUNTS, "had_emergency"
    ).count()
    estimator = LogisticRegression(
        labelCol="had_emergency",
        weightCol="count",
        regParam=REGULARIZATION,
        tol=1e-4,
        maxIter=50,
    )
    return estimator.fit(_with_feature_vector(materialize(weighted_rows)))


def with_probability(features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted probability of an emergency to the rows of any feature build."""
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )
    return model.transform(_with_feature_vector(features)).select(
        *features.columns, clipped.alias("probability")
    )


def load(model_dir: str) -> LogisticRegressionModel:
    """Load a model saved by `learn`."""
    return LogisticRegressionModel.load(model_dir)


def area_under_roc(labelled: DataFrame, score: Column) -> float | None:
    """Compute the ROC AUC of a score in [0, 1] against the had_emergency label.

    Scores are counted in fixed-width bins, so only the bins are sorted. Returns None if either class is absent.
    """
    bins = labelled.groupBy(F.round(score * ROC_NUM_BINS).alias("step")).agg(
        F.sum("had_emergency").cast("double").alias("cases"),
        F.sum(1 - col("had_emergency")).cast("double").alias("others"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("step")) - col("others") / 2
    concordant_pairs = bins.withColumn("wins", col("cases") * negatives_below)
    return concordant_pairs.agg(
        try_divide(F.sum("wins"), F.sum("cases") * F.sum("others"))
    ).first()[0]


def learn(
    extracts: Extracts,
    towns: DataFrame,
    model_dir: str,
    reference_date: date | None = None,
) -> DataFrame:
    """Train on older snapshots, save the model, and return the holdout snapshot with predicted probabilities."""
    reference_date = reference_date or get_latest_encounter_date(extracts.encounters)
    snapshots = Snapshots(reference_date, days_back=(HORIZON_DAYS, *TRAINING_DAYS_BACK))
    labelled = materialize(build_labelled_snapshots(extracts, towns, snapshots))
    is_holdout = col("last_updated") == snapshots.days_before(HORIZON_DAYS)
    train(labelled.where(~is_holdout)).save(model_dir)
    # Reload: a newly fitted model's summary references the session, which is not serializable once it has observed metrics.
    holdout = with_probability(labelled.where(is_holdout), load(model_dir))
    model_auc, baseline_auc = run_concurrently(
        labelled.sparkSession,
        lambda: area_under_roc(holdout, col("probability")),
        lambda: area_under_roc(holdout, col("ehr_risk_score") / RECORD_SCORE_CAP),
    )
    log.info(
        "Area under the ROC curve on the held-out snapshot: model %s, hand-made score %s",
        model_auc,
        baseline_auc,
    )
    return holdout
