"""Specs, training and reports for the credit scoring and loan amount models."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, pmod, try_divide, when

from clerkwork.ml import metrics
from clerkwork.ml.explain import get_feature_importances
from clerkwork.ml.learners import FOREST
from clerkwork.ml.ranking import compute_roc_auc, sum_by_cutoff
from clerkwork.ml.scoring import score
from clerkwork.ml.spec import Candidate, ModelSpec
from clerkwork.ml.splits import make_holdout_splits
from clerkwork.ml.training import TrainingSet, TuningResult
from clerkwork.operators.rules import filter_valid_rows
from clerkwork.schemas import BIGINT, BOOLEAN, DOUBLE, INT, TEXT, build_schema
from clerkwork.session import run_concurrently
from clerkwork.sources.tables import create_dataframe

# Applicant columns, in feature vector order.
APPLICANT_FEATURES = (
    "age",
    "sex",
    "married",
    "salary",
    "successfully_credit_completed",
    "credit_completed_amount",
    "active_credits",
    "active_credits_amount",
)
CATEGORIES = {"sex": ("female", "male")}

# Each model's label, features and hyperparameter grid (tree depths and bin counts).
SCORING_SPEC = ModelSpec(
    name="scoring",
    label="is_credit_closed",
    classifies=True,
    features=(*APPLICANT_FEATURES, "credit_amount"),
    categories=CATEGORIES,
    depths=(2, 3, 4, 5),
    bins=(2, 3, 4),
    key="client_id",
    scores_unseen=True,
)
AMOUNT_SPEC = ModelSpec(
    name="amount",
    label="credit_amount",
    classifies=False,
    features=APPLICANT_FEATURES,
    categories=CATEGORIES,
    depths=(5, 6, 7, 8, 9),
    bins=(4, 5, 6, 7),
    key="client_id",
    scores_unseen=True,
)

AGE_BAND_YEARS = 10
CUTOFF_STEPS = 100

TUNING_REPORT_SCHEMA = build_schema(
    model=TEXT,
    max_depth=INT,
    max_bins=INT,
    usable_rows=BIGINT,
    holdout_rows=BIGINT,
    metric=DOUBLE,
    chosen=BOOLEAN,
)
IMPORTANCES_SCHEMA = build_schema(model=TEXT, feature=TEXT, importance=DOUBLE)


@dataclass(frozen=True)
class CreditModel:
    """A tuned random forest and the training set it was tuned on."""

    training: TrainingSet
    tuned: TuningResult

    @property
    def pipeline(self) -> PipelineModel:
        return self.tuned.model

    def report(self, test_df: DataFrame) -> DataFrame:
        """Return one row with dataset sizes, best hyperparameters, and model and constant-baseline test metrics."""
        spec = self.training.spec
        best_params = self.tuned.winner.candidate
        label = col(spec.label)
        prediction = col("prediction")
        baseline = lit(self.training.constant_prediction)
        if spec.classifies:
            metric_cols = [
                metrics.accuracy(label, prediction).alias("accuracy"),
                metrics.rounded_accuracy(label, prediction).alias("accuracy_rounded"),
                metrics.accuracy(label, baseline).alias("baseline_accuracy"),
            ]
        else:
            metric_cols = [
                metrics.rmse(label, prediction).alias("rmse"),
                metrics.rmse(label, baseline).alias("baseline_rmse"),
            ]
        return score(
            self.pipeline, filter_valid_rows(test_df, spec.training_rules())
        ).select(
            lit(self.training.size).cast(BIGINT).alias("train_rows"),
            count("*").alias("test_rows"),
            lit(best_params.max_depth).alias("max_depth"),
            lit(best_params.max_bins).alias("max_bins"),
            *metric_cols,
        )


def tune(train_df: DataFrame, spec: ModelSpec) -> CreditModel:
    """Run a grid search on one 80/20 split of the valid rows, then refit the best candidate on all of them."""
    training_set = TrainingSet(train_df, spec)
    return CreditModel(
        training_set, training_set.tune(spec.grid(FOREST), make_holdout_splits())
    )


def fit_largest_forest(train_df: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit a random forest with the grid's maximum depth and bins, for analyses that need a fixed, untuned model."""
    return TrainingSet(train_df, spec).fit(
        Candidate(FOREST, max(spec.depths), max(spec.bins))
    )


def fit_amount_and_scoring_models(train_df: DataFrame) -> list[PipelineModel]:
    """Fit the largest amount model and the largest scoring model concurrently."""
    return run_concurrently(
        train_df.sparkSession,
        [
            lambda: fit_largest_forest(train_df, AMOUNT_SPEC),
            lambda: fit_largest_forest(train_df, SCORING_SPEC),
        ],
    )


def build_tuning_report(train_df: DataFrame) -> DataFrame:
    """Return the holdout metric of every candidate in both grid searches, flagging the best one per model."""
    rows = []
    for spec in (SCORING_SPEC, AMOUNT_SPEC):
        training_set = TrainingSet(train_df, spec)
        trials = training_set.compare(spec.grid(FOREST), make_holdout_splits())
        best_trial = training_set.best(trials)
        rows += [
            (
                spec.name,
                *trial.candidate[1:],
                training_set.size,
                trial.held_out_rows,
                trial.metric,
                trial == best_trial,
            )
            for trial in trials
        ]
    return create_dataframe(train_df.sparkSession, rows, TUNING_REPORT_SCHEMA)


def build_importance_report(train_df: DataFrame) -> DataFrame:
    """Return the feature importances of both models."""
    rows = [
        (spec.name, feature, importance)
        for spec, model in zip(
            (AMOUNT_SPEC, SCORING_SPEC),
            fit_amount_and_scoring_models(train_df),
            strict=True,
        )
        for feature, importance in get_feature_importances(model, spec).items()
    ]
    return create_dataframe(train_df.sparkSession, rows, IMPORTANCES_SCHEMA)


def compute_errors_by_segment(model: PipelineModel, test_df: DataFrame) -> DataFrame:
    """Count the repayment model's false positives and false negatives by sex and age band."""
    is_repaid = col(SCORING_SPEC.label) == 1
    is_approved = col("prediction") == 1
    age_band = col("age") - pmod("age", lit(AGE_BAND_YEARS))
    return (
        score(model, filter_valid_rows(test_df, SCORING_SPEC.training_rules()))
        .groupBy("sex", age_band.alias("age_band"))
        .agg(
            count("*").alias("applicants"),
            count_if(is_repaid).alias("repaid"),
            count_if(~is_repaid & is_approved).alias("missed_defaults"),
            count_if(is_repaid & ~is_approved).alias("false_alarms"),
            metrics.accuracy(is_repaid, is_approved).alias("accuracy"),
        )
    )


def compute_approval_cutoffs(scored_df: DataFrame) -> DataFrame:
    """Compute approvals and defaults if all applicants with ``probability`` >= ``cutoff`` percent were approved.

    ``scored_df`` should be materialized. Every row also includes the number of ``applicants`` and the model's ``auc``.
    """
    is_default = col(SCORING_SPEC.label) == 0
    amount = col("credit_amount")
    measures = {
        "approved": lit(1),
        "defaults": is_default.cast("int"),
        "approved_amount": amount,
        "default_amount": when(is_default, amount),
    }
    return sum_by_cutoff(scored_df, CUTOFF_STEPS, **measures).select(
        "cutoff",
        lit(scored_df.count()).cast(BIGINT).alias("applicants"),
        *measures,
        try_divide("defaults", "approved").alias("default_rate"),
        lit(compute_roc_auc(scored_df, SCORING_SPEC.label)).cast(DOUBLE).alias("auc"),
    )


def generate_offers(
    amount_model: PipelineModel, scoring_model: PipelineModel, applicants: DataFrame
) -> DataFrame:
    """Predict a loan amount for each applicant, then the probability that the loan would be repaid."""
    valid_df = filter_valid_rows(
        applicants.select("client_id", *APPLICANT_FEATURES), AMOUNT_SPEC.feature_rules()
    )
    with_amount_df = score(amount_model, valid_df).withColumnRenamed(
        "prediction", "credit_amount"
    )
    return score(scoring_model, with_amount_df).select(
        "client_id",
        col("credit_amount").alias("offered_amount"),
        col("probability").alias("repay_probability"),
    )
