"""Entry points for the credit models. Tables are identified by catalog name or Parquet path.

Each job has one variant that takes DataFrames and one that reads the training and test tables.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clerkwork.ml.features import (
    add_feature_arrays,
    fit_feature_pipeline,
    seen_category_rules,
)
from clerkwork.ml.scoring import load_model, save_model, score
from clerkwork.ml.spec import ModelSpec
from clerkwork.operators.rules import filter_invalid_rows, filter_valid_rows
from clerkwork.plans.credit import models
from clerkwork.plans.credit.models import AMOUNT_SPEC, APPLICANT_FEATURES, SCORING_SPEC
from clerkwork.session import run_concurrently
from clerkwork.sinks.tables import rebuild_table
from clerkwork.sources.tables import read_table
from clerkwork.storage import materialize, require_disjoint_paths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The best model and its single-row evaluation report."""

    model: PipelineModel
    report: DataFrame


def train(
    spec: ModelSpec, training: DataFrame, test: DataFrame, quarantine: str
) -> TrainingResult:
    """Tune a model on the training set and evaluate it on the test set, quarantining invalid rows."""
    training, test = _select_model_columns(training, spec), _select_model_columns(
        test, spec
    )
    invalid_df = filter_invalid_rows(
        _union_datasets(training, test), spec.training_rules()
    )
    model, _ = run_concurrently(
        training.sparkSession,
        [
            lambda: models.tune(training, spec),
            lambda: rebuild_table(invalid_df, quarantine),
        ],
    )
    return TrainingResult(model.pipeline, materialize(model.report(test)))


def predict_repayment(
    training: DataFrame,
    test: DataFrame,
    model_folder: str,
    target: str,
    quarantine: str,
) -> DataFrame:
    """Tune the repayment model, save it with its rounded accuracy in the path, then reload it to score the test set."""
    result = train(SCORING_SPEC, training, test, quarantine)
    accuracy = result.report.first()["accuracy_rounded"]
    model_path = f"{model_folder}/scoring-{'untested' if accuracy is None else format(accuracy, '.2f')}"
    save_model(result.model, model_path)
    log.info("saved the repayment model as %s", model_path)
    predictions = _predict(SCORING_SPEC, load_model(model_path), test)
    return rebuild_table(
        predictions.select(
            "client_id", SCORING_SPEC.label, "probability", "prediction"
        ),
        target,
    )


def predict_amounts(
    training: DataFrame, test: DataFrame, target: str, quarantine: str
) -> DataFrame:
    """Tune the amount model and write its prediction for every valid test row."""
    predictions = _predict(
        AMOUNT_SPEC, train(AMOUNT_SPEC, training, test, quarantine).model, test
    )
    return rebuild_table(
        predictions.select("client_id", AMOUNT_SPEC.label, "prediction"), target
    )


def write_features(
    training: DataFrame, test: DataFrame, target: str, quarantine: str
) -> DataFrame:
    """Write the scoring model's feature arrays for both datasets; the amount model uses the first eight features.

    A ``sex`` value absent from the valid training rows has no category index, so its rows are quarantined.
    """
    training = _select_model_columns(training, SCORING_SPEC)
    test = _select_model_columns(test, SCORING_SPEC)
    feature_pipeline = fit_feature_pipeline(
        filter_valid_rows(training, SCORING_SPEC.training_rules()),
        replace(SCORING_SPEC, scores_unseen=False),
    )
    applications = _union_datasets(training, test)
    rules = {**SCORING_SPEC.training_rules(), **seen_category_rules(feature_pipeline)}
    features_df = add_feature_arrays(
        feature_pipeline, filter_valid_rows(applications, rules)
    )
    output_df = features_df.select(
        "client_id", "dataset", "features", col(SCORING_SPEC.label).alias("label")
    )
    written_df, _ = run_concurrently(
        training.sparkSession,
        [
            lambda: rebuild_table(output_df, target),
            lambda: rebuild_table(filter_invalid_rows(applications, rules), quarantine),
        ],
    )
    return written_df


def write_offers(
    training: DataFrame, applicants: DataFrame, target: str, quarantine: str
) -> DataFrame:
    """Fit both models and write a loan amount and its repayment probability for every valid applicant."""
    training, applicants = _select_model_columns(
        training, SCORING_SPEC
    ), applicants.select("client_id", *APPLICANT_FEATURES)
    invalid_df = _union_datasets(
        filter_invalid_rows(training, SCORING_SPEC.training_rules()),
        filter_invalid_rows(applicants, AMOUNT_SPEC.feature_rules()),
    )
    fitted_models, _ = run_concurrently(
        training.sparkSession,
        [
            lambda: models.fit_amount_and_scoring_models(training),
            lambda: rebuild_table(invalid_df, quarantine),
        ],
    )
    return rebuild_table(models.generate_offers(*fitted_models, applicants), target)


def train_scoring_model(
    spark: SparkSession,
    training: str,
    test: str,
    quarantine: str,
    model_path: str | None = None,
) -> DataFrame:
    """Tune the classifier that predicts whether a loan is repaid, and report its test accuracy."""
    return _train_from_tables(
        spark, SCORING_SPEC, training, test, quarantine, model_path
    )


def train_amount_model(
    spark: SparkSession,
    training: str,
    test: str,
    quarantine: str,
    model_path: str | None = None,
) -> DataFrame:
    """Tune the regressor that predicts the loan amount, and report its test error."""
    return _train_from_tables(
        spark, AMOUNT_SPEC, training, test, quarantine, model_path
    )


def score_applicants(
    spark: SparkSession,
    training: str,
    test: str,
    model_folder: str,
    target: str,
    quarantine: str,
) -> DataFrame:
    """Tune and save the repayment model, and write its prediction for every test applicant."""
    output_paths = model_folder, target, quarantine
    return predict_repayment(
        *_read_datasets(spark, training, test, *output_paths), *output_paths
    )


def report_cutoffs(spark: SparkSession, model_path: str, test: str) -> DataFrame:
    """Report the approved loans and defaults at each approval threshold of a saved repayment model."""
    return _evaluate_approval_cutoffs(load_model(model_path), read_table(spark, test))


def _evaluate_approval_cutoffs(model: PipelineModel, test: DataFrame) -> DataFrame:
    scored_df = _predict(SCORING_SPEC, model, test).select(
        SCORING_SPEC.label, "credit_amount", "probability"
    )
    return models.compute_approval_cutoffs(materialize(scored_df))


def size_loans(
    spark: SparkSession, training: str, test: str, target: str, quarantine: str
) -> DataFrame:
    """Tune the amount model, and write the predicted amount for every test applicant."""
    return predict_amounts(
        *_read_datasets(spark, training, test, target, quarantine), target, quarantine
    )


def export_credit_features(
    spark: SparkSession, training: str, test: str, target: str, quarantine: str
) -> DataFrame:
    """Write the numeric feature arrays used by the credit models."""
    return write_features(
        *_read_datasets(spark, training, test, target, quarantine), target, quarantine
    )


def offer_loans(
    spark: SparkSession, training: str, applicants: str, target: str, quarantine: str
) -> DataFrame:
    """Predict a loan amount for each applicant, and the probability that the loan would be repaid."""
    return write_offers(
        *_read_datasets(spark, training, applicants, target, quarantine),
        target,
        quarantine,
    )


def _train_from_tables(
    spark: SparkSession,
    spec: ModelSpec,
    training: str,
    test: str,
    quarantine: str,
    model_path: str | None,
) -> DataFrame:
    output_paths = [quarantine] if model_path is None else [quarantine, model_path]
    result = train(
        spec, *_read_datasets(spark, training, test, *output_paths), quarantine
    )
    if model_path is not None:
        save_model(result.model, model_path)
    return result.report


def _read_datasets(
    spark: SparkSession, training: str, test: str, *output_paths: str
) -> list[DataFrame]:
    for source in (training, test):
        require_disjoint_paths(spark, source, *output_paths)
    return [read_table(spark, training), read_table(spark, test)]


def _select_model_columns(applications: DataFrame, spec: ModelSpec) -> DataFrame:
    return applications.select("client_id", *spec.features, spec.label)


def _predict(spec: ModelSpec, model: PipelineModel, test: DataFrame) -> DataFrame:
    return score(
        model,
        filter_valid_rows(_select_model_columns(test, spec), spec.training_rules()),
    )


def _union_datasets(training: DataFrame, test: DataFrame) -> DataFrame:
    return training.withColumn("dataset", lit("train")).unionByName(
        test.withColumn("dataset", lit("test")), allowMissingColumns=True
    )
