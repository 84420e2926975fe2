"""Credit model queries over a directory of input tables. Outputs are written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clerkwork.plans.credit import jobs, models
from clerkwork.sources.tables import load
from clerkwork.storage import make_run_path


def load_datasets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the credit applications as training and test sets."""
    applications = load(spark, data_dir, "credit_applications")
    dataset = col("dataset")
    return applications.where(dataset == "train"), applications.where(dataset == "test")


def credit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the classifier that predicts whether a loan is repaid, and report its test accuracy."""
    return jobs.train(
        models.SCORING_SPEC,
        *load_datasets(spark, data_dir),
        make_run_path(spark, "credit-quarantine"),
    ).report


def credit_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regressor that predicts the loan amount, and report its test error."""
    return jobs.train(
        models.AMOUNT_SPEC,
        *load_datasets(spark, data_dir),
        make_run_path(spark, "credit-quarantine"),
    ).report


def credit_scoring_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test applicant's repayment probability with the tuned model, after saving and reloading it."""
    run_dir = make_run_path(spark, "credit")
    return jobs.predict_repayment(
        *load_datasets(spark, data_dir),
        f"{run_dir}/models",
        f"{run_dir}/predictions",
        f"{run_dir}/quarantine",
    )


def credit_approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approved loans and defaults at each approval threshold, and the tuned model's ROC AUC."""
    train_df, test_df = load_datasets(spark, data_dir)
    return jobs._evaluate_approval_cutoffs(
        models.tune(train_df, models.SCORING_SPEC).pipeline, test_df
    )


def credit_amount_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test applicant's loan amount with the tuned amount model."""
    run_dir = make_run_path(spark, "credit")
    return jobs.predict_amounts(
        *load_datasets(spark, data_dir),
        f"{run_dir}/predictions",
        f"{run_dir}/quarantine",
    )


def credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered numeric feature arrays used by the credit models."""
    run_dir = make_run_path(spark, "credit")
    return jobs.write_features(
        *load_datasets(spark, data_dir), f"{run_dir}/features", f"{run_dir}/quarantine"
    )


def loan_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a loan amount and its repayment probability for each test applicant."""
    run_dir = make_run_path(spark, "credit")
    return jobs.write_offers(
        *load_datasets(spark, data_dir), f"{run_dir}/offers", f"{run_dir}/quarantine"
    )


def credit_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holdout metric of every grid search candidate for both credit models."""
    return models.build_tuning_report(load_datasets(spark, data_dir)[0])


def credit_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feature importances of both credit models."""
    return models.build_importance_report(load_datasets(spark, data_dir)[0])


def credit_scoring_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repayment model's test errors by sex and age band."""
    train_df, test_df = load_datasets(spark, data_dir)
    return models.compute_errors_by_segment(
        models.fit_largest_forest(train_df, models.SCORING_SPEC), test_df
    )
