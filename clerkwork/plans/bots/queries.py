"""Bot detection queries over a directory of input tables. Outputs are written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from clerkwork.ml.learners import BOOSTED, TREE
from clerkwork.ml.scoring import score
from clerkwork.operators.rules import filter_valid_rows
from clerkwork.plans.bots import jobs, upkeep
from clerkwork.sources.tables import input_path, load
from clerkwork.storage import make_run_path


def bot_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, train and save the random forest bot classifier, and report its accuracy."""
    return jobs.train_bot_model(
        spark, *_training_paths(data_dir, make_run_path(spark, "bots"))
    )


def bot_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then score the new sessions using only the saved model."""
    folder = make_run_path(spark, "bots")
    data_path, model_path, quarantine = _training_paths(data_dir, folder)
    jobs.fit_and_save(spark, data_path, model_path, quarantine)
    new_sessions_path = input_path(data_dir, "new_sessions")
    return jobs.predict_bots(
        spark,
        new_sessions_path,
        model_path,
        f"{folder}/predictions",
        f"{folder}/unscored",
    )


def bot_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely mislabelled sessions using out-of-fold random forest predictions."""
    folder = make_run_path(spark, "bots")
    data_path = input_path(data_dir, "session_stats")
    return upkeep.audit_bot_labels(
        spark, data_path, f"{folder}/suspects", f"{folder}/quarantine"
    )


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature arrays for the new sessions, using a saved pipeline fitted on the labelled sessions."""
    folder = make_run_path(spark, "bots")
    sources = input_path(data_dir, "session_stats"), input_path(
        data_dir, "new_sessions"
    )
    return jobs.prepare_session_features(
        spark, *sources, f"{folder}/preparation", f"{folder}/quarantine"
    )


def _training_paths(data_dir: str, folder: str) -> tuple[str, str, str]:
    return (
        input_path(data_dir, "session_stats"),
        f"{folder}/model",
        f"{folder}/quarantine",
    )
