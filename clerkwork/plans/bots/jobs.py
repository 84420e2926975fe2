"""Batch entry points for bot detection. Tables are identified by catalog name or Parquet path."""

import logging

from pyspark.sql import DataFrame, SparkSession

from clerkwork.ml.features import FEATURES_COL, add_feature_arrays, fit_feature_pipeline
from clerkwork.ml.learners import FOREST
from clerkwork.ml.registry import load_live_model
from clerkwork.ml.scoring import load_model, save_model, scoring_rules
from clerkwork.operators.rules import filter_invalid_rows, filter_valid_rows
from clerkwork.plans.bots import model as bots
from clerkwork.plans.bots.model import BOTS
from clerkwork.schemas import NEW_SESSIONS, SESSION_STATS
from clerkwork.session import run_concurrently
from clerkwork.sinks.tables import rebuild_table, write_new_table
from clerkwork.sources.tables import create_dataframe, read_table
from clerkwork.storage import require_disjoint_paths

log = logging.getLogger(__name__)


def fit_and_save(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    quarantine: str,
    learner: str = FOREST,
) -> bots.Fitted:
    """Train on the valid labelled sessions, quarantine the rest, and save the model, overwriting any existing one."""
    require_disjoint_paths(spark, data_path, model_path, quarantine)
    sessions = read_table(spark, data_path, SESSION_STATS)
    invalid_df = filter_invalid_rows(sessions, BOTS.training_rules())
    fit_result, _ = run_concurrently(
        spark,
        [
            lambda: bots.fit(sessions, learner),
            lambda: rebuild_table(invalid_df, quarantine),
        ],
    )
    save_model(fit_result.model, model_path)
    log.info("saved the %s bot model as %s: %s", learner, model_path, fit_result.report)
    return fit_result


def train_bot_model(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    quarantine: str,
    learner: str = FOREST,
) -> DataFrame:
    """Cross-validate, train and save the bot classifier; the learner is forest, boosted or tree."""
    fit_result = fit_and_save(spark, data_path, model_path, quarantine, learner)
    return create_dataframe(spark, [tuple(fit_result.report.values())], bots.FIT_REPORT)


def predict_bots(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    result_path: str,
    quarantine: str,
) -> DataFrame:
    """Score sessions with a saved model and write the predictions to a path that must not exist yet.

    Invalid rows and rows with categories unseen during training are written to the quarantine table.
    """
    require_disjoint_paths(spark, data_path, model_path, result_path, quarantine)
    model = load_live_model(spark, model_path)
    sessions = read_table(spark, data_path, NEW_SESSIONS)
    predictions = write_new_table(
        bots.verdicts(model, sessions).select(*bots.PREDICTIONS.names), result_path
    )
    rebuild_table(filter_invalid_rows(sessions, scoring_rules(BOTS, model)), quarantine)
    return predictions


def prepare_session_features(
    spark: SparkSession,
    training: str,
    sessions: str,
    preparation_path: str,
    quarantine: str,
) -> DataFrame:
    """Fit the feature pipeline on labelled sessions, save it, and apply the reloaded pipeline to new sessions."""
    for source in (training, sessions):
        require_disjoint_paths(spark, source, preparation_path, quarantine)
    valid_df = filter_valid_rows(
        read_table(spark, training, SESSION_STATS), BOTS.training_rules()
    )
    save_model(fit_feature_pipeline(valid_df, BOTS), preparation_path)
    feature_pipeline = load_model(preparation_path)
    new_sessions = read_table(spark, sessions, NEW_SESSIONS)
    rules = scoring_rules(BOTS, feature_pipeline)
    rebuild_table(filter_invalid_rows(new_sessions, rules), quarantine)
    return add_feature_arrays(
        feature_pipeline, filter_valid_rows(new_sessions, rules)
    ).select("session_id", FEATURES_COL)
