"""Bot classifier maintenance: champion/challenger retraining and label auditing."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from clerkwork.ml.learners import FOREST
from clerkwork.ml.registry import ModelRegistry, load_live_model
from clerkwork.ml.scoring import score
from clerkwork.ml.spec import Candidate
from clerkwork.ml.splits import (
    Split,
    hash_to_unit_interval,
    make_kfold_splits,
    make_holdout_splits,
    is_held_out,
)
from clerkwork.ml.training import TrainingSet
from clerkwork.operators.rules import filter_invalid_rows, filter_valid_rows
from clerkwork.plans.bots.model import BOTS, BOTS_OF_ALL_CATEGORIES
from clerkwork.schemas import SESSION_STATS
from clerkwork.session import run_concurrently
from clerkwork.sinks.tables import rebuild_table
from clerkwork.sources.tables import read_table
from clerkwork.storage import materialize, require_disjoint_paths

LARGEST_FOREST_CANDIDATE = Candidate(FOREST, max(BOTS.depths), max(BOTS.bins))
SURELY_HUMAN, SURELY_BOT = 0.2, 0.8

# Differs from the cross-validation seed so that holdout sessions are spread across all folds.
HOLDOUT_SEED = 29


def is_holdout_session() -> Column:
    """Flag the 20% of sessions that no version trains on. Based only on session id, so stable across exports."""
    return is_held_out(
        hash_to_unit_interval(BOTS.key, HOLDOUT_SEED), *make_holdout_splits()
    )


def retrain_bot_model(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    quarantine: str,
    max_depth: int = LARGEST_FOREST_CANDIDATE.max_depth,
    max_bins: int = LARGEST_FOREST_CANDIDATE.max_bins,
    trusted_path: str | None = None,
) -> DataFrame:
    """Train a new random forest version, and promote it only if it outperforms the live model on the holdout set.

    The holdout set is read from ``trusted_path`` if given, so that a model trained on a faulty export is not
    validated against the same data. Scoring jobs take the model path and load whichever version is live.
    """
    for source in (data_path, trusted_path or data_path):
        require_disjoint_paths(spark, source, model_path, quarantine)
    registry = ModelRegistry(spark, model_path)
    sessions = read_table(spark, data_path, SESSION_STATS)
    model, _ = run_concurrently(
        spark,
        [
            lambda: TrainingSet(
                sessions.where(~is_holdout_session()), BOTS_OF_ALL_CATEGORIES
            ).fit(Candidate(FOREST, max_depth, max_bins)),
            lambda: rebuild_table(
                filter_invalid_rows(sessions, BOTS.training_rules()), quarantine
            ),
        ],
    )
    trusted_df = read_table(spark, trusted_path or data_path, SESSION_STATS)
    return registry.submit(model, BOTS, trusted_df.where(is_holdout_session()))


def compare_bot_versions(
    spark: SparkSession, data_path: str, model_path: str, newest: int = 3
) -> DataFrame:
    """Score each valid labelled session with the latest model versions and with the live model."""
    registry = ModelRegistry(spark, model_path)
    versions = sorted(
        row.version
        for row in registry.decisions().orderBy(desc("version")).take(newest)
    )
    models = {f"prediction_{version}": registry.load(version) for version in versions}
    sessions = filter_valid_rows(
        read_table(spark, data_path, SESSION_STATS), BOTS.training_rules()
    )
    for prediction_col, model in (
        models | {"live_prediction": load_live_model(spark, model_path)}
    ).items():
        sessions = (
            score(model, sessions)
            .drop("probability")
            .withColumnRenamed("prediction", prediction_col)
        )
    held_out = is_holdout_session().alias("held_out")
    live_version = lit(registry.live_version()).alias("live_version")
    return sessions.select(
        BOTS.key, BOTS.label, held_out, *models, live_version, "live_prediction"
    )


def audit_bot_labels(
    spark: SparkSession,
    data_path: str,
    suspects: str,
    quarantine: str,
    surely_human: float = SURELY_HUMAN,
    surely_bot: float = SURELY_BOT,
) -> DataFrame:
    """Flag sessions whose out-of-fold prediction contradicts their label with high confidence.

    Flagged sessions are written with their features to the ``suspects`` table for review. No label is changed.
    """
    require_disjoint_paths(spark, data_path, suspects, quarantine)
    sessions = read_table(spark, data_path, SESSION_STATS)
    probability = col("probability")
    is_suspect = when(col(BOTS.label) == 1, probability < surely_human).otherwise(
        probability > surely_bot
    )
    audited_df = materialize(
        predict_out_of_fold(sessions).withColumn("suspect", is_suspect)
    )
    run_concurrently(
        spark,
        [
            lambda: rebuild_table(
                audited_df.where("suspect").drop("suspect"), suspects
            ),
            lambda: rebuild_table(
                filter_invalid_rows(sessions, BOTS.training_rules()), quarantine
            ),
        ],
    )
    return audited_df.select(BOTS.key, BOTS.label, "fold", "probability", "suspect")


def predict_out_of_fold(sessions: DataFrame) -> DataFrame:
    """Return valid sessions with their ``fold`` and the bot ``probability`` from a model trained on the other folds."""
    valid_df = filter_valid_rows(sessions, BOTS.training_rules())

    def score_fold(fold: int, split: Split) -> DataFrame:
        in_fold = is_held_out(hash_to_unit_interval(BOTS.key), split)
        model = TrainingSet(valid_df.where(~in_fold), BOTS_OF_ALL_CATEGORIES).fit(
            LARGEST_FOREST_CANDIDATE
        )
        return score(model, valid_df.where(in_fold).withColumn("fold", lit(fold))).drop(
            "prediction"
        )

    fold_tasks = [
        partial(score_fold, *fold_args) for fold_args in enumerate(make_kfold_splits())
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(sessions.sparkSession, fold_tasks)
    )
