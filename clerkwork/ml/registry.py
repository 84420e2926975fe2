"""Model registry that stores the versions of a classifier and tracks which one is live."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clerkwork.ml.scoring import load_model, save_model, score, scoring_rules
from clerkwork.ml.spec import ModelSpec
from clerkwork.operators.rules import filter_valid_rows
from clerkwork.schemas import BIGINT, BOOLEAN, DOUBLE, INT, build_schema
from clerkwork.sinks.deliveries import append_once, read_deliveries
from clerkwork.sources.tables import create_dataframe
from clerkwork.storage import (
    exists,
    make_folder,
    list_folder,
    require_safe_to_overwrite,
)

# ``rival`` is the previously live version; ``rival_accuracy`` is measured on the same holdout rows.
DECISIONS_SCHEMA = build_schema(
    version=INT,
    held_out_rows=BIGINT,
    accuracy=DOUBLE,
    rival=INT,
    rival_accuracy=DOUBLE,
    went_live=BOOLEAN,
)


class ModelRegistry:
    """Store immutable model versions under ``<folder>/versions/<number>``.

    ``<folder>/decisions`` records one promotion decision per version, and the latest promoted version is live.
    The decision is committed with a single rename after the model is saved, so an interrupted run leaves the
    previous model live. Concurrent submissions are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        require_safe_to_overwrite(spark, folder, "{versions,decisions}")
        self.spark = spark
        self._versions = f"{folder}/versions"
        self._decisions = f"{folder}/decisions"

    def decisions(self) -> DataFrame:
        return read_deliveries(self.spark, self._decisions, DECISIONS_SCHEMA)

    def live_version(self) -> int | None:
        return self.decisions().where("went_live").select(F.max("version")).first()[0]

    def load(self, version: int) -> PipelineModel:
        return load_model(f"{self._versions}/{version}")

    def submit(
        self, model: PipelineModel, spec: ModelSpec, holdout_df: DataFrame
    ) -> DataFrame:
        """Save ``model`` as the next version and return its promotion decision.

        The model is promoted if no version is live, or if it is strictly more accurate than the live model when
        both are evaluated on the valid rows of ``holdout_df``. Rows that a model cannot score count as incorrect.
        """
        valid_df = filter_valid_rows(holdout_df, spec.training_rules())
        live_version = self.live_version()
        make_folder(self.spark, self._versions)
        version = 1 + max(
            (
                int(name)
                for name in list_folder(self.spark, self._versions)
                if name.isdigit()
            ),
            default=0,
        )
        save_model(model, f"{self._versions}/{version}")

        def count_correct(candidate: PipelineModel) -> int:
            scored_df = score(
                candidate, filter_valid_rows(valid_df, scoring_rules(spec, candidate))
            )
            return scored_df.where(col("prediction") == col(spec.label)).count()

        def compute_accuracy(num_correct: int | None) -> float | None:
            return (
                num_correct / num_rows if num_rows and num_correct is not None else None
            )

        num_rows = valid_df.count()
        num_correct = count_correct(model)
        live_num_correct = (
            None if live_version is None else count_correct(self.load(live_version))
        )
        decision_row = (
            version,
            num_rows,
            compute_accuracy(num_correct),
            live_version,
            compute_accuracy(live_num_correct),
            live_version is None or num_correct > live_num_correct,
        )
        decision_df = create_dataframe(self.spark, [decision_row], DECISIONS_SCHEMA)
        append_once(decision_df, self._decisions, str(version))
        return decision_df


def load_live_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the live version if ``path`` is a registry, otherwise the standalone model saved there."""
    if not exists(spark, f"{path}/versions"):
        return load_model(path)
    registry = ModelRegistry(spark, path)
    if (version := registry.live_version()) is None:
        raise ValueError(f"no version in {path} has gone live")
    return registry.load(version)
