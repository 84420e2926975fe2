"""Save, load and apply fitted models."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clerkwork.ml.features import seen_category_rules
from clerkwork.ml.spec import ModelSpec
from clerkwork.operators.rules import Rules
from clerkwork.storage import require_safe_to_overwrite
from clerkwork.versions import get_current_version_path, replace_folder

MODEL_PARTS_GLOB = "{metadata,stages}"


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with its category codes. Any existing model at ``path`` stays loadable until it is replaced."""
    require_safe_to_overwrite(SparkSession.active(), path, MODEL_PARTS_GLOB)
    replace_folder(SparkSession.active(), path, model.save)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(get_current_version_path(SparkSession.active(), path))


def scoring_rules(spec: ModelSpec, model: PipelineModel) -> Rules:
    """Return the validation rules a row must pass to be scored by ``model``."""
    return {**spec.feature_rules(), **seen_category_rules(model)}


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and, for a classifier, the class 1 ``probability`` from which it is derived."""
    scored_df = model.transform(df)
    if "probability" not in scored_df.columns:
        return scored_df.select(*df.columns, "prediction")
    probability_df = scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("probability")
    )
    return probability_df.withColumn(
        "prediction", (col("probability") > 0.5).cast("double")
    )
