"""Assemble columns into feature vectors, with category indices fitted on training rows only."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clerkwork.ml.spec import ModelSpec
from clerkwork.operators.rules import Rules

FEATURES_COL = "features"


def fit_feature_pipeline(training_df: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit a pipeline that indexes categories from 0 by descending frequency (ties alphabetically) and assembles the vector."""
    index_cols = {name: f"{name}_code" for name in spec.categories}
    input_cols = list(index_cols)
    output_cols = list(index_cols.values())
    indexer = StringIndexer(
        inputCols=input_cols, outputCols=output_cols, stringOrderType="frequencyDesc"
    ).fit(training_df)
    if spec.scores_unseen:
        seen_and_declared = zip(
            indexer.labelsArray, spec.categories.values(), strict=True
        )
        labels = [
            [*seen, *sorted(set(declared) - set(seen))]
            for seen, declared in seen_and_declared
        ]
        indexer = StringIndexerModel.from_arrays_of_labels(
            labels, input_cols, output_cols
        )
    assembler = VectorAssembler(
        inputCols=[index_cols.get(name, name) for name in spec.features],
        outputCol=FEATURES_COL,
    )
    return PipelineModel([indexer, assembler])


def get_fitted_categories(model: PipelineModel) -> dict[str, list[str]]:
    """Return each categorical feature's values in index order."""
    indexer: StringIndexerModel = model.stages[0]
    return dict(
        zip(indexer.getInputCols(), map(list, indexer.labelsArray), strict=True)
    )


def seen_category_rules(model: PipelineModel) -> Rules:
    """Build validation rules that reject categories unseen in training, since the fitted model has no index for them."""
    return {
        f"unseen_{name}": col(name).isin(values)
        for name, values in get_fitted_categories(model).items()
    }


def add_feature_arrays(feature_pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``features`` as a dense array of doubles."""
    return feature_pipeline.transform(df).withColumn(
        FEATURES_COL, vector_to_array(col(FEATURES_COL))
    )
