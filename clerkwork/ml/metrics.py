"""Metrics as aggregate expressions, so that many groups and baselines can be evaluated in a single pass.

Each metric is null for an empty group and ignores rows whose label or prediction is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, sqrt, when

from clerkwork.functions.numbers import is_finite, rounded_ratio


def accuracy(label: Column, prediction: Column) -> Column:
    return avg((label == prediction).cast("double"))


def rounded_accuracy(label: Column, prediction: Column) -> Column:
    """Return the accuracy rounded to two decimal places from the exact fraction."""
    return rounded_ratio(count_if(label == prediction), count(label == prediction))


def rmse(label: Column, prediction: Column) -> Column:
    error = prediction - label
    return sqrt(avg(error * error))


def build_prediction_report(
    predictions: DataFrame,
    group_cols: Sequence[str],
    classification_cols: tuple[str, str],
    regression_cols: tuple[str, str],
) -> DataFrame:
    """Compute accuracy and RMSE per group for a table with both classification and regression predictions.

    ``classification_cols`` and ``regression_cols`` each name a label column and its prediction column.
    Non-finite regression labels are treated as null.
    """
    label, predicted_label = map(col, classification_cols)
    amount, predicted_amount = map(col, regression_cols)
    finite_amount = when(is_finite(amount), amount)
    return predictions.groupBy(*group_cols).agg(
        count(label == predicted_label).alias("class_rows"),
        accuracy(label, predicted_label).alias("accuracy"),
        rounded_accuracy(label, predicted_label).alias("accuracy_rounded"),
        count(finite_amount - predicted_amount).alias("amount_rows"),
        rmse(finite_amount, predicted_amount).alias("rmse"),
    )
