"""Measure feature drift between training and scoring data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    least,
    lit,
    ln,
    sort_array,
    when,
    zeroifnull,
)

from clerkwork.functions.numbers import is_finite, integer_divide
from clerkwork.operators.joins import join_summary_by_size
from clerkwork.operators.running_totals import add_exclusive_running_totals
from clerkwork.storage import materialize

DEFAULT_NUM_BINS = 10
NULL_BIN = -1
MIN_BIN_FRACTION = 0.0001


def unpivot_numeric_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot the numeric ``features`` into ``feature, value`` rows, replacing non-finite values with null."""
    unpivoted = df.select(*(col(name).cast("double") for name in features)).unpivot(
        [], None, "feature", "value"
    )
    return unpivoted.withColumn("value", when(is_finite(col("value")), col("value")))


def compute_psi(
    training: DataFrame, scoring: DataFrame, bins: int = DEFAULT_NUM_BINS
) -> DataFrame:
    """Return row counts per ``feature`` and ``bin``, plus the feature's ``psi``, for two ``unpivot_numeric_features`` outputs.

    Upper bin edges are the exact quantiles of the training values, and an extra bin holds the nulls.
    The population stability index is the sum of (s - t) ln(s / t) over each bin's scoring and training fractions
    s and t. It is null if either input is empty. A value above 0.25 usually calls for retraining.
    """
    is_training = col("is_training")
    combined = training.withColumn("is_training", lit(True)).union(
        scoring.withColumn("is_training", lit(False))
    )
    count_exprs = count_if(is_training).alias("training_rows"), count_if(
        ~is_training
    ).alias("scoring_rows")
    counts = materialize(combined.groupBy("feature", "value").agg(*count_exprs))

    value = col("value")
    bin_index = zeroifnull(array_size(F.filter("edges", lambda edge: edge < value)))
    binned = (
        join_summary_by_size(
            counts,
            materialize(compute_quantile_edges(counts, "training_rows", bins)),
            ["feature"],
            "left",
        )
        .withColumn("bin", when(value.isNull(), NULL_BIN).otherwise(bin_index))
        .groupBy("feature", "bin", get("edges", col("bin")).alias("upper_edge"))
        .agg(
            F.sum("training_rows").alias("training_rows"),
            F.sum("scoring_rows").alias("scoring_rows"),
        )
    )
    feature_window = Window.partitionBy("feature")

    def bin_fraction(count_col: str) -> Column:
        total = F.sum(count_col).over(feature_window)
        return when(total > 0, greatest(col(count_col) / total, lit(MIN_BIN_FRACTION)))

    expected = bin_fraction("training_rows")
    actual = bin_fraction("scoring_rows")
    return binned.withColumn(
        "psi", (actual - expected) * ln(actual / expected)
    ).withColumn("psi", F.sum("psi").over(feature_window))


def compute_quantile_edges(counts: DataFrame, count_col: str, bins: int) -> DataFrame:
    """Return each feature's distinct values at ranks ceil(k n / bins), 0 < k < bins, weighted by ``count_col``."""
    observed = counts.where(col("value").isNotNull() & (col(count_col) > 0))
    running_totals = add_exclusive_running_totals(
        observed.select("feature", "value", col(count_col).alias("rows")),
        ["feature", "value"],
        "rows",
    )
    feature_stats = running_totals.groupBy("feature").agg(
        F.min("rows_before").alias("start"), F.sum("rows").alias("n")
    )

    def count_quantiles_up_to(rank: Column) -> Column:
        return least(integer_divide(rank * bins, col("n")), lit(bins - 1))

    preceding_rows = col("rows_before") - col("start")
    return (
        join_summary_by_size(running_totals, materialize(feature_stats), ["feature"])
        .where(
            count_quantiles_up_to(preceding_rows + col("rows"))
            > count_quantiles_up_to(preceding_rows)
        )
        .groupBy("feature")
        .agg(sort_array(collect_list("value")).alias("edges"))
    )
