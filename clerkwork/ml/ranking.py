"""Ranking metrics and per-threshold aggregates for a classifier's predicted probabilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnan,
    lit,
    sequence,
    when,
    zeroifnull,
)

from clerkwork.operators.running_totals import add_exclusive_running_totals


def compute_roc_auc(
    scored_df: DataFrame, label_col: str, probability_col: str = "probability"
) -> float | None:
    """Return the exact area under the ROC curve, or None if either class has no rows.

    This is the fraction of (positive, negative) pairs in which the positive row has the higher probability, with
    ties counting half. It is computed from running totals over the distinct probabilities, without generating
    any pairs. Rows with a null or NaN probability, or a label other than 0 or 1, are ignored.
    """
    valid_df = scored_df.where(
        col(probability_col).isNotNull() & ~isnan(probability_col)
    )
    counts_df = valid_df.groupBy(probability_col).agg(
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    )
    doubled_u_statistic = col("positives").cast("decimal(18, 0)") * (
        2 * col("negatives_before") + col("negatives")
    )
    totals_df = add_exclusive_running_totals(counts_df, [probability_col], "negatives")
    doubled_u_statistic, positives, negatives = totals_df.select(
        F.sum(doubled_u_statistic), F.sum("positives"), F.sum("negatives")
    ).first()
    return (
        int(doubled_u_statistic) / (2 * positives * negatives)
        if positives and negatives
        else None
    )


def sum_by_cutoff(
    scored_df: DataFrame,
    num_steps: int,
    probability_col: str = "probability",
    **measures: Column
) -> DataFrame:
    """For each ``cutoff`` from 0 to ``num_steps``, sum ``measures`` over rows with probability >= cutoff / num_steps.

    Rows are pre-aggregated by the highest cutoff they reach, so only the few partial sums are exploded.
    """
    probability = col(probability_col)
    nearest_cutoff = F.round(col(probability_col) * num_steps).cast("int")
    highest_cutoff = (
        when(probability >= nearest_cutoff / num_steps, nearest_cutoff)
        .otherwise(nearest_cutoff - 1)
        .alias("highest")
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in measures]
    binned_df = scored_df.where(probability.between(0, 1)).select(
        highest_cutoff, *(measure.alias(name) for name, measure in measures.items())
    )
    sentinel_df = scored_df.sparkSession.range(1, numPartitions=1).select(
        lit(num_steps).alias("highest")
    )
    bin_sums_df = (
        binned_df.groupBy("highest")
        .agg(*sum_exprs)
        .unionByName(sentinel_df, allowMissingColumns=True)
    )
    return (
        bin_sums_df.withColumn("cutoff", explode(sequence(lit(0), "highest")))
        .groupBy("cutoff")
        .agg(*sum_exprs)
    )
