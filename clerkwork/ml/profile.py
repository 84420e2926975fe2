"""Profile model input features. Each function scans its input once, regardless of the number of features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from clerkwork.functions.numbers import is_finite
from clerkwork.operators.ranking import row_number_per_group
from clerkwork.storage import materialize

# The rank error of an approximate quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000


def profile_numeric_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return total, null and non-finite counts per ``feature``, plus the min, max and mean of its finite values."""

    def build_profile(feature: str) -> Column:
        return struct(
            lit(feature).alias("feature"),
            count("*").alias("total"),
            count_if(col(feature).isNull()).alias("nulls"),
            count_if(~is_finite(col(feature))).alias("non_finite"),
            F.min(_finite_or_null(feature)).alias("minimum"),
            F.max(_finite_or_null(feature)).alias("maximum"),
            avg(_finite_or_null(feature)).alias("mean"),
        )

    return df.select(array(*map(build_profile, features)).alias("profiles")).select(
        inline("profiles")
    )


def estimate_quantiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate ``value`` per ``feature`` and ``percentile``, computed over ``n`` finite values."""
    fractions = [percentile / 100 for percentile in percentiles]

    def build_summary(feature: str) -> Column:
        estimates = percentile_approx(
            _finite_or_null(feature), fractions, QUANTILE_ACCURACY
        )
        return struct(
            lit(feature).alias("feature"),
            count(_finite_or_null(feature)).alias("n"),
            estimates.alias("values"),
        )

    return (
        df.select(array(*map(build_summary, features)).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percentile"))
        .select(
            "feature", "percentile", "n", get("values", col("index")).alias("value")
        )
    )


def unpivot_categorical_features(
    df: DataFrame, features: Sequence[str], is_training: bool
) -> DataFrame:
    """Unpivot categorical ``features`` to one row per non-null value, as input for ``compute_category_codes``."""
    unpivoted_df = df.unpivot([], list(features), "feature", "value").where(
        col("value").isNotNull()
    )
    return unpivoted_df.withColumn("is_training", lit(is_training))


def compute_category_codes(values_df: DataFrame) -> DataFrame:
    """Count each value in the training and scoring data, and assign it a ``code`` by training frequency.

    Codes start at 0 in descending order of training count, with ties broken by the lowest value. Values
    seen only in scoring get a null code. Free-text columns have unbounded cardinality, so the ranking
    is distributed.
    """
    is_training = col("is_training")
    counts_df = materialize(
        values_df.groupBy("feature", "value").agg(
            count_if(is_training).alias("training_rows"),
            count_if(~is_training).alias("scoring_rows"),
        )
    )
    ranked_df = row_number_per_group(
        counts_df, ["feature"], [desc("training_rows"), "value"]
    )
    code = when(col("training_rows") > 0, col("position") - 1).cast("int")
    return ranked_df.select(
        "feature", "value", code.alias("code"), "training_rows", "scoring_rows"
    )


def _finite_or_null(col_name: str) -> Column:
    return when(is_finite(col(col_name)), col(col_name).cast("double"))
