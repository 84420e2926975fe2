"""Row-level validation rules: predicates that a row must satisfy, keyed by failure reason."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

Rules = Mapping[str, Column]


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that satisfy every rule, using a plain conjunction to allow predicate pushdown."""
    return df.where(reduce(operator.and_, rules.values()))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all rules pass."""
    return coalesce(
        *(when(~rule.eqNullSafe(True), reason) for reason, rule in rules.items())
    )


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` rejects, unchanged except for an added ``reason`` column."""
    return df.withColumn("reason", first_failed_rule(rules)).where(
        col("reason").isNotNull()
    )
