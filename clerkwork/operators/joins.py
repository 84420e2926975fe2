"""Null-safe joins that tolerate skewed keys. Null keys match each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MAX_BROADCAST_KEYS = 200_000


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``summary_df``, which has one row per key and grows with the data.

    This is a skew-resistant alternative to a window aggregate, which would send an entire group to one task.
    The null-safe condition gives each side its own shuffle, which adaptive query execution needs in order to
    split a hot key's rows across tasks. The merge hint prevents a broadcast join: Spark estimates the size of
    derived tables from compressed file sizes, and can severely underestimate it.
    """
    return _join(rows, summary_df.hint("merge"), keys, how)


def join_summary_by_size(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_summary``, but choose the join strategy by counting a narrow, materialized ``summary_df``.

    A small summary is broadcast to avoid shuffling ``rows``; a large one uses a sort-merge join.
    """
    return _join(rows, with_join_hint(summary_df), keys, how)


def with_join_hint(summary_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small, or a merge hint otherwise."""
    return summary_df.hint(
        "broadcast" if summary_df.count() <= MAX_BROADCAST_KEYS else "merge"
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join ``rows`` with ``keys_df``, a narrow, materialized DataFrame of distinct keys."""
    return join_summary_by_size(rows, keys_df, keys_df.columns, how)


def _join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_condition, how
    ).drop(*right_keys.values())
