"""Exact key lookups that avoid shuffling the materialized table being searched.

A small key set is broadcast. For a large one, a size-bounded Bloom filter is broadcast instead. A first pass over
only the key columns collects the filter's false positives, which are then excluded explicitly.
The table itself is shuffled only if there are too many false positives to broadcast.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from clerkwork.operators import joins
from clerkwork.storage import materialize

KEYS_PER_WORD = 2
BITS_PER_KEY = 6
MOST_WORDS = 1 << 20

Key = Sequence[Column]


def flag_matching_keys(
    rows: DataFrame, keys_df: DataFrame, name: str, *lookup_keys: Key
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether a row matches a key in ``keys_df``. Nulls match each other.

    ``keys_df`` must be materialized and distinct. Each of ``lookup_keys`` supplies one expression per column of
    ``keys_df``, and a row is flagged if any of them matches. The default is the row's columns of the same names.
    """
    lookup_keys, num_keys = (
        lookup_keys or [[col(col_name) for col_name in keys_df.columns]],
        keys_df.count(),
    )
    if num_keys <= joins.MAX_BROADCAST_KEYS:
        checks = [_build_membership_test(keys_df.hint("broadcast"))]
    else:
        bloom_check = _build_bloom_filter(
            keys_df, min(1 + num_keys // KEYS_PER_WORD, MOST_WORDS)
        )
        key_structs = (
            struct(
                *(
                    expr.alias(col_name)
                    for expr, col_name in zip(lookup_key, keys_df.columns)
                )
            )
            for lookup_key in lookup_keys
        )
        probe_df = rows.select(inline(array(*key_structs)))
        key_cols = [col(col_name) for col_name in keys_df.columns]
        candidates_df = (
            bloom_check(probe_df, key_cols, "_passes")
            .where("_passes")
            .drop("_passes")
            .distinct()
        )
        false_positives_df = materialize(
            joins.join_summary(candidates_df, keys_df, keys_df.columns, "left_anti")
        )
        checks = [
            bloom_check,
            _build_membership_test(
                joins.with_join_hint(false_positives_df), expected=False
            ),
        ]

    flagged_df, match_conditions = rows, []
    for key_index, lookup_key in enumerate(lookup_keys):
        result_cols = [
            f"_test_{key_index}_{check_index}" for check_index in range(len(checks))
        ]
        for check, result_col in zip(checks, result_cols, strict=True):
            flagged_df = check(flagged_df, lookup_key, result_col)
        match_conditions.append(reduce(operator.and_, map(col, result_cols)))
    return flagged_df.select(
        *rows.columns, reduce(operator.or_, match_conditions).alias(name)
    )


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    return flag_matching_keys(rows, keys_df, "_found").where("_found").drop("_found")


def anti_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    return (
        flag_matching_keys(rows, keys_df, "_found").where(~col("_found")).drop("_found")
    )


def _build_membership_test(
    keys_df: DataFrame, expected: bool = True
) -> Callable[[DataFrame, Key, str], DataFrame]:
    def check_membership(rows: DataFrame, key: Key, name: str) -> DataFrame:
        lookup_cols = [f"{name}_{index}" for index in range(len(key))]
        lookup_df = keys_df.toDF(*lookup_cols).withColumn(name, lit(True))
        join_condition = [
            expr.eqNullSafe(col(col_name))
            for expr, col_name in zip(key, lookup_cols, strict=True)
        ]
        return (
            rows.join(lookup_df, join_condition, "left")
            .withColumn(name, col(name).isNotNull() == expected)
            .drop(*lookup_cols)
        )

    return check_membership


def _build_bloom_filter(
    keys_df: DataFrame, num_words: int
) -> Callable[[DataFrame, Key, str], DataFrame]:
    """Return a Bloom filter check with few false positives and no false negatives. Each key sets bits in one 64-bit word."""

    def word_index(key: Key) -> Column:
        return pmod(xxhash64(lit(0), *key), lit(num_words))

    def bit_mask(key: Key) -> Column:
        digest = xxhash64(lit(1), *key)
        one = lit(1).cast("bigint")
        bit_positions = (
            shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
            for index in range(BITS_PER_KEY)
        )
        return reduce(
            lambda acc, bit: acc.bitwiseOR(bit),
            (call_function("shiftleft", one, position) for position in bit_positions),
        )

    key_cols = [col(col_name) for col_name in keys_df.columns]
    bloom_df = materialize(
        keys_df.groupBy(word_index(key_cols).alias("word")).agg(
            bit_or(bit_mask(key_cols))
        )
    ).hint("broadcast")

    def check_bloom_filter(rows: DataFrame, key: Key, name: str) -> DataFrame:
        key = [
            expr.try_cast(field.dataType)
            for expr, field in zip(key, keys_df.schema, strict=True)
        ]
        joined_df = rows.join(
            bloom_df.toDF(f"{name}_word", name),
            word_index(key) == col(f"{name}_word"),
            "left",
        )
        missing_bits = bit_mask(key).bitwiseAND(bitwise_not(zeroifnull(name)))
        return joined_df.withColumn(name, missing_bits == 0).drop(f"{name}_word")

    return check_bloom_filter
