"""Deterministic splits by key hash, independent of row order, partitioning, retries and other rows."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

# Each key hashes to a value in [0, 1). A split holds out the rows whose value falls in its half-open range.
Split = tuple[float, float]

SEED = 17


def hash_to_unit_interval(key_col: str, seed: int = SEED) -> Column:
    """Hash a key to [0, 1), independently for each seed. A numeric key and its string form hash to the same value."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), col(key_col).cast("string")), 11) / 2**53
    )


def make_holdout_splits(train_ratio: float = 0.8) -> list[Split]:
    return [(train_ratio, 1.0)]


def make_kfold_splits(num_folds: int = 3) -> list[Split]:
    return list(pairwise(fold / num_folds for fold in range(num_folds + 1)))


def is_held_out(key_hash: Column, split: Split) -> Column:
    return (key_hash >= split[0]) & (key_hash < split[1])
