"""Approximate distinct counts using HyperLogLog sketches, which are compact and can be persisted and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

# 2**14 registers: a sketch stays under 17 KB and has a standard error of 0.8%.
PRECISION = 14


def hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, PRECISION)


def estimate_distinct_count(sketch: Column) -> Column:
    """Aggregate a group's sketches into their union and estimate its distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))
