"""Approximate distinct counts using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, with a 0.8% standard error. Nearly exact at low cardinality.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a sketch that ``hll_union_agg`` can merge."""
    # Hash the values first because the sketch ignores empty strings, which must be counted here.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
    )


def distinct_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)
