"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8% in 16 KB. Small sets are counted almost exactly.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(values, _HLL_LG_CONFIG_K)


def hll_sketch(values: Column | str) -> Column:
    return F.hll_sketch_estimate(distinct_sketch(values))
