"""Bounded-size sketches that can be persisted and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(text: Column) -> Column:
    """Aggregate non-null strings into a HyperLogLog sketch for approximate distinct counts."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.xxhash64(text), _LOG_REGISTERS)
