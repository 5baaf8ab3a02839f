"""Point-in-time lookup of hosts in the hardware inventory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.functions.epochs import HOUR
from gaugemill.operators.asof import join_as_of

_SLICE_MICROS = HOUR * 1_000_000


def with_inventory_entry(
    df: DataFrame,
    host_col: str,
    as_of: Column,
    inventory: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Add an ``entry`` struct with ``columns`` from the host's latest scan at or before ``as_of``.

    Ties on scan time resolve to the highest ``entry_id``. The entry is null if no scan matches.
    """
    change_log = inventory.select(
        F.col("esxhostname").alias("key"),
        F.unix_micros("seen_ts").alias("time"),
        F.struct("entry_id", *columns).alias("entry"),
    )
    return join_as_of(df, host_col, F.unix_micros(as_of), change_log, _SLICE_MICROS)
