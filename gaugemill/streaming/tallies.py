"""Storage for the partial aggregates behind the main job's published summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.functions.figures import merge_stats_aggs
from gaugemill.operators.columns import join_null_safe
from gaugemill.sinks.change_log import ChangeLog

TALLY_SCHEMA = (
    "name string, n long, n_values long, total double, min double, max double"
)

_WINDOW_KEY = ("name", "timestamp")
_WINDOW_TALLY_SCHEMA = f"{TALLY_SCHEMA}, timestamp long, n_late long"


class WindowTallies:
    """Partial aggregates per metric and window, where ``n_late`` of the ``n`` records arrived late.

    The streaming job appends to ``on_time`` and the late-record replay appends to ``late``, so each
    table has a single writer. Both jobs publish the merged aggregates of the two tables.
    """

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.on_time = ChangeLog(
            spark, f"{checkpoint}/on-time", _merge_tallies, ["timestamp"]
        )
        self.late = ChangeLog(
            spark, f"{checkpoint}/replayed", _merge_tallies, ["timestamp"]
        )

    def read(self) -> DataFrame:
        """Return the merged aggregates for all windows."""
        return _merge_tallies(self._changes())

    def plus(self, new_partials: DataFrame) -> DataFrame:
        """Merge ``new_partials`` with the stored aggregates for the same windows, without writing."""
        stored = self._changes()
        if self.on_time.last_batch() or self.late.last_batch():
            min_ts, max_ts = new_partials.agg(
                F.min("timestamp"), F.max("timestamp")
            ).first()
            in_range = stored.filter(F.col("timestamp").between(min_ts, max_ts))
            stored = join_null_safe(in_range, new_partials, _WINDOW_KEY, "semi")
        return _merge_tallies(stored.unionByName(new_partials))

    def _changes(self) -> DataFrame:
        return self.on_time.changes(_WINDOW_TALLY_SCHEMA).unionByName(
            self.late.changes(_WINDOW_TALLY_SCHEMA)
        )


def _merge_tallies(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*_WINDOW_KEY).agg(
        *merge_stats_aggs(), F.sum("n_late").alias("n_late")
    )
