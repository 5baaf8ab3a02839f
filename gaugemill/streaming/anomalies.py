"""Flag streaming samples that are outliers against baselines computed from the archive."""

from pyspark.sql import DataFrame

from gaugemill.models.baselines import MAX_DEVIATIONS, find_outliers
from gaugemill.operators.ingest import parse_flat_samples
from gaugemill.schemas import SERIES_KEYS
from gaugemill.streaming.run import StreamRun


def start_anomaly_flags(
    run: StreamRun,
    records: DataFrame,
    baselines: DataFrame,
    path: str,
    max_deviations: float = MAX_DEVIATIONS,
) -> None:
    """Detect outliers against each series' hour-of-day baseline and append them to ``path``."""
    samples = parse_flat_samples(records, ["source", "cpu"])
    outliers = find_outliers(samples, baselines, max_deviations)
    run.append(
        "anomalies",
        outliers.select("seq", *SERIES_KEYS, "value", "expected", "stddev", "score"),
        path,
    )
