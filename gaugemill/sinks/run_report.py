"""Summary metrics for a job run, logged and saved with its output for later inspection."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from gaugemill import files

_log = logging.getLogger(__name__)


def report_run_metrics(
    spark: SparkSession,
    output_dir: str,
    report_name: str,
    metrics: Mapping[str, float | None],
) -> None:
    """Log ``metrics`` and write them to ``<output_dir>/<report_name>.json``."""
    metrics_json = json.dumps(dict(metrics))
    _log.info("%s: %s", report_name, metrics_json)
    files.write_text(spark, f"{output_dir}/{report_name}.json", metrics_json)
