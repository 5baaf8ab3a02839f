"""Run a streaming job over recorded feeds to reprocess history or test a change."""

import time
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugemill import files
from gaugemill.operators.partitions import scanned_bytes, repartition_small_scan
from gaugemill.session import new_work_dir, session_settings
from gaugemill.sources.feeds import build_file_stream_reader
from gaugemill.streaming.run import StreamRun

# Parsing costs far more than reading, so keep files and row groups small to split them across tasks.
_SEGMENT_WRITE_OPTIONS = {
    "parquet.block.size": 1024 * 1024,
    "maxRecordsPerFile": 100_000,
}

_LIVE_TRIGGER_SECONDS = 0.25

# A live batch has less data per core than Spark's minimum split size, which would leave cores idle.
_PARALLEL_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": str(64 * 1024)}

# Emit the windows closed by one chunk with the next chunk instead of in a no-data micro-batch.
_NO_DATA_BATCHES_DISABLED_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


def replay(
    recordings: Sequence[DataFrame],
    start_job: Callable[..., None],
    work_dir: str,
    order: str = "arrival_ts",
    bytes_per_instalment: int = 64 * 1024**3,
    settings: Mapping[str, str] | None = None,
) -> StreamRun:
    """Replay recordings through a job in chunks, restarting from the checkpoint between chunks.

    ``start_job`` receives a run and one stream per recording. Recordings must be file scans. Each
    chunk covers a range of the ``order`` column and forms one micro-batch. There are at least two
    chunks, and more for large recordings, which bounds state size and reprocessing after a failure.
    The last chunk ends the stream, closing all windows. ``settings`` applies to every run.
    Returns the last run.
    """
    spark = recordings[0].sparkSession
    num_chunks = max(2, sum(map(scanned_bytes, recordings)) // bytes_per_instalment + 1)
    chunks_by_feed = [
        _split_by_quantiles(recording, order, num_chunks) for recording in recordings
    ]
    for chunk_index, chunks in enumerate(zip(*chunks_by_feed, strict=True)):
        streams = [
            _append_and_read_stream(chunk, f"{work_dir}/feed-{i}")
            for i, chunk in enumerate(chunks)
        ]
        is_last = chunk_index == num_chunks - 1
        run_settings = {
            **({} if is_last else _NO_DATA_BATCHES_DISABLED_CONF),
            **(settings or {}),
        }
        run = StreamRun(spark, f"{work_dir}/checkpoint", settings=run_settings)
        if is_last:
            run.mark_end()
        start_job(run, *streams)
        run.wait()
    return run


def replay_live(
    recording: DataFrame,
    run_job: Callable[[StreamRun, DataFrame], None],
    work_dir: str,
    max_batch_bytes: int,
) -> None:
    """Like :func:`replay`, but with a processing-time trigger for jobs that use wall-clock time.

    ``run_job`` must start the job and return after stopping it. It is called once per half of the
    recording, which it receives in batches of at most ``max_batch_bytes``. Batches are ordered by
    ``seq`` like the live stream; an out-of-order batch would need checking against all earlier ones.
    """
    spark = recording.sparkSession
    input_dir = f"{work_dir}/feed"
    for chunk in _split_by_quantiles(recording, "seq", 2):
        _write_ordered_segments(chunk, input_dir, "seq")
        run = StreamRun(spark, f"{work_dir}/checkpoint", _LIVE_TRIGGER_SECONDS)
        with session_settings(spark, _PARALLEL_SCAN_SETTINGS):
            run_job(
                run,
                build_file_stream_reader(spark, max_batch_bytes)
                .schema(chunk.schema)
                .parquet(input_dir),
            )


def replay_to_dataset(
    recording: DataFrame, start_job: Callable[[StreamRun, DataFrame, str], None]
) -> str:
    """Replay one recording through a single-output job and return the new dataset's path."""
    work_dir = new_work_dir(recording.sparkSession, "replay")
    output_path = f"{work_dir}/output"
    replay(
        [recording], lambda run, records: start_job(run, records, output_path), work_dir
    )
    return output_path


def _append_and_read_stream(df: DataFrame, input_dir: str) -> DataFrame:
    """Append ``df`` to ``input_dir`` as segment files and read that directory as a stream."""
    _write_segments(repartition_small_scan(df), input_dir)
    return (
        build_file_stream_reader(df.sparkSession).schema(df.schema).parquet(input_dir)
    )


def _write_ordered_segments(df: DataFrame, input_dir: str, order: str) -> None:
    """Append files sorted by ``order`` with increasing mtimes, as file streams read oldest first."""
    spark = df.sparkSession
    existing_files = set(files.list_folder(spark, input_dir))
    _write_segments(df.sort(order), input_dir)
    new_files = sorted(set(files.list_folder(spark, input_dir)) - existing_files)
    for mtime_ms, filename in enumerate(new_files, start=int(time.time() * 1000)):
        files.set_modification_time(spark, f"{input_dir}/{filename}", mtime_ms)


def _write_segments(df: DataFrame, input_dir: str) -> None:
    df.write.options(**_SEGMENT_WRITE_OPTIONS).mode("append").parquet(input_dir)


def _split_by_quantiles(
    recording: DataFrame, order: str, num_chunks: int
) -> list[DataFrame]:
    """Split at quantiles of an integer or timestamp column, using filters that support pushdown."""
    order_values = recording.select(F.col(order).cast("long"))
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = order_values.approxQuantile(
        order, probabilities, 0.1 / num_chunks
    ) or [0] * len(probabilities)
    order_type = recording.schema[order].dataType
    boundary_filters = [
        F.col(order) >= F.lit(boundary).cast(order_type) for boundary in boundaries
    ]
    range_filters = pairwise([F.lit(True), *boundary_filters, F.lit(False)])
    return [recording.filter(start & ~end) for start, end in range_filters]
