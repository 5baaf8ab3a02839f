"""Tests for replaying recorded streams into processing-time (wall-clock) jobs."""

import random

from gaugemill.streaming import replay
from tests.building import payload, record, records


def test_live_replay_delivers_unsorted_recording_in_sequence_order(
    spark, folder, monkeypatch
):
    monkeypatch.setitem(replay._SEGMENT_WRITE_OPTIONS, "maxRecordsPerFile", 5)
    rows = [record(seq, 0, payload()) for seq in random.Random(2).sample(range(30), 30)]
    records(spark, rows).write.parquet(f"{folder}/recording")
    batches = []

    def collect_batch(batch_df, batch_name):
        batches.append(sorted(row.seq for row in batch_df.collect()))

    def run_job(run, stream):
        run.for_each_batch("note", stream, collect_batch).processAllAvailable()
        run.stop()

    replay.replay_live(spark.read.parquet(f"{folder}/recording"), run_job, folder, 1)
    assert len(batches) >= 6
    assert [seq for batch in batches for seq in batch] == list(range(30))
