import json
from pathlib import Path

import pytest

from gaugemill.cli import main
from gaugemill.jobs.hourly_rollup import IncrementalRollup, read_hourly_rollup
from gaugemill.plans.index import index_read_back
from gaugemill.schemas import RESHARDED_RECORD_SCHEMA
from gaugemill.sinks.search_index import FolderIndex
from gaugemill.streaming.live_tables import LatestValues
from tests.building import (
    START,
    make_df,
    datetime_at,
    epoch_millis_at,
    payload,
    record,
    records,
)
from tests.comparing import assert_rows


def run(*args, **options):
    main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_missing_input_argument_prints_usage(capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("summarize-lines", index="i", checkpoint="c", quarantine="q")
    message = capsys.readouterr().err
    assert exc_info.value.code == 2
    assert "usage: gaugemill summarize-lines" in message
    assert "required: --input" in message


def test_summarize_stream_starts_at_latest_and_reports_counts(spark, folder, feed):
    def summarize():
        paths = {
            name: f"{folder}/{name}" for name in ("index", "checkpoint", "quarantine")
        }
        run("summarize-stream", "--once", stream=feed.path, start="latest", **paths)

    feed.deliver(record(1, 0, payload(99)))
    summarize()
    feed.deliver(record(2, 1, payload(1)), record(3, 2, payload(2)), record(4, 2, ""))
    summarize()
    summaries = FolderIndex(f"{folder}/index").summaries(spark)
    assert_rows(summaries, [("host_cpu", 2.0, 1.0, 1.5, epoch_millis_at(5))])
    counts = json.loads(Path(folder, "checkpoint/records.json").read_text())
    assert counts == {"n_read": 3, "n_skipped": 1, "n_rejected": 1, "n_late": 0}


def test_wall_clock_mode_supports_any_source_and_writes_ledger(spark, folder, capsys):
    def deliver_and_summarize(*rows):
        records(spark, rows).write.csv(f"{folder}/stream", mode="append", sep="|")
        names = ("stream", "index", "checkpoint", "quarantine")
        paths = {name: f"{folder}/{name}" for name in names}
        source_options = {"source_format": "csv", "source_option": "sep=|"}
        run(
            "summarize-stream",
            "--once",
            clock="wall",
            window_seconds=1,
            **source_options,
            **paths,
        )

    deliver_and_summarize(record(1, 0, payload(99)))
    deliver_and_summarize(
        record(2, 0, payload(1)), record(3, 0, payload(2)), record(4, 0, "{")
    )
    summaries = FolderIndex(f"{folder}/index").summaries(spark)
    assert_rows(summaries.drop("timestamp"), [("host_cpu", 2.0, 1.0, 1.5)])
    run("ledger", checkpoint=f"{folder}/checkpoint")
    assert "|s0|1|4|1|3|1|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize("command", ["follow capture", "archive-stream"])
def test_other_consumers_can_start_at_latest(spark, folder, feed, command):
    paths = {
        name: f"{folder}/{name}"
        for name in ("stream", "checkpoint", "output", "quarantine")
    }
    for seq in (1, 2):
        feed.deliver(record(seq, 0, payload(name=f"metric {seq}")))
        run(*command.split(), "--once", start="latest", **paths)
    [row] = spark.read.parquet(paths["output"]).collect()
    assert "metric 2" in str(row)


def test_dump_audit_replay_and_redrive_after_publishing(spark, folder, feed):
    def make_millis_record(seq, at, **extra):
        body = {
            "name": "m",
            "timestamp": epoch_millis_at(at),
            "fields": {"usage_average": seq},
        }
        return record(seq, at, json.dumps(body | extra))

    feed.deliver(
        *map(make_millis_record, [1, 2, 3, 6], [0, 1, 9, 2]),
        make_millis_record(7, 9, x=1),
    )
    paths = {name: f"{folder}/{name}" for name in ("index", "checkpoint", "quarantine")}
    options = {"clock": "event", "time_unit": "milliseconds"}
    run("summarize-stream", "--once", stream=feed.path, **options, **paths)

    dump_path = f"{folder}/index_documents.parquet"
    run("dump-index", index=paths["index"], output=dump_path)
    assert_rows(
        index_read_back(spark, folder).select("index_name", "avgCPU"),
        [("metrics", 1.5)],
    )
    run("audit-index", dump=dump_path, stream=feed.path, output=f"{folder}/audit")
    audit_df = spark.read.parquet(f"{folder}/audit")
    assert_rows(
        audit_df.select("status", "avgCPU", "expected_avg"), [("different", 1.5, 3.0)]
    )

    run("replay-late", **paths)
    assert FolderIndex(paths["index"]).summaries(spark).first().avgCPU == 3
    run("redrive", quarantine=paths["quarantine"], output=f"{folder}/recovered")
    assert spark.read.parquet(f"{folder}/recovered").first().timestamp == START + 9


def test_capture_resharded_handles_long_chain_of_empty_shards(spark, folder):
    paths = {
        name: f"{folder}/{name}"
        for name in ("stream", "lineage", "checkpoint", "output")
    }
    lineage_exprs = (
        "id + 1 shard_id",
        "id parent_id",
        "0L closing_seq",
        "true parent_empty",
    )
    spark.range(37).selectExpr(*lineage_exprs).write.parquet(paths["lineage"])
    make_df(
        spark, [(37, 1, "h1", datetime_at(0), "")], RESHARDED_RECORD_SCHEMA
    ).write.parquet(paths["stream"])
    run("capture-resharded", "--once", **paths)
    assert_rows(
        spark.read.parquet(f"{folder}/output/released").select("generation"), [(37,)]
    )


def test_large_file_is_summarized_without_line_numbers(spark, folder):
    Path(folder, "input").mkdir()
    Path(folder, "input/lines").write_text(
        "".join(f"{payload(n)}\n" for n in range(9001))
    )
    paths = {
        name: f"{folder}/{name}"
        for name in ("input", "index", "checkpoint", "quarantine")
    }
    run("summarize-lines", "--once", "--large-files", **paths)
    summaries = FolderIndex(f"{folder}/index").summaries(spark)
    assert_rows(summaries.drop("timestamp"), [("host_cpu", 9000.0, 0.0, 4500.0)])


def test_end_stream_drains_all_batches_before_closing_windows(spark, folder, feed):
    for seq in range(3):
        feed.deliver(record(seq, 0, payload(seq)))
    paths = {
        "stream": feed.path,
        "checkpoint": feed.checkpoint,
        "output": f"{folder}/out",
    }
    run(
        "follow",
        "final-summaries",
        "--once",
        "--end-stream",
        max_batch_bytes=1,
        **paths,
    )
    assert_rows(
        spark.read.parquet(f"{folder}/out"),
        [("host_cpu", 2.0, 0.0, 1.0, epoch_millis_at(5))],
    )


def test_batch_jobs_run_on_streaming_output(spark, folder, feed):
    feed.deliver(
        record(1, 0, payload(1000, source="a")), record(2, 9, payload(2000, source="a"))
    )
    stream = {"stream": feed.path, "checkpoint": feed.checkpoint}
    run(
        "archive-stream",
        "--once",
        output=f"{folder}/archive",
        quarantine=f"{folder}/q1",
        **stream,
    )
    run("follow", "latest-values", "--once", output=f"{folder}/latest", **stream)
    assert LatestValues(spark, f"{folder}/latest").read().first().usage_average == 2000

    archive = {"table": "landed_samples", "location": f"{folder}/archive"}
    run(
        "rollup-hourly", output=f"{folder}/hourly", quarantine=f"{folder}/q2", **archive
    )
    run("rollup-new-folders", output=f"{folder}/tallies", **archive)
    run("flatten-archive", output=f"{folder}/flat", **archive)
    run("backfill", index=f"{folder}/index", **archive)
    run(
        "compact-archive",
        output=f"{folder}/compact",
        quarantine=f"{folder}/q3",
        **archive,
    )
    run(
        "repair-times",
        output=f"{folder}/repaired",
        quarantine=f"{folder}/q4",
        **archive,
    )
    cutoffs = {"daily_before": "2024-01-01", "hourly_before": "2024-01-01T01:00"}
    run("shrink-archive", output=f"{folder}/tiers", **cutoffs, **archive)
    assert read_hourly_rollup(spark, f"{folder}/hourly").first().avg == "1,500.00"
    assert IncrementalRollup(spark, f"{folder}/tallies").read().first().avg == 1500
    outputs = ("flat", "compact", "repaired", "tiers")
    assert [spark.read.parquet(f"{folder}/{name}").count() for name in outputs] == [
        2,
        1,
        2,
        1,
    ]
    assert FolderIndex(f"{folder}/index").summaries(spark).first().avgCPU == 1500


@pytest.mark.plans
def test_plans_are_listed_and_accept_options(spark, folder, data_dir, capsys):
    run("plans")
    assert "hourly_local_zone" in capsys.readouterr().out
    output = f"{folder}/out"
    run(
        "plan",
        "mapped_events_summary",
        data=data_dir,
        output=output,
        set="window_seconds=7000",
    )
    assert {
        row.timestamp % 7_000_000 for row in spark.read.parquet(output).collect()
    } == {0}
    with pytest.raises(SystemExit, match="zone=Europe/Madrid"):
        run("plan", "hourly_local_zone", data=data_dir, set="place=UTC")
