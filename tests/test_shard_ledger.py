"""Check that the shard ledger keeps previously received records on the executors."""

from gaugemill.streaming.shards import ShardLedger
from tests.building import payload, record, records
from tests.comparing import collect_rows


def test_deduplicates_received_records_without_broadcast_join(spark, folder, capsys):
    def make_batch(*seqs):
        return records(spark, [record(seq, 0, payload()) for seq in seqs])

    ledger = ShardLedger(spark, folder)
    first_batch = ledger.receive(make_batch(1, 5, 9), "first")
    ledger.record(first_batch, first_batch.records)

    new_records_df = ledger.receive(make_batch(3, 5, 11), "second").records.select(
        "seq"
    )
    new_records_df.explain()
    [anti_join_line] = [
        line for line in capsys.readouterr().out.splitlines() if "LeftAnti" in line
    ]
    assert "SortMergeJoin" in anti_join_line
    assert sorted(collect_rows(new_records_df)) == [(3,), (11,)]
