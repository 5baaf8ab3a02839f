import random
from collections import Counter, defaultdict

import pytest

from gaugemill.llm import label_propagation, sharding
from gaugemill.llm.label_propagation import propagate_labels
from gaugemill.llm.sharding import assign_shards, link_exact_duplicates, write_shards
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import documents, with_clashing_columns

EDGE_SCHEMA = "a long, b long"


def collect_and_assert_balanced(sharded_df, num_shards):
    """Assert that shards are balanced and their slots contiguous, then return the collected rows."""
    rows = sharded_df.collect()
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    return rows


def test_colocates_exact_duplicates_and_writes_shards(spark, folder):
    docs_df = documents(spark, [(i, str(i % 40 if i < 130 else i)) for i in range(403)])
    sharded_df = assign_shards(docs_df, link_exact_duplicates(docs_df), shards=4)
    shards_by_text = defaultdict(set)
    for row in collect_and_assert_balanced(sharded_df, 4):
        shards_by_text[row.text].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}

    write_shards(sharded_df, f"{folder}/shards", rows_per_file=60)
    written_df = spark.read.parquet(f"{folder}/shards")
    assert len(written_df.inputFiles()) == 8
    assert_rows(written_df.select(*sharded_df.columns), collect_rows(sharded_df))


def test_label_propagation_cuts_few_edges_with_shards_at_capacity(spark):
    rng = random.Random(0)
    edges = [
        (i, i // 20 * 20 + rng.randrange(20)) for i in range(800) for _ in range(5)
    ]
    docs_df = documents(spark, [(i, "") for i in range(800)])
    sharded_df = assign_shards(
        docs_df, make_df(spark, edges, EDGE_SCHEMA), shards=4, max_passes=6
    )
    shard_by_doc_id = {
        row.doc_id: row.shard for row in collect_and_assert_balanced(sharded_df, 4)
    }
    # Random shard assignment would cut about 70% of the edges.
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges) < 0.25 * len(
        edges
    )


def test_oversized_component_respects_shard_capacity(spark, monkeypatch):
    monkeypatch.setattr(label_propagation, "_LANE_NODES", 20)
    nodes_df = make_df(spark, [(i, 1) for i in range(200)], "node long, weight long")
    star_edges_df = make_df(spark, [(i, 0) for i in range(200)], EDGE_SCHEMA)
    labels_df = propagate_labels(
        nodes_df, star_edges_df, shards=4, capacity=120, max_passes=1
    )
    assert 117 <= max(Counter(row.label for row in labels_df.collect()).values()) <= 120


def test_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_ROWS_PER_TASK", 5)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "é" * 200_000),
        (None, "a"),
        (None, "a"),
        (5, "b"),
    ]
    rows += [(5, "c"), (6, "d")] + [(7, "d")] * 20
    docs_df = with_clashing_columns(documents(spark, rows))
    assert_rows(link_exact_duplicates(docs_df).distinct(), [(2, 1), (3, 1), (7, 6)])
    edges_df = make_df(spark, [(7, 6), (1, 1), (1, None), (2, 99)], EDGE_SCHEMA)
    sharded_rows = collect_and_assert_balanced(
        assign_shards(docs_df, edges_df, shards=3, max_passes=2), 3
    )
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert {row.label for row in sharded_rows} == {"label"}


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    docs_df = documents(spark, [(i, str(i)) for i in range(count)])
    assert (
        len(
            collect_and_assert_balanced(
                assign_shards(docs_df, make_df(spark, [], EDGE_SCHEMA)), 16
            )
        )
        == count
    )
