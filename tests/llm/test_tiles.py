from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gaugemill.llm.tiles import map_tiles, find_spanning_links
from tests.building import make_df
from tests.llm.corpus import connected_components


def test_emits_each_pair_once_unless_both_rows_are_resolved(spark):
    def emit_pairs(tiles):
        nodes = tiles.rows["node"].to_numpy()
        low, high = np.sort(
            nodes[np.hstack([np.stack(batch) for batch in tiles.pairs()])], axis=0
        )
        return pa.record_batch({"a": low, "b": high})

    nodes_df = spark.range(60).select(
        F.col("id").alias("node"), (F.col("id") % 2).alias("bucket")
    )
    is_resolved = F.when(F.col("node") >= 22, True)
    actual = map_tiles(
        nodes_df, ["bucket"], 4, emit_pairs, "a long, b long", is_resolved
    ).collect()
    expected = [
        (a, b) for a, b in combinations(range(60), 2) if a < 22 and a % 2 == b % 2
    ]
    assert sorted(actual) == expected


def test_connects_large_component_in_linear_work_without_losing_peripheral_edges(spark):
    """Values at most ten apart share an edge.

    The graph has a large cluster with a chain attached to one member, plus a disconnected pair.
    """
    values = [i % 10 for i in range(3000)] + [10, 20, 30, 40, 100, 110, 200]
    nodes_df = make_df(
        spark, [(0, *row) for row in enumerate(values)], "bucket int, node long, x long"
    )
    rows_processed = spark.sparkContext.accumulator(0)

    def make_predicate(table):
        rows_processed.add(len(table))
        x = table["x"].to_numpy()
        return lambda left, right: np.abs(x[left] - x[right]) <= 10

    edges = find_spanning_links(nodes_df, ["bucket"], 20, make_predicate).collect()
    component_ids = connected_components(range(len(values)), edges)
    assert list(component_ids.values()) == [0] * 3004 + [3004, 3004, 3006]
    assert rows_processed.value < 4 * len(values)
