"""Helpers for building small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql import functions as F

from tests.building import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row node label digest count key first place line words spans rate copy score shard slot rank "
    "version removed weight a b"
).split()


def documents(spark, rows):
    return make_df(spark, list(rows), "doc_id long, text string")


def with_clashing_columns(df):
    """Add columns that collide with the operators' internal names, and one with a dot in its name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CLASHING_COLUMNS, "row.text"]}
    )


def random_text(seed, n_words=40, alphabet=ascii_lowercase):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
