"""DataFrame transformations shared by the corpus operators."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugemill.operators.components import find_component_roots
from gaugemill.operators.partitions import broadcast_if_small
from gaugemill.session import session_settings, materialize_iteration

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its shuffle files.

    Materialize aggregates before joining them back to their source rows. Otherwise the join
    inherits the aggregate's partitioning, and Spark cannot split a skewed key across tasks.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_iteration(df)


def sanitize_text(column_name: str) -> Column:
    """Make a text column safe for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit(""))


def digest(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest to use as a compact shuffle key. Null is hashed as empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` and ``label`` of each labelled document.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Multiple labels for one id are averaged.
    """
    mean_labels = materialize(
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast_if_small(mean_labels), "doc_id"
    )
    return labelled.select(sanitize_text("text").alias("text"), "label")


def sum_vectors(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum the single array column of ``vectors`` element-wise, collecting only ``length`` sums."""
    elements = vectors.select(F.posexplode(vectors.columns[0]).alias("cell", "value"))
    sums = elements.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(length)
    total[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its component's ``root`` node and ``lowest`` value.

    ``nodes`` has ``node`` and ``first``, and ``edges`` has the endpoints ``a`` and ``b``.
    ``lowest`` is the minimum ``first`` in the component.
    """
    non_roots = find_component_roots(edges)
    members = non_roots.union(non_roots.select("root", "root").distinct())
    members = materialize(nodes.select("node", "first").join(members, "node"))
    component_mins = materialize(
        members.groupBy("root").agg(F.min("first").alias("lowest"))
    )
    return members.join(component_mins, "root").select("node", "root", "lowest")
