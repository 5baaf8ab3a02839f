"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

Each source gets a sampling rate that upsamples or downsamples it to its target share. A document's
copy count is drawn from a Poisson distribution with that mean, using inverse transform sampling on
a hash of the document. The mixture is therefore deterministic for a given seed, regardless of
partitioning or task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.llm.frames import materialize
from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.partitions import broadcast_if_small
from gaugemill.session import get_shuffle_partition_count

_COPIES_PER_ROW = 1000
_DRAW_BITS = 53
_DETAIL_COLUMNS = ("copy", "n_copies", "rate", "target_weight", "shuffle_key")


def compute_source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, ``target_weight`` and required sampling ``rate`` of each ``source``.

    A document's size is its text length in UTF-8 bytes plus one, and the target mixture size is
    ``epochs`` times the corpus size. ``weights`` are normalized over the sources present, and
    sources without a weight are excluded from the mixture. Weights default to the source's size
    raised to ``exponent``, which upweights small sources and downweights large ones. Null is
    treated as a regular source.
    """
    if epochs < 0 or not all(
        0 <= weight < float("inf") for weight in (weights or {}).values()
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    source_sizes = materialize(documents.groupBy("source").agg(size.alias("size")))
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", exponent))
    else:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = documents.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        weighted = join_null_safe(
            source_sizes, source_weights, ["source"], "left"
        ).fillna(0, ["weight"])
    corpus_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    # Round so that floating-point summation order cannot affect sampling.
    target_weight = F.round(F.col("weight") / (total_weight or 1), 12)
    rate = target_weight * epochs * (corpus_size or 0) / F.col("size")
    return weighted.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    documents: DataFrame, rates: DataFrame, seed: int = 0, details: bool = True
) -> DataFrame:
    """Resample rows at their source's rate from :func:`compute_source_rates`, then shuffle them.

    If ``details`` is true, adds or replaces ``copy`` (zero-based), ``n_copies``, ``rate``,
    ``target_weight`` and the sort key ``shuffle_key``. Otherwise, the output has exactly the input
    columns, in the same order.

    Null, empty and long texts are sampled normally and never modified. Sampling is keyed on
    ``doc_id``, falling back to the text if the id is null, so duplicate rows get the same copy
    count. Sources without a rate are excluded. Empty input produces empty output.
    """
    cdfs = materialize(_build_poisson_cdfs(rates.filter(F.col("rate") > 0)))
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    uniform_sample = F.shiftrightunsigned("identity", 64 - _DRAW_BITS) / float(
        1 << _DRAW_BITS
    )
    num_copies = F.col("least") + F.size(
        F.filter("cumulative", lambda prob: prob <= uniform_sample)
    )
    # Alias the input columns by position to avoid name collisions with the internal columns.
    alias_to_name = {f"_{i}": name for i, name in enumerate(documents.columns)}
    rows = documents.select("source", doc_hash, "*").toDF(
        "source", "identity", *alias_to_name
    )
    sampled = (
        join_null_safe(rows, broadcast_if_small(cdfs), ["source"])
        .select(
            *alias_to_name,
            "identity",
            "rate",
            "target_weight",
            num_copies.alias("n_copies"),
        )
        .withColumn(
            "from",
            F.explode(
                _exclusive_sequence(F.lit(0), F.col("n_copies"), _COPIES_PER_ROW)
            ),
        )
    )
    if not cdfs.filter(F.col("rate") > _COPIES_PER_ROW).isEmpty():
        sampled = sampled.repartition(
            get_shuffle_partition_count(documents.sparkSession), "identity", "from"
        )
    chunk_end = F.least(F.col("from") + _COPIES_PER_ROW, "n_copies")
    shuffled = (
        sampled.withColumn(
            "copy", F.explode(_exclusive_sequence(F.col("from"), chunk_end, 1))
        )
        .withColumn("shuffle_key", F.xxhash64("identity", "copy"))
        .orderBy("shuffle_key")
    )
    detail_cols = _DETAIL_COLUMNS if details else ()
    input_cols = (
        F.col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in detail_cols
    )
    return shuffled.select(*input_cols, *detail_cols)


def _exclusive_sequence(start: Column, end: Column, step: int) -> Column:
    """Return the sequence from ``start`` to ``end`` (exclusive), or null if the range is empty."""
    return F.when(start < end, F.sequence(start, end - 1, F.lit(step)))


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as ``cumulative``, starting at the count ``least``.

    The range is truncated at nine standard deviations plus a margin from the mean, beyond which
    probabilities are below the resolution of the uniform sample. Probabilities are computed in log
    space because the standard recurrence underflows at high rates.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = 9 * F.sqrt(rate) + 16
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_ratio = F.when(count > F.col("least"), F.log(rate / count)).otherwise(0.0)
    return (
        rates.withColumn("least", F.greatest(F.floor(rate - half_width), F.lit(0)))
        .withColumn("count", F.explode(F.sequence("least", F.ceil(rate + half_width))))
        .withColumn("log_mass", F.sum(log_ratio).over(running_window))
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "chance",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "target_weight", "rate", "least")
        .agg(F.sort_array(F.collect_list("chance")).alias("cumulative"))
    )
