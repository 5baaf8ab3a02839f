"""Find hosts with correlated CPU load, to trace common root causes.

Every host pair within a cluster is a candidate, but the cross join is never materialised. A
cluster's hosts are hashed into blocks, and each pair of blocks (a tile) is processed in one task
using a few matrix products. The task emits only each host's top peers, so a larger cluster simply
produces more tiles.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugemill.operators.columns import join_null_safe
from gaugemill.operators.samples import compute_hourly_host_cpu
from gaugemill.session import truncate_lineage, get_shuffle_partition_count

# Hourly means with a range within this tolerance are treated as constant (undefined correlation).
_FLAT_RANGE_TOLERANCE = 1e-6

# A variance this small relative to its sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-4
_PAIRS_PER_BATCH = 256

_HOURS_PER_CHUNK = 4096

_CANDIDATE_SCHEMA = (
    "clustername string, source string, peer string, n_hours long, correlation double, "
    "rounded double"
)


def correlated_hosts(
    samples: DataFrame, top_n: int = 3, min_hours: int = 24, hosts_per_block: int = 512
) -> DataFrame:
    """Return each host's ``top_n`` cluster peers by Pearson correlation of hourly CPU means.

    Two hosts are compared over their overlapping hours, if there are at least ``min_hours``.
    Correlations are ranked at nine decimal places, with ties broken by peer name.
    """
    cluster_samples = samples.where(F.col("clustername").isNotNull())
    hosts = truncate_lineage(
        compute_hourly_host_cpu(cluster_samples, ["clustername", "source"])
        .groupBy("clustername", "source")
        .agg(F.sort_array(F.collect_list(F.struct("hour_start", "avg"))).alias("load"))
        .select("clustername", "source", "load.hour_start", "load.avg")
        .where(F.size("avg") >= min_hours)
        .where(F.array_max("avg") - F.array_min("avg") > _FLAT_RANGE_TOLERANCE)
    )
    block_counts = hosts.groupBy("clustername").agg(
        F.ceil(F.count("*") / hosts_per_block).alias("n_blocks")
    )
    tile_keys = ["clustername", "low_block", "high_block"]
    tiles = (
        join_null_safe(hosts, block_counts, ["clustername"])
        .withColumn("block", F.pmod(F.xxhash64("source"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .repartition(get_shuffle_partition_count(samples.sparkSession), *tile_keys)
    )
    candidates = tiles.groupBy(*tile_keys).applyInPandas(
        lambda tile_hosts: _find_top_peers_in_tile(tile_hosts, top_n, min_hours),
        _CANDIDATE_SCHEMA,
    )
    rank_window = Window.partitionBy("clustername", "source").orderBy(
        F.desc("rounded"), "peer"
    )
    return (
        candidates.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_n)
        .select("clustername", "source", "rank", "peer", "n_hours", "correlation")
    )


def _find_top_peers_in_tile(
    tile_hosts: pd.DataFrame, top_n: int, min_hours: int
) -> pd.DataFrame:
    tile_hosts = tile_hosts.sort_values("source")
    left = tile_hosts[tile_hosts["block"] == tile_hosts["low_block"]]
    right = tile_hosts[tile_hosts["block"] == tile_hosts["high_block"]]
    overlap_counts, correlation = _compute_correlations(left, right, min_hours)
    if len(left) == len(right) == len(tile_hosts):
        np.fill_diagonal(correlation, np.nan)
        return _select_top_peers_per_host(
            left, right, overlap_counts, correlation, top_n
        )
    return pd.concat(
        [
            _select_top_peers_per_host(left, right, overlap_counts, correlation, top_n),
            _select_top_peers_per_host(
                right, left, overlap_counts.T, correlation.T, top_n
            ),
        ]
    )


def _select_top_peers_per_host(
    hosts: pd.DataFrame,
    peers: pd.DataFrame,
    overlap_counts: np.ndarray,
    correlation: np.ndarray,
    top_n: int,
) -> pd.DataFrame:
    rounded = np.round(correlation, 9) + 0.0
    top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :top_n]
    rows = np.repeat(np.arange(len(hosts)), top_indices.shape[1])
    columns = top_indices.ravel()
    top_peers = pd.DataFrame(
        {
            "clustername": hosts["clustername"].to_numpy()[rows],
            "source": hosts["source"].to_numpy()[rows],
            "peer": peers["source"].to_numpy()[columns],
            "n_hours": overlap_counts[rows, columns].astype("int64"),
            "correlation": correlation[rows, columns],
            "rounded": rounded[rows, columns],
        }
    )
    return top_peers[top_peers["correlation"].notna()]


def _compute_correlations(
    left: pd.DataFrame, right: pd.DataFrame, min_hours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's overlapping hour count and correlation (NaN if not comparable)."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = np.zeros((6, len(left), len(right)))
    hours = np.unique(np.concatenate([*left["hour_start"], *right["hour_start"]]))
    for chunk_start in range(0, len(hours), _HOURS_PER_CHUNK):
        chunk = hours[chunk_start : chunk_start + _HOURS_PER_CHUNK]
        (x, has_x), (y, has_y) = _build_load_matrix(left, chunk), _build_load_matrix(
            right, chunk
        )
        n += has_x @ has_y.T
        sum_x += x @ has_y.T
        sum_y += has_x @ y.T
        sum_xx += x**2 @ has_y.T
        sum_yy += has_x @ (y**2).T
        sum_xy += x @ y.T

    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_xx - sum_x**2 / n
        sum_sq_dev_y = sum_yy - sum_y**2 / n
        correlation = (sum_xy - sum_x * sum_y / n) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    tolerance = n * _FLAT_RANGE_TOLERANCE**2
    is_stable = (
        sum_sq_dev_x > np.maximum(tolerance, _CANCELLATION_THRESHOLD * sum_xx)
    ) & (sum_sq_dev_y > np.maximum(tolerance, _CANCELLATION_THRESHOLD * sum_yy))
    correlation[n < min_hours] = np.nan
    rows, columns = np.nonzero((n >= min_hours) & ~is_stable)
    if len(rows):
        correlation[rows, columns] = _compute_recentred_correlations(
            left, right, hours, rows, columns
        )
    return n, np.clip(correlation, -1, 1)


def _build_load_matrix(
    hosts: pd.DataFrame, hours: np.ndarray, centred: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Build a host-by-hour matrix of means (median-centred if ``centred``) and a presence mask."""
    values, presence_mask = np.zeros((2, len(hosts), len(hours)))
    for row, (host_hours, means) in enumerate(
        zip(hosts["hour_start"], hosts["avg"], strict=True)
    ):
        in_range = (host_hours >= hours[0]) & (host_hours <= hours[-1])
        columns = np.searchsorted(hours, host_hours[in_range])
        values[row, columns] = means[in_range] - (np.median(means) if centred else 0)
        presence_mask[row, columns] = 1
    return values, presence_mask


def _compute_recentred_correlations(
    left: pd.DataFrame,
    right: pd.DataFrame,
    hours: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Correlate the given pairs, centring each on its values at the first overlapping hour."""
    n, sum_xy = np.zeros((2, len(rows)))
    offsets, sums, sum_squares, minima, maxima = np.zeros((5, 2, len(rows)))
    for chunk_start in range(0, len(hours), _HOURS_PER_CHUNK):
        chunk = hours[chunk_start : chunk_start + _HOURS_PER_CHUNK]
        (x, has_x), (y, has_y) = (
            _build_load_matrix(hosts, chunk, centred=False) for hosts in (left, right)
        )
        for batch_start in range(0, len(rows), _PAIRS_PER_BATCH):
            batch = slice(batch_start, batch_start + _PAIRS_PER_BATCH)
            overlap_mask = has_x[rows[batch]] * has_y[columns[batch]]
            values = np.stack([x[rows[batch]], y[columns[batch]]])
            first_values = values[
                :, np.arange(len(overlap_mask)), overlap_mask.argmax(axis=1)
            ]
            offsets[:, batch] = np.where(n[batch] == 0, first_values, offsets[:, batch])
            values = (values - offsets[:, batch, None]) * overlap_mask
            n[batch] += overlap_mask.sum(axis=1)
            sum_xy[batch] += np.einsum("ph,ph->p", *values)
            sums[:, batch] += values.sum(axis=2)
            sum_squares[:, batch] += np.einsum("sph,sph->sp", values, values)
            minima[:, batch] = np.minimum(minima[:, batch], values.min(axis=2))
            maxima[:, batch] = np.maximum(maxima[:, batch], values.max(axis=2))
    has_variance = (maxima - minima > _FLAT_RANGE_TOLERANCE).all(axis=0)
    sum_sq_dev_product = np.where(
        has_variance, (sum_squares - sums**2 / n).prod(axis=0), np.nan
    )
    return (sum_xy - sums.prod(axis=0) / n) / np.sqrt(sum_sq_dev_product)
