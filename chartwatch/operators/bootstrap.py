"""Percentile bootstrap intervals (Efron 1979) for accuracy, macro F1 and loss.

Each resample draws exactly n of the n examples with replacement, but tasks process only one block
at a time. Draws are allocated to blocks by recursive binomial splitting. All tasks use the same
seed for a given split, so they compute consistent per-block draw counts without coordination.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import N_CLASSES
from chartwatch.operators.ordering import shuffle_rows
from chartwatch.session import truncate_lineage

_BLOCK_TOTALS_SCHEMA = (
    "resample LONG, k LONG, hits DOUBLE, actual DOUBLE, predicted DOUBLE, loss DOUBLE"
)


def bootstrap_intervals(
    scored: DataFrame,
    key_cols: Sequence[str],
    n_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 0,
    block_size: int = 4096,
) -> DataFrame:
    """Return each ``metric`` with its exact ``estimate``, ``lower_bound`` and ``upper_bound``."""

    def resample_block(block: pa.Table) -> pa.Table:
        return _aggregate_block(
            block.sort_by("position"), block_size, n_resamples, seed
        )

    outcomes = truncate_lineage(scored.select(*key_cols, "label", "prediction", "loss"))
    shuffled = shuffle_rows(outcomes, key_cols, seed).drop(*key_cols)
    blocks = shuffled.withColumn("block", F.expr(f"position DIV {block_size}"))
    # Blocks are small but expensive to resample, so these partitions must not be coalesced.
    n_partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_block = blocks.repartition(n_partitions, "block").groupBy("block")
    block_totals = by_block.applyInArrow(resample_block, _BLOCK_TOTALS_SCHEMA)
    class_totals = block_totals.groupBy("resample", "k").agg(
        *(F.sum(name).alias(name) for name in ("hits", "actual", "predicted")),
        F.expr("sum(CAST(loss AS DECIMAL(28, 18))) AS loss"),
    )
    f1 = "CAST(try_divide(2 * hits, actual + predicted) AS DECIMAL(20, 18))"
    resample_metrics = class_totals.groupBy("resample").agg(
        F.expr("sum(hits) / sum(actual) AS accuracy"),
        F.expr("sum(loss) / sum(actual) AS mean_loss"),
        F.expr(f"double(avg({f1})) AS macro_f1"),
    )
    tail_prob = (1 - confidence_level) / 2
    resample_filter = "FILTER (WHERE resample > 0)"
    return (
        resample_metrics.unpivot("resample", None, "metric", "value")
        .groupBy("metric")
        .agg(
            F.expr("max(value) FILTER (WHERE resample = 0) AS estimate"),
            F.expr(f"percentile(value, {tail_prob}D) {resample_filter} AS lower_bound"),
            F.expr(
                f"percentile(value, {1 - tail_prob}D) {resample_filter} AS upper_bound"
            ),
        )
    )


def count_block_draws(
    block_id: int, block_size: int, n: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return how many of each resample's ``n`` draws fall in the given block."""
    low = 0
    high = -(-n // block_size)
    draws = np.full(n_resamples, n)
    while high - low > 1:
        mid = (low + high) // 2
        left_prob = (
            (mid - low) * block_size / (min(high * block_size, n) - low * block_size)
        )
        left_draws = np.random.default_rng([seed, low, high]).binomial(draws, left_prob)
        if block_id < mid:
            high, draws = mid, left_draws
        else:
            low, draws = mid, draws - left_draws
    return draws


def _aggregate_block(
    block: pa.Table, block_size: int, n_resamples: int, seed: int
) -> pa.Table:
    """Compute a block's per-class totals for each resample. Resample 0 is the original data."""
    block_id = block["block"][0].as_py()
    n = block["group_size"][0].as_py()
    actual, predicted = (
        np.eye(N_CLASSES)[block[name]] for name in ("label", "prediction")
    )
    losses = actual * np.asarray(block["loss"])[:, None]
    outcomes = np.hstack([actual * predicted, actual, predicted, losses])
    rng = np.random.default_rng([seed, block_id, block_id + 1])
    sample_counts = np.ones((n_resamples + 1, len(block)))
    block_draws = count_block_draws(block_id, block_size, n, n_resamples, seed)
    for row, draws in zip(sample_counts[1:], block_draws):
        row[:] = np.bincount(rng.integers(len(block), size=draws), minlength=len(block))
    totals = np.split(sample_counts @ outcomes, 4, axis=1)
    columns = *np.indices(totals[0].shape), *totals
    names = ["resample", "k", "hits", "actual", "predicted", "loss"]
    return pa.table([column.ravel() for column in columns], names=names)
