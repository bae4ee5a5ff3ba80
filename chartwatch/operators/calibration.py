"""Confidence calibration: reliability bins and temperature scaling."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chartwatch.domain import N_CLASSES
from chartwatch.session import truncate_lineage

COLDEST, HOTTEST = 0.05, 20.0

_TOLERANCE = 1e-7
# Gradients below this threshold are floating-point noise in the scores.
_GRADIENT_TOLERANCE = 1e-14


def reliability_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute accuracy per confidence bin, plus coverage and accuracy at each bin's threshold."""
    binned = scored.dropna(subset="confidence").selectExpr(
        f"int(least(floor({n_bins} * confidence), {n_bins - 1})) AS bin_no",
        "confidence",
        "is_correct",
    )
    all_bins = scored.sparkSession.sql(
        f"SELECT explode(sequence(0, {n_bins - 1})) AS bin_no"
    )
    bins = (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("bin_no")
        .agg(
            F.expr("count(confidence) AS n"),
            F.expr("avg(confidence) AS mean_confidence"),
            F.expr("count_if(is_correct) AS hits"),
        )
    )
    desc_window = "OVER (ORDER BY bin_no DESC)"
    return bins.selectExpr(
        "bin_no",
        "n AS n_examples",
        "mean_confidence",
        "try_divide(hits, n) AS accuracy",
        f"try_divide(sum(n) {desc_window}, sum(n) OVER ()) AS coverage",
        f"try_divide(sum(hits) {desc_window}, sum(n) {desc_window}) AS covered_accuracy",
    )


def best_temperature(scored: DataFrame) -> DataFrame:
    """Fit temperature scaling (Guo et al. 2017) on rows with ``label`` and ``log_probabilities``.

    The loss is convex in the inverse temperature. A grid search brackets the minimum in one pass
    over the materialized scores, then a few Newton steps (one pass each) refine it.
    """
    shifted_exprs = [f"log_probabilities[{k}] - top AS s{k}" for k in range(N_CLASSES)]
    scores = scored.withColumn("top", F.array_max("log_probabilities"))
    scores = truncate_lineage(
        scores.selectExpr(*shifted_exprs, "log_probabilities[label] - top AS truth")
    )
    grid = _evaluate_loss_curve(
        scores, [1.0, *np.geomspace(1 / HOTTEST, 1 / COLDEST, 24)]
    )
    n_examples = 0
    temperature = None
    loss_before = None
    loss_after = None
    if grid:
        unscaled = next(point for point in grid if point.beta == 1)
        is_flat = all(abs(point.slope) < _GRADIENT_TOLERANCE for point in grid)
        beta, loss_after = (
            (1.0, unscaled.loss) if is_flat else _minimize_loss(scores, grid)
        )
        n_examples = unscaled.n
        temperature = 1 / beta
        loss_before = unscaled.loss
    return scored.sparkSession.sql(
        "SELECT bigint(?) n_examples, double(?) temperature, double(?) loss_before,"
        " double(?) loss_after",
        [n_examples, temperature, loss_before, loss_after],
    )


def _minimize_loss(scores: DataFrame, grid: list[Row]) -> tuple[float, float]:
    """Return the optimal inverse temperature and its loss.

    Falls back to bisection when a Newton step leaves the bracket or converges too slowly.
    """
    increasing = [point for point in grid if point.slope > 0]
    if len(increasing) in (0, len(grid)):
        boundary = grid[0] if increasing else grid[-1]
        return boundary.beta, boundary.loss
    bracket = grid[-len(increasing) - 1], increasing[0]
    low, high = (point.beta for point in bracket)
    point, last_step = min(bracket, key=lambda point: abs(point.slope)), 2 * (
        high - low
    )
    while point.slope != 0:
        beta = (
            point.beta - point.slope / point.curvature
            if point.curvature > 0
            else np.inf
        )
        if not (low <= beta <= high and abs(beta - point.beta) <= last_step / 2):
            beta = (low + high) / 2
        last_step = abs(beta - point.beta)
        if last_step < _TOLERANCE * beta:
            return beta, point.loss
        (point,) = _evaluate_loss_curve(scores, [beta])
        low, high = (low, beta) if point.slope > 0 else (beta, high)
    return point.beta, point.loss


def _evaluate_loss_curve(scores: DataFrame, betas: Sequence[float]) -> list[Row]:
    """Return the mean loss and its first two derivatives, by ascending inverse temperature."""

    def moment_sql(power: int) -> str:
        return " + ".join(
            f"exp(beta * s{k})" + f" * s{k}" * power for k in range(N_CLASSES)
        )

    beta_literals = ", ".join(f"{float(beta)!r}D" for beta in betas)
    moments = scores.selectExpr(
        "*", f"explode(array({beta_literals})) AS beta"
    ).selectExpr(
        "beta", "truth", *(f"{moment_sql(power)} AS m{power}" for power in range(3))
    )
    points = moments.groupBy("beta").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(ln(m0) - beta * truth) AS loss"),
        F.expr("avg(m1 / m0 - truth) AS slope"),
        F.expr("avg(m2 / m0 - pow(m1 / m0, 2)) AS curvature"),
    )
    return sorted(points.collect())
