"""Fit the normalizer: a single mean and standard deviation over all steps, rather than per step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import SERIES_LENGTH
from chartwatch.functions.series import series_values

# Prevents division by zero when the training data is constant.
MIN_STD = 1e-5


def fit_normalizer(series: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_values``, ``norm_mean`` and ``norm_std`` of valid series, globally or per group."""
    return pool_moments(series_moments(series), group_cols)


def series_moments(series: DataFrame) -> DataFrame:
    """Replace ``series_text`` with its ``mean`` and ``variance``, so the readings need not be shuffled."""

    def average(term: str) -> Column:
        return F.expr(
            f"aggregate(readings, 0D, (total, x) -> total + {term}) / {SERIES_LENGTH}"
        )

    # Wrapping the mean in explode() stops the optimizer from recomputing it for every reading.
    return (
        series.withColumn("readings", series_values("series_text"))
        .withColumn("mean", F.explode(F.array(average("x"))))
        .withColumn("variance", average("(x - mean) * (x - mean)"))
        .drop("series_text", "readings")
    )


def pool_moments(moments: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the normalizer from `series_moments`, summing within-series and between-series variance."""
    std = f"greatest(sqrt(avg(variance) + var_pop(mean)), {MIN_STD}D)"
    return moments.groupBy(*group_cols).agg(
        F.expr(f"count(mean) * {SERIES_LENGTH} AS n_values"),
        F.expr("avg(mean) AS norm_mean"),
        F.expr(f"IF(count(mean) > 0, {std}, NULL) AS norm_std"),
    )
