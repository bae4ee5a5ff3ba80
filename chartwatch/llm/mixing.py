"""Resample sources to target weights with DataFrame-based entropy balancing (Hainmueller 2012).

Among the sampling rates ``0 <= r <= max_copies`` that meet each source's target word count, the mix
uses those that minimize relative entropy to a uniform rate of 1. The rates are exponentially
tilted, ``r = min(max_copies, exp(tilt * size))``, where each source's tilt minimizes the convex
dual. Long documents are therefore repeated first when upsampling and dropped first when
downsampling.

Per-source state is stored in DataFrames, so there is no limit on the number of sources.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.llm.words import WORD_PATTERN
from chartwatch.operators.lookup import lookup_join
from chartwatch.operators.ordering import number_rows
from chartwatch.session import materialize

_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``growth`` times the corpus word count, up to ``max_copies`` per document."""

    growth: float = 1.5
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.growth < 0 or self.max_copies < 1:
            raise ValueError("growth must be at least 0 and max_copies at least 1")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: document sizes, plus each source's target, tilt and rounding cutoff."""

    sizes: DataFrame
    sources: DataFrame
    settings: MixSettings

    def copies(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, rate`` and integer ``copies`` per document."""
        copy_counts = self._decide(self.sizes)
        return copy_counts.select(
            "doc_id", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per planned document copy, adding or overwriting the ``copy_no`` column."""
        copy_counts = self._decide(
            _measure_documents(docs, self.settings, F.struct("*").alias("doc"))
        )
        copies = copy_counts.select(
            "doc", F.posexplode(F.array_repeat(F.lit(0), F.col("copies")))
        )
        return copies.select(
            F.inline(F.array(F.col("doc").withField("copy_no", F.col("pos"))))
        )

    def _decide(self, sizes: DataFrame) -> DataFrame:
        with_rates = _with_sampling_rates(sizes, self.sources, self.settings)
        round_up = F.expr("int(coalesce(priority <= cutoff, false))")
        return with_rates.withColumn("copies", F.col("rate").cast("int") + round_up)


def cycle_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight`` rows, assigning ``weights`` round-robin in code point order, null last."""
    sources = docs.selectExpr("source", "source IS NULL AS is_unnamed").distinct()
    weight = F.get(
        F.lit([float(weight) for weight in weights]), F.col("position") % len(weights)
    )
    numbered = number_rows(sources, [], ["is_unnamed", "source"])
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Build a sampling plan for ``doc_id, text, source`` rows from a ``source, weight`` table.

    The word budget is split across sources by weight. Any share that a source cannot supply within
    ``max_copies`` is redistributed to the others. Rates are then rounded so that each source is
    within half a document of its target. The result is deterministic regardless of partitioning.

    Null is treated as a separate source. Sources without a positive weight and documents without
    words get zero copies. Rows with the same id and size are all counted and rounded the same way.
    Other columns are ignored, and empty input produces an empty mix.
    """
    sizes = materialize(_measure_documents(docs, settings))
    histogram = materialize(sizes.groupBy("key", "size").agg(F.count("*").alias("n")))
    totals = histogram.groupBy("key").agg(
        F.expr("sum(n * size) AS source_size"), F.expr("ceil(sqrt(sum(n))) AS n_bins")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = totals.join(source_weights, "key", "left").withColumn(
        "weight", F.expr("greatest(weight, 0)")
    )
    tilts = _solve_tilts(
        histogram,
        _allocate_targets(materialize(sources), settings),
        settings.max_copies,
    )
    cutoffs = _compute_rounding_cutoffs(_with_sampling_rates(sizes, tilts, settings))
    return MixPlan(sizes, materialize(tilts.join(cutoffs, "key", "left")), settings)


def _source_key() -> Column:
    return F.expr("coalesce(concat('=', source), '') AS key")


def _measure_documents(
    docs: DataFrame, settings: MixSettings, *extra_cols: Column
) -> DataFrame:
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    sizes = docs.select("doc_id", _source_key(), size.alias("size"), *extra_cols)
    return sizes.withColumn("draw", F.xxhash64(F.lit(settings.seed), "doc_id", "size"))


def _join_sources(df: DataFrame, sources: DataFrame, salt_col: str) -> DataFrame:
    return lookup_join(df, sources, ["key"], f"pmod(xxhash64({salt_col}), {1 << 22})")


def _allocate_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no more sources hit their cap."""
    capacity = F.col("source_size").cast("double") * settings.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("weight") * words_per_weight >= capacity
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = (
            settings.growth * total_words - settings.max_copies * capped_words
        ) / uncapped_weight
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.withColumn(
        "target", F.least(F.col("weight") * words_per_weight, capacity)
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when((F.col("size") > 0) & (F.col("target") > 0), capped_rate).otherwise(
        0.0
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``tilt`` using Newton's method on the dual, with one aggregation per step for all sources.

    The dual's gradient is a source's expected word count minus its target, and its Hessian is
    diagonal. Steps that leave the interval bracketing the root fall back to bisection. Sums use
    decimals so that they do not depend on summation order.
    """
    saturation_tilt = math.log(max_copies)
    source_cols = ["key", "source_size", "n_bins", "target"]
    state = materialize(
        sources.selectExpr(
            *source_cols,
            f"if(target >= {max_copies} * source_size, {saturation_tilt + 1}D, 0D) AS tilt",
            "least(ln(try_divide(target, source_size)), 0D) - 1 AS low",
            f"{saturation_tilt + 1}D AS high",
        )
    )
    hessian_term = f"if(tilt * size <= {saturation_tilt}D, rate * n * size * size, 0)"
    for _ in range(_MAX_NEWTON_STEPS):
        with_rates = _join_sources(histogram, state, "size").withColumn(
            "rate", _sampling_rate(max_copies)
        )
        derivatives = with_rates.groupBy(*source_cols, "tilt", "low", "high").agg(
            F.expr(
                "double(sum(CAST(rate * n * size AS DECIMAL(38, 9)))) - target AS gradient"
            ),
            F.expr(f"double(sum(CAST({hessian_term} AS DECIMAL(38, 9)))) AS hessian"),
        )
        bracketed = derivatives.withColumns(
            {
                "is_solved": F.expr("abs(gradient) <= 0.01 + 1e-6 * target"),
                "low": F.expr("if(gradient < 0, tilt, low)"),
                "high": F.expr("if(gradient > 0, tilt, high)"),
                "newton": F.expr("tilt - try_divide(gradient, hessian)"),
            }
        )
        next_tilt = "if(is_solved, tilt, if(newton > low AND newton < high, newton, (low + high) / 2))"
        state = materialize(
            bracketed.selectExpr(
                *source_cols, f"{next_tilt} AS tilt", "low", "high", "is_solved"
            )
        )
        if state.where("NOT is_solved").isEmpty():
            return state.select(*source_cols, "tilt")
    raise ArithmeticError(f"the tilts did not converge in {_MAX_NEWTON_STEPS} steps")


def _with_sampling_rates(
    sizes: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``rate`` and the ``priority`` that determines which fractional rates are rounded up.

    Uses Pareto sampling (Rosen 1997): a priority is below 0.5 with probability equal to the rate's
    fractional part, so taking the lowest priorities approximately preserves each rate in expectation.
    """
    uniform = F.expr("(shiftrightunsigned(draw, 12) + 0.5D) / pow(2, 52)")
    fraction = F.col("rate") % 1
    odds = uniform * (1 - fraction)
    priority = F.when(fraction > 0, odds / (odds + fraction * (1 - uniform)))
    with_rates = _join_sources(sizes, sources, "draw").withColumn(
        "rate", _sampling_rate(settings.max_copies)
    )
    return with_rates.withColumn("priority", priority)


def _compute_rounding_cutoffs(with_rates: DataFrame) -> DataFrame:
    """Return the priority cutoff for rounding up that brings each source closest to its target.

    A source with n documents is aggregated into sqrt(n) priority bins, so only the bin in which the
    target is reached needs to be sorted.
    """
    binned = with_rates.withColumn("bin", F.expr("floor(priority * n_bins)"))
    bin_totals = binned.groupBy("key", "target", "n_bins", "bin").agg(
        F.expr("sum(size * floor(rate)) AS certain"),
        F.expr("sum(if(priority IS NULL, 0, size)) AS optional"),
    )
    source_window = Window.partitionBy("key")
    words_before_bin = F.sum("optional").over(source_window.orderBy("bin")) - F.col(
        "optional"
    )
    words_needed = (
        F.col("target") - F.sum("certain").over(source_window) - words_before_bin
    )
    boundary_bins = materialize(
        bin_totals.withColumn("needed", words_needed)
        .where("bin IS NOT NULL AND needed > 0")
        .groupBy("key")
        .agg(F.expr("max(struct(bin, needed, bin / n_bins AS lowest)) AS edge"))
    )
    boundary_docs = _join_sources(binned, boundary_bins, "draw").where("bin = edge.bin")
    priority_totals = boundary_docs.groupBy("key", "edge", "priority").agg(
        F.sum("size").alias("size")
    )
    running_totals = priority_totals.withColumn(
        "words", F.sum("size").over(source_window.orderBy("priority"))
    )
    cutoff = "max(if(words - size / 2 <= edge.needed, priority, edge.lowest)) AS cutoff"
    return running_totals.groupBy("key").agg(F.expr(cutoff))
