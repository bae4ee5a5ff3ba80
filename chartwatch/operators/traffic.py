"""Topic health metrics: lost messages, missing results, latency and drift.

Hot keys and skewed partitions are expected, so rows are always reduced map-side before a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import N_CLASSES
from chartwatch.functions.classes import class_name
from chartwatch.functions.messages import decode_text, parse_time_key
from chartwatch.functions.series import series_steps
from chartwatch.operators.messages import (
    MESSAGE_KEY,
    check_messages,
    filter_valid_messages,
)

CREATED_ON_SQL = "date(created_at) AS created_on"

# A KLL sketch (Karnin, Lang and Liberty 2016) of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6%.
_SKETCH_BITS = 15


def reconcile_message_counts(inputs: DataFrame, results: DataFrame) -> DataFrame:
    """Compare the result count with the valid input count for each key, without a join."""
    key = decode_text("msg_key").alias("msg_key")
    input_keys = check_messages(inputs).select(
        key, F.expr("status = 'valid' AS is_valid")
    )
    result_keys = results.select(*MESSAGE_KEY, key).distinct().select("msg_key")
    combined = input_keys.unionByName(result_keys, allowMissingColumns=True).dropna(
        subset="msg_key"
    )
    counts = combined.groupBy("msg_key").agg(
        F.expr("count(is_valid) AS n_inputs"),
        F.expr("count_if(is_valid) AS n_valid"),
        F.expr("count_if(is_valid IS NULL) AS n_results"),
    )
    verdict = "IF(n_results < n_valid, 'missing', IF(n_results > n_valid, 'surplus', 'balanced'))"
    return counts.withColumn("verdict", F.expr(verdict))


def audit_offsets(
    messages: DataFrame, group_cols: Sequence[str] = (), block_bits: int = 12
) -> DataFrame:
    """Report offset gaps and duplicate deliveries for each topic partition.

    Gaps are found within bounded blocks of offsets, and then between the block summaries.
    """
    partition_cols = *group_cols, "partition_id"
    blocks = messages.groupBy(
        *partition_cols, F.shiftright("msg_offset", block_bits)
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sort_array(collect_set(msg_offset)) AS offsets"),
    )
    inner_gaps = "filter(transform(offsets, (o, i) -> get(offsets, i + 1) - o - 1), gap -> gap > 0)"
    summaries = blocks.withColumn("gaps", F.expr(inner_gaps)).selectExpr(
        *partition_cols,
        "n_rows",
        "size(offsets) AS n_offsets",
        "offsets[0] AS low",
        "element_at(offsets, -1) AS high",
        "size(gaps) AS n_inner_gaps",
        "array_max(gaps) AS longest_inner_gap",
    )
    previous_high = (
        f"lag(high) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY low)"
    )
    return (
        summaries.withColumn("gap", F.expr(f"low - {previous_high} - 1"))
        .groupBy(*partition_cols)
        .agg(
            F.expr("sum(n_offsets) AS n_messages"),
            F.expr("sum(n_rows - n_offsets) AS n_redelivered"),
            F.expr("min(low) AS first_offset"),
            F.expr("max(high) AS last_offset"),
            F.expr("sum(n_inner_gaps) + count_if(gap > 0) AS n_gaps"),
            F.expr("max(high) - min(low) - sum(n_offsets) + 1 AS n_missing"),
            F.expr("max(greatest(gap, longest_inner_gap, 0)) AS longest_gap"),
        )
    )


def estimate_value_percentiles(
    messages: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate per-step percentiles of the readings in valid messages."""
    readings = filter_valid_messages(messages).select(series_steps("series_text"))
    return _estimate_percentiles(
        readings, "step_no", "reading", percentiles, "n_values", "estimate"
    )


def estimate_latency_percentiles(
    results: DataFrame, percentiles: Sequence[int] = (50, 75, 95, 99)
) -> DataFrame:
    """Estimate daily latency percentiles, in seconds from the message key's timestamp to its result."""
    timestamps = results.select(
        *MESSAGE_KEY, "created_at", parse_time_key("msg_key").alias("sent_at")
    )
    latencies = (
        timestamps.dropna(subset="sent_at")
        .distinct()
        .selectExpr(
            CREATED_ON_SQL,
            "double(CAST(created_at - sent_at AS DECIMAL(18, 6))) AS delay",
        )
    )
    return _estimate_percentiles(
        latencies, "created_on", "delay", percentiles, "n_results", "delay_seconds"
    )


def estimate_daily_cardinality(messages: DataFrame) -> DataFrame:
    """Return daily message counts with approximate distinct counts of keys and values."""

    def approx_distinct_sql(column: str) -> str:
        # Hash the values first because the sketch ignores empty byte strings.
        digest = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({digest}, {_SKETCH_BITS}))"

    return messages.groupBy(F.expr(CREATED_ON_SQL)).agg(
        F.expr("count(*) AS n_messages"),
        F.expr(f"{approx_distinct_sql('msg_key')} AS distinct_keys"),
        F.expr(f"{approx_distinct_sql('msg_value')} AS distinct_values"),
    )


def compute_class_psi(classified: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each day's predictions against all earlier days.

    Add-one smoothing keeps the index finite when a class is absent.
    """
    counts = ", ".join(f"count_if(prediction = {k})" for k in range(N_CLASSES))
    daily_counts = classified.groupBy(F.expr(CREATED_ON_SQL)).agg(
        F.expr("count(prediction) AS n_messages"), F.expr(f"array({counts}) AS counts")
    )
    running_window = "OVER (PARTITION BY k ORDER BY created_on)"
    class_counts = daily_counts.selectExpr(
        "*", "posexplode(counts) AS (k, n)"
    ).selectExpr(
        "*",
        f"sum(n) {running_window} - n AS earlier",
        f"sum(n_messages) {running_window} - n_messages AS n_before",
    )
    actual = f"((n + 1) / (n_messages + {N_CLASSES}))"
    expected = f"((earlier + 1) / (n_before + {N_CLASSES}))"
    psi = F.expr(
        f"sum(IF(n_before > 0, ({actual} - {expected}) * ln({actual} / {expected}), NULL)) AS psi"
    )
    return class_counts.groupBy("created_on", "n_messages", "n_before").agg(psi)


def compare_model_predictions(
    predictions: DataFrame, current_model_id: int
) -> DataFrame:
    """Cross-tabulate each earlier model's predictions against those of the current (last) model."""
    pairs = predictions.where(F.col("model_id") != current_model_id).select(
        "model_id",
        "class_name",
        class_name("last_prediction").alias("current_class_name"),
    )
    return pairs.groupBy(pairs.columns).agg(F.expr("count(*) AS n_messages"))


def _estimate_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
    estimate_col: str,
) -> DataFrame:
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketch = f"kll_sketch_agg_double({value_col}, {_QUANTILE_SKETCH_SIZE})"
    aggregated = df.groupBy(group_col).agg(
        F.expr(f"count(*) AS {count_col}"),
        F.expr(
            f"kll_sketch_get_quantile_double({sketch}, array({quantiles})) AS estimates"
        ),
    )
    zipped = f"arrays_zip(array({', '.join(map(str, percentiles))}), estimates)"
    exploded = aggregated.selectExpr(
        group_col, count_col, f"inline({zipped}) AS (pct, {estimate_col})"
    )
    return exploded.select(group_col, "pct", count_col, estimate_col)
