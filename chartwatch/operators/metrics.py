"""Classification metrics for scored series.

Every metric starts with a map-side partial aggregation, so class imbalance does not cause skew.
Rows without scores are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import CLASS_NAMES, N_CLASSES
from chartwatch.functions.classes import cross_entropy

# Scores and losses that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9

_CLASS_LABELS_SQL = f"sequence(0, {N_CLASSES - 1})"


def with_row_metrics(scored: DataFrame) -> DataFrame:
    """Add the per-row ``loss`` and ``is_correct`` columns required by the metrics below."""
    loss = cross_entropy("probabilities", "label")
    is_correct = F.expr("prediction = label")
    return scored.withColumns({"loss": loss, "is_correct": is_correct})


def metric_aggregates() -> list[Column]:
    """Return aggregate expressions for ``n_examples``, ``accuracy`` and ``mean_loss``."""
    return [
        F.expr("count(loss) AS n_examples"),
        F.expr("avg(int(is_correct)) AS accuracy"),
        F.expr("avg(loss) AS mean_loss"),
    ]


def confusion_counts(scored: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Compute the confusion matrix as ``n_examples`` per label and prediction, including zeros.

    If ``groups`` is given, return a full matrix for each of its rows, grouping by its columns.
    """
    groups = (
        scored.sparkSession.range(1, numPartitions=1).select()
        if groups is None
        else groups
    )
    group_cols = *groups.columns, "label", "prediction"
    zeros = groups.selectExpr("*", f"explode({_CLASS_LABELS_SQL}) AS label").selectExpr(
        "*", f"explode({_CLASS_LABELS_SQL}) AS prediction", "0L AS n"
    )
    observed = scored.dropna(subset=["label", "prediction"]).selectExpr(
        *group_cols, "1L AS n"
    )
    return (
        observed.unionByName(zeros)
        .groupBy(*group_cols)
        .agg(F.expr("sum(n) AS n_examples"))
    )


def class_scores(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1 from `confusion_counts`, plus a ``macro`` row.

    Undefined ratios (0/0) are null and excluded from the macro average. Accuracy is set only on
    the macro row.
    """
    cells = counts.selectExpr("*", f"posexplode(array{CLASS_NAMES}) AS (k, name)")
    class_totals = cells.groupBy(*group_cols, "name").agg(
        F.expr("sum(IF(label = k AND prediction = k, n_examples, 0)) AS hits"),
        F.expr("sum(IF(label = k, n_examples, 0)) AS actual"),
        F.expr("sum(IF(prediction = k, n_examples, 0)) AS predicted"),
    )
    with_macro = class_totals.selectExpr(
        "*", "explode(array(name, 'macro')) AS class_name"
    )
    return with_macro.groupBy(*group_cols, "class_name").agg(
        F.expr("sum(actual) AS support"),
        F.expr("avg(try_divide(hits, predicted)) AS precision_score"),
        F.expr("avg(try_divide(hits, actual)) AS recall_score"),
        F.expr("avg(try_divide(2 * hits, actual + predicted)) AS f1_score"),
        F.expr(
            "IF(class_name = 'macro', try_divide(sum(hits), sum(actual)), NULL) AS accuracy"
        ),
    )


def loss_by_label(scored: DataFrame) -> DataFrame:
    """Compute the mean loss per split and label, with the split-wide mean as ``split_loss``."""
    window = "OVER (PARTITION BY split)"
    split_loss = F.expr(
        f"sum(mean_loss * n_examples) {window} / sum(n_examples) {window}"
    )
    label_metrics = (
        scored.groupBy("split", "label").agg(*metric_aggregates()).drop("accuracy")
    )
    return label_metrics.withColumn("split_loss", split_loss)


def rank_models(model_metrics: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``model_rank`` to each model's `metric_aggregates`: highest accuracy, then newest."""
    return models.join(model_metrics, "model_id", "left").selectExpr(
        "model_id",
        "coalesce(n_examples, 0) AS n_examples",
        "accuracy",
        "mean_loss",
        "row_number() OVER (ORDER BY accuracy DESC, saved_at DESC, model_id DESC) AS model_rank",
    )


def roc_auc(scored: DataFrame, n_bands: int = 1000) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class, counting ties as 0.5.

    Scores are bucketed into bands. A positive outranks all negatives in lower bands and the
    lower-scoring negatives in its own band. Equal scores are aggregated first, which bounds the
    number of rows per band, and positive-negative pairs are never materialized.
    """
    scores = scored.selectExpr(
        "label AS actual", "posexplode(probabilities) AS (label, p)"
    )
    score_counts = scores.groupBy(
        "label", F.round("p", TIE_DECIMALS).alias("score")
    ).agg(
        F.expr("count_if(actual = label) AS positives"),
        F.expr("count_if(actual != label) AS negatives"),
    )
    running_negatives = "sum(negatives) OVER (PARTITION BY label, band ORDER BY score)"
    bands = (
        score_counts.withColumn("band", F.expr(f"floor(score * {n_bands})"))
        .withColumn(
            "wins", F.expr(f"positives * ({running_negatives} - negatives / 2)")
        )
        .groupBy("label", "band")
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )
    lower_band_negatives = (
        "sum(negatives) OVER (PARTITION BY label ORDER BY band) - negatives"
    )
    bands = bands.withColumn(
        "wins", F.expr(f"wins + positives * double({lower_band_negatives})")
    )
    zeros = scored.sparkSession.sql(
        f"SELECT explode({_CLASS_LABELS_SQL}) label, 0 positives, 0 negatives"
    )
    return (
        bands.unionByName(zeros, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.expr("sum(positives) AS n_positive"),
            F.expr("sum(negatives) AS n_negative"),
            F.expr(
                "try_divide(sum(wins), double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def top_misclassifications(
    scored: DataFrame, key_cols: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each label's highest-loss misclassified series. Each task keeps only its top N."""
    order_by = f"round(loss, {TIE_DECIMALS}) DESC, {', '.join(key_cols)}"
    rank = f"row_number() OVER (PARTITION BY label ORDER BY {order_by}) AS error_rank"
    ranked = scored.where("NOT is_correct").selectExpr(
        "label", rank, *key_cols, "prediction", "loss"
    )
    return ranked.where(f"error_rank <= {top_n}")


def step_accuracy(predictions: DataFrame) -> DataFrame:
    """Count, per label and step, the series predicted correctly and those that remain correct."""
    series = predictions.selectExpr(
        "label", "transform(step_predictions, p -> p = label) AS hits"
    )
    n_trailing_correct = "array_position(array_append(reverse(hits), false), false) - 1"
    series = series.withColumn(
        "stable_from", F.expr(f"size(hits) - ({n_trailing_correct})")
    )
    steps = series.selectExpr(
        "label", "stable_from", "posexplode_outer(hits) AS (step_no, hit)"
    )
    return (
        steps.dropna(subset="step_no")
        .groupBy("label", "step_no")
        .agg(
            F.expr("count(*) AS n_examples"),
            F.expr("count_if(hit) AS n_correct"),
            F.expr("count_if(step_no >= stable_from) AS n_stable"),
        )
    )
