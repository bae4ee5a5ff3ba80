"""Queries that evaluate saved models on labelled series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.domain import TEST, VALIDATE
from chartwatch.model.classifier import Classifier
from chartwatch.operators import metrics
from chartwatch.operators.bootstrap import bootstrap_intervals
from chartwatch.operators.calibration import best_temperature, reliability_bins
from chartwatch.operators.corpus import validate_lines
from chartwatch.operators.examples import FILE_ORDER
from chartwatch.operators.scoring import (
    predict_steps,
    score,
    score_log_probabilities,
    score_with_models,
)
from chartwatch.queries import sql_parts as sql
from chartwatch.queries.inputs import (
    read_corpus_tables,
    load_current_model,
    load_numbered_files,
    saved_models,
)
from chartwatch.sources.model_store import map_model_groups
from chartwatch.sources.tables import create_small_df

_TEST = "examples WHERE split = 'test'"
_SCORED_TEST = f"WITH RECURSIVE {sql.EXAMPLES}, {sql.build_scoring_ctes(_TEST)}"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix on the test split."""
    return metrics.confusion_counts(_evaluate_predictions(spark, data_dir, TEST))


CONFUSION_MATRIX_SQL = f"""
{_SCORED_TEST}
SELECT label, prediction, count(pair) AS n_examples
FROM (SELECT (range // 6)::INT AS label, (range % 6)::INT AS prediction FROM range(36))
LEFT JOIN scored USING (label, prediction) GROUP BY ALL"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy on the test split for each usable model."""
    store = saved_models(spark, data_dir)
    files = load_numbered_files(spark, data_dir, TEST)

    def compute_confusion_counts(models: list[Classifier]) -> DataFrame:
        model_ids = create_small_df(
            spark, [(model.model_id,) for model in models], "model_id BIGINT"
        )
        scored = files.attach_labels(score_with_models(files.series(), models))
        return metrics.confusion_counts(scored, model_ids)

    return metrics.class_scores(
        map_model_groups(store.history(), compute_confusion_counts), ["model_id"]
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH RECURSIVE {sql.EXAMPLES}, {sql.build_scoring_ctes(_TEST, "true")},
tallies AS (
    SELECT model_id, k, count(*) FILTER (label = k AND prediction = k) AS tp,
        count(*) FILTER (label != k AND prediction = k) AS fp,
        count(*) FILTER (label = k AND prediction != k) AS fn
    FROM (SELECT model_id, unnest(range(6)) AS k FROM usable) LEFT JOIN scored USING (model_id)
    GROUP BY ALL),
classes AS (
    SELECT model_id, {sql.CLASS_NAMES}[k + 1] AS class_name, tp + fn AS support,
        tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
        2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score, tp
    FROM tallies)
SELECT * EXCLUDE (tp), NULL::DOUBLE AS accuracy FROM classes
UNION ALL
SELECT model_id, 'macro', sum(support)::BIGINT, avg(precision_score), avg(recall_score),
    avg(f1_score), sum(tp) / nullif(sum(support), 0)
FROM classes GROUP BY model_id"""


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's cross-entropy loss by split and class."""
    return metrics.loss_by_label(_evaluate_predictions(spark, data_dir))


CROSS_ENTROPY_SQL = f"""
WITH RECURSIVE {sql.EXAMPLES}, {sql.build_scoring_ctes("examples")}
SELECT split, label, count(*) AS n_examples, avg({sql.LOSS}) AS mean_loss, split_loss
FROM scored
JOIN (SELECT split, avg({sql.LOSS}) AS split_loss FROM scored GROUP BY ALL) USING (split)
GROUP BY ALL"""


def evaluate_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model on each raw corpus to find sources with model or label errors."""
    lines, corpora = read_corpus_tables(spark, data_dir)
    validated = validate_lines(lines, corpora).selectExpr(
        "corpus_id",
        "label",
        "IF(verdict = 'accepted', series_text, NULL) AS series_text",
    )
    scored = metrics.with_row_metrics(
        score(validated, load_current_model(spark, data_dir))
    )
    corpus_metrics = scored.groupBy("corpus_id").agg(
        F.expr("count(*) AS n_lines"), *metrics.metric_aggregates()
    )
    return corpus_metrics.join(corpora, "corpus_id", "left").selectExpr(
        "corpus_id",
        "source_url",
        "n_lines",
        "n_examples AS n_accepted",
        "accuracy",
        "mean_loss",
    )


EVALUATE_CORPORA_SQL = f"""
WITH RECURSIVE {sql.LINES}, {sql.build_scoring_ctes("accepted")}
SELECT corpus_id, source_url, count(*) AS n_lines, count(loss) AS n_accepted,
    {sql.ACCURACY} AS accuracy, avg(loss) AS mean_loss
FROM lines LEFT JOIN (SELECT corpus_id, line_no, prediction, {sql.LOSS} AS loss FROM scored)
    USING (corpus_id, line_no)
GROUP BY ALL"""


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each class on the test split."""
    return metrics.roc_auc(_evaluate_predictions(spark, data_dir, TEST))


CLASS_ROC_AUC_SQL = f"""
{_SCORED_TEST},
scores AS (SELECT label, unnest(range(6)) AS k, round(unnest(p), 9) AS score FROM scored),
ranks AS (
    SELECT *, rank() OVER (PARTITION BY k ORDER BY score)
        + (count(*) OVER (PARTITION BY k, score) - 1) / 2 AS mean_rank
    FROM scores)
SELECT k::INT AS label, n_positive, n_negative,
    (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT k, count(*) FILTER (label = k) AS n_positive, count(*) FILTER (label != k) AS n_negative,
        sum(mean_rank) FILTER (label = k) AS rank_sum
    FROM range(6) classes(k) LEFT JOIN ranks USING (k) GROUP BY k)"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability bins and coverage per confidence threshold on the validation split."""
    return reliability_bins(_evaluate_predictions(spark, data_dir, VALIDATE))


CONFIDENCE_CALIBRATION_SQL = f"""
WITH RECURSIVE {sql.EXAMPLES}, {sql.build_scoring_ctes("examples WHERE split = 'validate'")}
SELECT bin_no::INT AS bin_no, count(*) FILTER (bin = bin_no) AS n_examples,
    avg(confidence) FILTER (bin = bin_no) AS mean_confidence,
    {sql.ACCURACY} FILTER (bin = bin_no) AS accuracy,
    count(bin) / nullif((SELECT count(*) FROM scored), 0) AS coverage,
    {sql.ACCURACY} AS covered_accuracy
FROM range(10) bins(bin_no)
LEFT JOIN (SELECT *, least(floor(10 * confidence), 9) AS bin FROM scored) ON bin >= bin_no
GROUP BY bins.bin_no"""


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the temperature that best calibrates the current model on the validation split."""
    model = load_current_model(spark, data_dir)
    files = load_numbered_files(spark, data_dir, VALIDATE)
    return best_temperature(
        files.attach_labels(score_log_probabilities(files.series(), model))
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-loss misclassified test series per class, for error analysis."""
    return metrics.top_misclassifications(
        _evaluate_predictions(spark, data_dir, TEST), FILE_ORDER
    )


WORST_ERRORS_SQL = f"""
{_SCORED_TEST}
SELECT label, (row_number() OVER (
        PARTITION BY label ORDER BY round(loss, 9) DESC, dataset_id, file_no))::INT AS error_rank,
    dataset_id, file_no, prediction, loss
FROM (SELECT *, {sql.LOSS} AS loss FROM scored WHERE prediction != label)
QUALIFY error_rank <= 10"""


def accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure test accuracy by step, to show how early the current model identifies each class."""
    model = load_current_model(spark, data_dir)
    files = load_numbered_files(spark, data_dir, TEST)
    return metrics.step_accuracy(
        files.attach_labels(predict_steps(files.series(), model))
    )


ACCURACY_BY_STEP_SQL = f"""
{_SCORED_TEST}
SELECT label, step_no, count(*) AS n_examples, count(*) FILTER (prediction = label) AS n_correct,
    count(*) FILTER (stays_right) AS n_stable
FROM (
    SELECT *, bool_and(prediction = label) OVER (
        PARTITION BY pair ORDER BY step_no DESC) AS stays_right
    FROM every_step)
GROUP BY ALL"""


def bootstrap_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the current model's test accuracy, macro F1 and loss."""
    return bootstrap_intervals(_evaluate_predictions(spark, data_dir, TEST), FILE_ORDER)


def _evaluate_predictions(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    model = load_current_model(spark, data_dir)
    files = load_numbered_files(spark, data_dir, *splits)
    return metrics.with_row_metrics(files.attach_labels(score(files.series(), model)))
