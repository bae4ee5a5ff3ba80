"""Parse raw corpora, which have one series per line and derive its class from the line number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.functions.classes import label_by_block
from chartwatch.functions.series import SPACE_SEPARATED, parse_series, series_steps
from chartwatch.operators.lookup import lookup_join

LINE_KEY = ("corpus_id", "line_no")


def label_lines(lines: DataFrame, corpora: DataFrame) -> DataFrame:
    """Add ``label`` based on the line number, so malformed lines never shift other labels."""
    joined = lookup_join(
        lines, corpora.select("corpus_id", "block_size"), ["corpus_id"], "line_no"
    )
    return joined.withColumn("label", label_by_block("line_no", "block_size")).drop(
        "block_size"
    )


def validate_lines(lines: DataFrame, corpora: DataFrame) -> DataFrame:
    """Label and parse each line, setting ``verdict`` to ``accepted`` or the rejection reason."""
    parsed = label_lines(lines, corpora).select(
        "*", parse_series("line_text", SPACE_SEPARATED)
    )
    verdict = (
        "IF(status != 'valid', status, IF(label IS NULL, 'bad_label', 'accepted'))"
    )
    return parsed.withColumn("verdict", F.expr(verdict)).drop("status")


def filter_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the accepted, labelled series from the output of `validate_lines`."""
    return validated.where("verdict = 'accepted'").select(
        *LINE_KEY, "label", "series_text"
    )


def profile_classes(series: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation and range of readings per label and step."""
    steps = series.select("label", series_steps("series_text"))
    return steps.groupBy("label", "step_no").agg(
        F.expr("count(*) AS n_series"),
        F.expr("avg(reading) AS mean_reading"),
        F.expr("stddev_pop(reading) AS std_reading"),
        F.expr("min(reading) AS min_reading"),
        F.expr("max(reading) AS max_reading"),
    )
