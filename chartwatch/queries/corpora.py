"""Queries that label, shuffle, split and store raw corpus lines."""

from pyspark.sql import DataFrame, SparkSession

from chartwatch.functions.series import series_steps
from chartwatch.operators.corpus import LINE_KEY, validate_lines, profile_classes
from chartwatch.operators.ordering import shuffle_rows
from chartwatch.operators.splits import (
    SHUFFLE_SEED,
    Counts,
    align_targets,
    assign_splits,
)
from chartwatch.plans.datasets import prepare_corpora, store_series
from chartwatch.plans.refresh import LatestSeries
from chartwatch.queries import sql_parts as sql
from chartwatch.queries.inputs import (
    read_corpus_series,
    read_corpus_tables,
    read_labelled_lines,
)
from chartwatch.session import truncate_lineage, create_temp_dir
from chartwatch.sources.text_files import read_series_text, write_series_text


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job: label, shuffle and split all corpora 75/15/10, then store them."""
    return prepare_corpora(*read_corpus_tables(spark, data_dir), create_temp_dir(spark))


def label_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's label from its position, without reading the line text."""
    return read_labelled_lines(spark, data_dir).select(*LINE_KEY, "label")


LABEL_BY_BLOCK_SQL = f"WITH {sql.LINES} SELECT corpus_id, line_no, label FROM labelled"


def label_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's label and validation result (accepted or the rejection reason)."""
    validated = validate_lines(*read_corpus_tables(spark, data_dir))
    return validated.select(*LINE_KEY, "label", "n_fields", "verdict")


LABEL_CORPUS_LINES_SQL = f"""
WITH {sql.LINES}
SELECT corpus_id, line_no, label, len(fields)::INT AS n_fields,
    CASE WHEN status != 'valid' THEN status
         WHEN label IS NULL THEN 'bad_label' ELSE 'accepted' END AS verdict
FROM lines"""


def series_to_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the accepted lines into long format, with one labelled reading per row."""
    return read_corpus_series(spark, data_dir).select(
        *LINE_KEY, series_steps("series_text"), "label"
    )


SERIES_TO_STEPS_SQL = f"""
WITH {sql.LINES} SELECT corpus_id, line_no, step_no, reading, label FROM {sql.unnest_steps("accepted")}"""


def align_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the accepted lines into long format, labelling only the last step."""
    return align_targets(read_corpus_series(spark, data_dir), LINE_KEY).drop("target")


ALIGN_END_SQL = f"""
WITH {sql.LINES}
SELECT corpus_id, line_no, step_no, reading, if(step_no = 59, label, NULL) AS label,
    (step_no = 59)::INT AS label_mask
FROM {sql.unnest_steps("accepted")}"""


def class_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics by class and step, to check that the labels match the charts."""
    return profile_classes(read_corpus_series(spark, data_dir))


CLASS_PROFILES_SQL = f"""
WITH {sql.LINES}
SELECT label, step_no, count(*) AS n_series, avg(reading) AS mean_reading,
    stddev_pop(reading) AS std_reading, min(reading) AS min_reading, max(reading) AS max_reading
FROM {sql.unnest_steps("accepted")} GROUP BY ALL"""


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted line's position in a deterministic shuffle of all corpora."""
    return _shuffle_labels(spark, data_dir).select(*LINE_KEY, "position")


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accepted line to a split, in an exact 75/15/10 ratio across all corpora."""
    return assign_splits(_shuffle_labels(spark, data_dir)).select(
        *LINE_KEY, "label", "split"
    )


def number_within_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each corpus 75/15/10 and number the rows of each split consecutively from 0."""
    splits = assign_splits(_shuffle_labels(spark, data_dir, "corpus_id"))
    return splits.select("corpus_id", "split", "split_idx", "line_no")


def split_fixed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle each corpus and assign 450 lines to train, 90 to validation and the rest to test."""
    splits = assign_splits(_shuffle_labels(spark, data_dir, "corpus_id"), Counts())
    return splits.select("corpus_id", "split", "split_idx", "line_no", "label")


def write_split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a standard 450/90/remainder dataset per corpus, partitioned by split, and read it back."""
    splits = assign_splits(
        _shuffle(read_corpus_series(spark, data_dir), "corpus_id"), Counts()
    )
    return store_series(splits, create_temp_dir(spark))


def write_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shuffled splits of all corpora as text for a producer and read them back."""
    output_dir = create_temp_dir(spark)
    write_series_text(
        assign_splits(_shuffle(read_corpus_series(spark, data_dir))),
        ["split_idx"],
        output_dir,
    )
    return read_series_text(spark, output_dir)


def merge_refetched_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corpora incrementally and return the series from each source's latest fetch."""
    table = LatestSeries(spark, create_temp_dir(spark))
    table.backfill(*read_corpus_tables(spark, data_dir), n_loads=3)
    return table.read()


MERGE_REFETCHED_CORPORA_SQL = f"""
WITH {sql.LINES}
SELECT source_url, line_no, corpus_id, label, series_text FROM accepted
WHERE corpus_id IN (
    SELECT last(corpus_id ORDER BY fetched_at, corpus_id) FROM corpus_files GROUP BY source_url)"""


def _shuffle_labels(spark: SparkSession, data_dir: str, *group_cols: str) -> DataFrame:
    return _shuffle(
        read_corpus_series(spark, data_dir).drop("series_text"), *group_cols
    )


def _shuffle(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Shuffle the lines, materializing them first so the shuffle's two passes don't reparse them."""
    return shuffle_rows(truncate_lineage(lines), LINE_KEY, SHUFFLE_SEED, group_cols)
