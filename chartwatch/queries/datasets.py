"""Queries that import, audit and export numbered-file datasets and preprocess them for training."""

from pyspark.sql import DataFrame, SparkSession

from chartwatch.domain import TRAIN
from chartwatch.functions.classes import one_hot, to_class_columns
from chartwatch.functions.series import series_steps, standardize
from chartwatch.operators.examples import (
    EXAMPLE_KEY,
    FEATURES,
    FILE_ORDER,
    validate_labels,
    locate,
    flag_in_range,
)
from chartwatch.operators.scaling import pool_moments, series_moments
from chartwatch.operators.splits import align_targets, form_minibatches
from chartwatch.plans.datasets import import_examples
from chartwatch.queries import sql_parts as sql
from chartwatch.queries.inputs import examples, load_numbered_files
from chartwatch.session import create_temp_dir
from chartwatch.sources.numbered_files import read_file_tables, stream_file_tables
from chartwatch.sources.outputs import write_table
from chartwatch.sources.tables import read_table
from chartwatch.sources.text_files import read_series_text, write_series_text
from chartwatch.streaming.importing import import_arriving_files


def scan_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series from each valid numbered feature file, including out-of-range files."""
    return load_numbered_files(spark, data_dir).series()


SCAN_SEQUENCE_FILES_SQL = f"""
WITH {sql.EXAMPLES}
SELECT dataset_id, split, file_no, series_text FROM features
WHERE status = 'valid' AND split IS NOT NULL"""


def scan_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label from each valid numbered label file, including out-of-range files."""
    labels = validate_labels(read_table(spark, data_dir, "label_files"))
    return labels.where("is_valid AND split IS NOT NULL").select(*EXAMPLE_KEY, "label")


SCAN_LABEL_FILES_SQL = f"""
WITH {sql.EXAMPLES}
SELECT dataset_id, split, file_no, label FROM marks WHERE label IS NOT NULL AND split IS NOT NULL"""


def select_split_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature files within their split's index range, without reading their content."""
    files = read_file_tables(spark, data_dir, spread=False)
    flagged = flag_in_range(locate(files.features, FEATURES), files.ranges)
    return flagged.where("in_range").select(*EXAMPLE_KEY, "file_path")


SELECT_SPLIT_RANGE_SQL = f"""
WITH {sql.EXAMPLES} SELECT dataset_id, split, file_no, file_path FROM features WHERE in_range"""


def pair_series_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join in-range feature files to their labels by file number, without writing any output."""
    return examples(spark, data_dir)


def import_numbered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the import job: store examples by split and quarantine files that yield no example."""
    return import_examples(load_numbered_files(spark, data_dir), create_temp_dir(spark))


EXAMPLES_SQL = f"WITH {sql.EXAMPLES} SELECT * EXCLUDE (series, ready_at) FROM examples"


def stream_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples from the feature and label file streams, with the time each was completed."""
    return import_arriving_files(
        stream_file_tables(spark, data_dir), create_temp_dir(spark)
    ).drain()


STREAM_IMPORT_FILES_SQL = f"WITH {sql.EXAMPLES} SELECT * EXCLUDE (series) FROM examples"


def audit_numbered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether training will use each feature and label file, or why it is excluded."""
    return load_numbered_files(spark, data_dir).audit()


AUDIT_NUMBERED_FILES_SQL = f"""
WITH {sql.EXAMPLES},
files AS (
    SELECT *, status = 'valid' AS is_valid FROM features
    UNION ALL BY NAME SELECT *, label IS NOT NULL AS is_valid FROM marks)
SELECT f.dataset_id, f.kind, f.file_path,
    CASE WHEN f.split IS NULL THEN 'stray' WHEN NOT f.in_range THEN 'out_of_range'
         WHEN NOT f.is_valid THEN 'malformed' WHEN p.kind IS NULL THEN 'unpaired'
         WHEN NOT p.is_valid THEN 'partner_malformed' ELSE 'used' END AS verdict
FROM files f LEFT JOIN files p
    ON f.dataset_id = p.dataset_id AND f.split = p.split AND f.file_no = p.file_no
    AND f.kind != p.kind"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each split's examples by class, alongside the total expected from its index range."""
    return load_numbered_files(spark, data_dir).counts()


SPLIT_COUNTS_SQL = f"""
WITH {sql.EXAMPLES}
SELECT dataset_id, split, greatest(max_index - min_index + 1, 0) AS n_expected,
    count(label) AS n_examples,
    {", ".join(f"count(*) FILTER (label = {k}) AS n{k}" for k in range(6))}
FROM split_ranges LEFT JOIN examples USING (dataset_id, split) GROUP BY ALL"""


def export_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each split's examples as text for a producer, in file order, and read them back."""
    output_dir = create_temp_dir(spark)
    write_series_text(examples(spark, data_dir), FILE_ORDER, output_dir)
    return read_series_text(spark, output_dir)


_POSITION = "row_number() OVER (PARTITION BY split ORDER BY dataset_id, file_no) - 1"
EXPORT_SERIES_CSV_SQL = f"""
WITH {sql.EXAMPLES} SELECT split, {_POSITION} AS line_no, series_text FROM examples"""


def assign_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each split's examples into mini-batches of ten, in file order."""
    return form_minibatches(examples(spark, data_dir).select(*EXAMPLE_KEY), FILE_ORDER)


ASSIGN_MINIBATCHES_SQL = f"""
WITH {sql.EXAMPLES}
SELECT *, split_idx // 10 AS batch_no,
    (count(*) OVER (PARTITION BY split, split_idx // 10))::INT AS batch_size
FROM (SELECT dataset_id, split, file_no, {_POSITION} AS split_idx FROM examples)"""


def fit_standardizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the normalizer on the train split, save it for downstream jobs and read it back."""
    return write_table(
        _fit_train_normalizer(spark, data_dir), f"{create_temp_dir(spark)}/normalizer"
    )


_NORMALIZER = f"""
SELECT count(*) AS n_values, avg(reading) AS norm_mean,
    if(stddev_pop(reading) < 1e-5, 1e-5, stddev_pop(reading)) AS norm_std
FROM {sql.unnest_steps("examples")} WHERE split = 'train'"""
FIT_STANDARDIZER_SQL = f"WITH {sql.EXAMPLES} {_NORMALIZER}"


def standardize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the readings in all three splits using the train split's statistics."""
    _, mean, std = _fit_train_normalizer(spark, data_dir).first()
    steps = examples(spark, data_dir).select(*EXAMPLE_KEY, series_steps("series_text"))
    return steps.select(
        *EXAMPLE_KEY, "step_no", standardize("reading", mean, std).alias("z")
    )


STANDARDIZE_SPLITS_SQL = f"""
WITH {sql.EXAMPLES}, normalizer AS ({_NORMALIZER})
SELECT dataset_id, split, file_no, step_no,
    (reading - (SELECT norm_mean FROM normalizer)) / (SELECT norm_std FROM normalizer) AS z
FROM {sql.unnest_steps("examples")}"""


def one_hot_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the label of each valid numbered label file into six class columns."""
    encoded = scan_label_files(spark, data_dir).withColumn("target", one_hot("label"))
    return encoded.select(*EXAMPLE_KEY, "label", *to_class_columns("target", "y"))


ONE_HOT_LABEL_SQL = f"""
WITH {sql.EXAMPLES}
SELECT dataset_id, split, file_no, label,
    {", ".join(f"(label = {k})::INT AS y{k}" for k in range(6))}
FROM marks WHERE split IS NOT NULL AND label IS NOT NULL"""


def align_end_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequence targets with each example's one-hot label at its last step, flagged by a mask."""
    aligned = align_targets(examples(spark, data_dir), EXAMPLE_KEY)
    return aligned.select("*", *to_class_columns("target", "y")).drop("label", "target")


ALIGN_END_TARGETS_SQL = f"""
WITH {sql.EXAMPLES}
SELECT dataset_id, split, file_no, step_no, reading, (step_no = 59)::INT AS label_mask,
    {", ".join(f"(step_no = 59 AND label = {k})::INT AS y{k}" for k in range(6))}
FROM {sql.unnest_steps("examples")}"""


def _fit_train_normalizer(spark: SparkSession, data_dir: str) -> DataFrame:
    files = load_numbered_files(spark, data_dir, TRAIN)
    return pool_moments(files.attach_labels(series_moments(files.series())))
