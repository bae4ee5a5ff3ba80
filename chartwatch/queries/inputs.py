"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from chartwatch.domain import TRAIN
from chartwatch.functions.series import parse_series
from chartwatch.model.classifier import Classifier
from chartwatch.operators.corpus import (
    filter_accepted_lines,
    validate_lines,
    label_lines,
)
from chartwatch.operators.examples import NumberedFiles
from chartwatch.session import create_temp_dir
from chartwatch.sources.model_store import ModelStore
from chartwatch.sources.numbered_files import read_file_tables
from chartwatch.sources.tables import read_spread, read_table, require_input, table_path
from chartwatch.sources.topics import FolderTopic


def read_corpus_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw corpus lines and the corpus metadata."""
    return read_spread(spark, data_dir, "corpus_lines"), read_table(
        spark, data_dir, "corpus_files"
    )


def read_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and label the raw lines without validating them."""
    table_names = "corpus_lines", "corpus_files"
    return label_lines(*(read_table(spark, data_dir, name) for name in table_names))


def read_corpus_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted lines of all corpora, with their labels."""
    return filter_accepted_lines(validate_lines(*read_corpus_tables(spark, data_dir)))


def load_numbered_files(
    spark: SparkSession, data_dir: str, *splits: str
) -> NumberedFiles:
    """Load the files of all datasets for the given splits (all splits by default)."""
    files = read_file_tables(spark, data_dir, spread=not splits or TRAIN in splits)
    return files.only(*splits) if splits else files


def examples(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Load the examples of all datasets for the given splits (all splits by default)."""
    return load_numbered_files(spark, data_dir, *splits).examples()


def read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed lines that parse as a valid series."""
    lines = read_spread(spark, data_dir, "feed_lines")
    return lines.select("feed_id", "line_no", parse_series("line_text")).where(
        "status = 'valid'"
    )


def saved_models(spark: SparkSession, data_dir: str) -> ModelStore:
    """Open the store of models saved by previous runs."""
    return ModelStore(spark, table_path(data_dir, "saved_models"))


def load_current_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Load the latest usable model from the model store."""
    return saved_models(spark, data_dir).load()


def create_temp_model_store(spark: SparkSession) -> ModelStore:
    """Create an empty temporary model store that lasts until the application exits."""
    return ModelStore(spark, f"{create_temp_dir(spark)}/store")


def open_stored_topic(
    spark: SparkSession, data_dir: str, table_name: str
) -> FolderTopic:
    """Open an existing message table as a topic."""
    require_input(spark, table_path(data_dir, table_name))
    return FolderTopic(table_path(data_dir, table_name))
