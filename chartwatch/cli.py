"""Prepare control-chart datasets, train a classifier and serve predictions on Spark."""

import argparse
import logging
import re
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chartwatch.domain import DEFAULT_BLOCK_SIZE, SPLITS, TRAIN
from chartwatch.model.classifier import Classifier
from chartwatch.model.descent import Settings
from chartwatch.operators.corpus import LINE_KEY
from chartwatch.operators.examples import (
    FILE_ORDER,
    NumberedFiles,
    filter_by_index_ranges,
)
from chartwatch.operators.splits import SHUFFLE_SEED, Counts, Percentages
from chartwatch.plans import models, publishing
from chartwatch.plans.datasets import import_examples, prepare_corpora
from chartwatch.plans.refresh import LatestSeries
from chartwatch.plans.repair import backfill_predictions
from chartwatch.plans.rescoring import merge_predictions, open_prediction_table
from chartwatch.plans.workflow import run_workflow
from chartwatch.queries.catalog import all_queries
from chartwatch.queries.inputs import read_corpus_tables
from chartwatch.session import build_session, create_temp_dir
from chartwatch.sources.commits import KeyedTable
from chartwatch.sources.folder import Folder
from chartwatch.sources.inputs import open_corpora, open_feed, open_numbered_files
from chartwatch.sources.model_store import ModelStore, NoUsableModel
from chartwatch.sources.numbered_files import stream_file_tables
from chartwatch.sources.tables import stream_table
from chartwatch.sources.text_files import write_series_text
from chartwatch.sources.topics import LATEST, START_POSITIONS, Topic, open_topic
from chartwatch.streaming import monitors, readings, serving
from chartwatch.streaming.accuracy import track_live_accuracy
from chartwatch.streaming.importing import read_example_stream, import_arriving_files
from chartwatch.streaming.job import StreamJob, checkpoint_path
from chartwatch.streaming.landing import land_results
from chartwatch.streaming.lateness import flag_late_messages
from chartwatch.streaming.matching import match_results
from chartwatch.streaming.online_training import train_online
from chartwatch.streaming.replay import replay_lines
from chartwatch.training.fitting import EPOCHS
from chartwatch.training.shards import NoExamples

log = logging.getLogger("chartwatch")


def _index_range(text: str) -> tuple[str, tuple[int, int]]:
    if match := re.fullmatch(rf"({'|'.join(SPLITS)})=(\d+)-(\d+)", text):
        return match[1], (int(match[2]), int(match[3]))
    raise argparse.ArgumentTypeError(
        f"expected a range such as train=0-449, not {text!r}"
    )


_OPTIONS = {
    "--input": {
        "required": True,
        "help": "a data folder of Parquet tables, or the plain files",
    },
    "--output": {"required": True, "help": "folder for what the job writes"},
    "--state": {
        "required": True,
        "help": "folder for the stream's progress and side tables",
    },
    "--model": {
        "required": True,
        "help": "a model store, or the output folder of 'train'",
    },
    "--model-id": {
        "type": int,
        "help": "the version to use instead of the current one",
    },
    "--seed": {"type": int, "default": SHUFFLE_SEED, "help": "seed of the shuffle"},
    "--block-size": {
        "type": int,
        "default": DEFAULT_BLOCK_SIZE,
        "help": "lines per class",
    },
    "--counts": {
        "type": int,
        "nargs": 2,
        "help": "fixed train and validate sizes, not 75/15/10",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if a file is missing or malformed",
    },
    "--range": {
        "type": _index_range,
        "action": "append",
        "default": [],
        "metavar": "SPLIT=FIRST-LAST",
        "help": "use only these numbers of a split, both ends included; may be given per split",
    },
    "--epochs": {"type": int, "default": EPOCHS},
    "--units": {
        "type": int,
        "default": Settings.n_units,
        "help": "size of the LSTM layer",
    },
    "--learning-rate": {"type": float, "default": Settings.learning_rate},
    "--replica-size": {
        "type": int,
        "default": Settings.replica_size,
        "help": "examples learnt from in sequence before parallel models are averaged",
    },
    "--receipts": {
        "help": "folder for a receipt of every message, then keyed by its send time"
    },
    "--max-value-bytes": {
        "type": int,
        "default": publishing.MAX_VALUE_BYTES,
        "help": "with receipts, a larger value fails without stopping the others",
    },
    "--servers": {"help": "Kafka bootstrap servers; without them, topics are folders"},
    "--topic-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "VALUE"),
        "help": "for Spark's Kafka connector or file source, such as maxOffsetsPerTrigger 100000",
    },
    "--topic": {"required": True},
    "--input-topic": {"required": True},
    "--output-topic": {"required": True},
    "--start": {
        "choices": START_POSITIONS,
        "default": LATEST,
        "help": "where a first run begins",
    },
    "--drop-resends": {
        "action": "store_true",
        "help": "answer equal messages only once",
    },
    "--interval": {
        "help": "least time from one batch to the next, such as '5 seconds'"
    },
    "--drain": {"action": "store_true", "help": "stop when no input is left"},
    "--lines-per-batch": {"type": int, "required": True},
    "table": {"help": "the folder of a keyed table"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--save-to": {
        "help": "a new Parquet folder for the result, which is otherwise shown"
    },
}
_TRAINING_OPTIONS = "--epochs", "--units", "--learning-rate", "--replica-size"
_MODEL_OPTIONS = "--model", "--model-id"
_TOPIC_OPTIONS = "--input-topic", "--output-topic"
_KAFKA_OPTIONS = "--servers", "--topic-option"
_STREAM_OPTIONS = "--interval", "--drain"

Command = Callable[[SparkSession, Namespace], StreamJob | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand. If it returns a streaming job, `main` runs that job."""

    def register(func: Command) -> Command:
        _COMMANDS[func] = options
        return func

    return register


@_register_command("--input", "--output", "--seed", "--block-size", "--counts")
def prepare(spark: SparkSession, args: Namespace) -> None:
    """Label, shuffle and split raw corpora into a dataset."""
    split_sizes = Counts(*args.counts) if args.counts else Percentages()
    corpora = open_corpora(spark, args.input, args.block_size)
    prepare_corpora(*corpora, args.output, args.seed, split_sizes)


@_register_command("--input", "--output", "--range", "--strict")
def import_files(spark: SparkSession, args: Namespace) -> None:
    """Join numbered feature and label files into a dataset, and export it as text."""
    files = _files(spark, args)
    if args.strict:
        files.require_complete()
    write_series_text(import_examples(files, args.output), FILE_ORDER, args.output)


@_register_command("--input", "--output")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of fetched corpora into the table of latest series per source."""
    LatestSeries(spark, args.output).merge(*read_corpus_tables(spark, args.input))


@_register_command("--input", "--output", "--range", *_TRAINING_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a classifier, using a stored dataset or numbered files."""
    examples, key_cols = _load_examples(spark, args, f"{args.output}/dataset")
    model_dir = models.ModelDirectory(spark, args.output)
    model, _ = model_dir.train(examples, key_cols, _settings(args), args.epochs)
    model_dir.test(examples, key_cols, model)


@_register_command("--input", "--output", "--range", *_TRAINING_OPTIONS)
def train_each(spark: SparkSession, args: Namespace) -> None:
    """Train one classifier per dataset of numbered files, and save it under the dataset ID."""
    examples = import_examples(_files(spark, args), create_temp_dir(spark))
    models.train_each_dataset(
        examples, args.output, _settings(args), args.epochs
    ).show()


@_register_command("--input", "--output", "--range")
def tune(spark: SparkSession, args: Namespace) -> None:
    """Search over layer sizes and learning rates, and save the best model."""
    models.tune(*_load_examples(spark, args), _store(spark, args.output)).show()


@_register_command("--input", "--model", "--range")
def fine_tune(spark: SparkSession, args: Namespace) -> None:
    """Fine-tune the current model, and save it to its store as a new version."""
    base, tuned = models.fine_tune(
        *_load_examples(spark, args), _store(spark, args.model)
    )
    log.info("version %d continues version %d", tuned.model_id, base.model_id)


@_register_command("--input", "--model", "--output", "--range")
def promote(spark: SparkSession, args: Namespace) -> None:
    """Rank a store's models on numbered files, and promote the best to current in OUTPUT."""
    stores = _store(spark, args.model), _store(spark, args.output)
    models.promote_best_model(_files(spark, args), *stores).show()


@_register_command("--input", "--output", "--seed", "--block-size", *_TRAINING_OPTIONS)
def workflow(spark: SparkSession, args: Namespace) -> None:
    """Prepare data, train a model, publish and score the test split, and store the predictions."""
    corpora = open_corpora(spark, args.input, args.block_size)
    results = run_workflow(
        *corpora, args.output, args.seed, _settings(args), args.epochs
    )
    results.dropna().groupBy("label", "class_name").count().orderBy(
        "label", "class_name"
    ).show(36)


@_register_command(
    "--input", "--topic", "--receipts", "--max-value-bytes", *_KAFKA_OPTIONS
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish lines of comma-separated series to a topic, keyed by timestamp."""
    lines = open_feed(spark, args.input, numbered=bool(args.receipts))
    topic = _open_topic(args, args.topic)
    if args.receipts:
        max_bytes = args.max_value_bytes
        receipts = publishing.publish_with_receipts(
            lines, topic, args.receipts, max_bytes
        )
        publishing.build_delivery_report(lines, receipts).show()
    else:
        publishing.publish_lines(lines, topic)


@_register_command(*_TOPIC_OPTIONS, "--output", *_MODEL_OPTIONS, *_KAFKA_OPTIONS)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill predictions missing from the output topic, and record them in OUTPUT."""
    source = _open_topic(args, args.input_topic)
    sink = _open_topic(args, args.output_topic)
    model = _load_model(spark, args)
    backfill_predictions(source.read(spark), sink.read(spark), model, sink, args.output)


@_register_command(
    *_TOPIC_OPTIONS,
    "--state",
    "--start",
    "--drop-resends",
    *_MODEL_OPTIONS,
    *_KAFKA_OPTIONS,
    *_STREAM_OPTIONS,
)
def serve(spark: SparkSession, args: Namespace) -> StreamJob:
    """Classify each series on the input topic, and publish its class name to the output topic."""
    build_job = serving.serve_each_request_once if args.drop_resends else serving.serve
    topics = _open_topic(args, args.input_topic), _open_topic(args, args.output_topic)
    return build_job(spark, _load_model(spark, args), *topics, args.state, args.start)


@_register_command(
    "--topic", "--output", "--start", *_MODEL_OPTIONS, *_KAFKA_OPTIONS, *_STREAM_OPTIONS
)
def serve_table(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain a table with exactly one prediction per topic message."""
    model = _load_model(spark, args)
    topic = _open_topic(args, args.topic)
    return serving.serve_into_table(spark, model, topic, args.output, args.start)


@_register_command(
    "--topic", "--output", "--start", "--model", *_KAFKA_OPTIONS, *_STREAM_OPTIONS
)
def serve_releases(spark: SparkSession, args: Namespace) -> StreamJob:
    """Score messages into a table using the model active at message time, loading new versions."""
    store = _store(spark, args.model)
    topic = _open_topic(args, args.topic)
    return serving.serve_across_releases(spark, store, topic, args.output, args.start)


@_register_command("--topic", "--output", *_KAFKA_OPTIONS, *_STREAM_OPTIONS)
def land(spark: SparkSession, args: Namespace) -> StreamJob:
    """Write a topic's decoded messages to OUTPUT/table."""
    return land_results(spark, _open_topic(args, args.topic), args.output)


@_register_command(
    "--input", "--output", "--lines-per-batch", *_MODEL_OPTIONS, *_STREAM_OPTIONS
)
def replay(spark: SparkSession, args: Namespace) -> StreamJob:
    """Classify stored feed lines as a rate-limited stream."""
    lines = open_feed(spark, args.input, numbered=True)
    return replay_lines(
        lines, _load_model(spark, args), args.lines_per_batch, args.output
    )


@_register_command("--topic", "--output", *_MODEL_OPTIONS, *_KAFKA_OPTIONS)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore an entire topic, and merge the changed predictions into a table."""
    messages = _open_topic(args, args.topic).read(spark)
    merge_predictions(
        open_prediction_table(spark, args.output), messages, _load_model(spark, args)
    )


@_register_command(
    "--topic", "--output", *_MODEL_OPTIONS, *_KAFKA_OPTIONS, *_STREAM_OPTIONS
)
def watch_classes(spark: SparkSession, args: Namespace) -> StreamJob:
    """Track hourly counts of predicted classes on the input topic."""
    model = _load_model(spark, args)
    return monitors.count_classes(
        _read_topic_stream(spark, args, args.topic), model, args.output
    )


@_register_command(
    "--topic", "--output", *_MODEL_OPTIONS, *_KAFKA_OPTIONS, *_STREAM_OPTIONS
)
def watch_drift(spark: SparkSession, args: Namespace) -> StreamJob:
    """Track daily statistics of the input topic's readings to monitor drift."""
    normalizer = _load_model(spark, args).normalizer
    return monitors.track_input_drift(
        _read_topic_stream(spark, args, args.topic), normalizer, args.output
    )


@_register_command("--topic", "--output", *_KAFKA_OPTIONS, *_STREAM_OPTIONS)
def watch_abnormal(spark: SparkSession, args: Namespace) -> StreamJob:
    """Track the rate of abnormal predictions on the output topic."""
    return monitors.track_abnormal_rate(
        _read_topic_stream(spark, args, args.topic), args.output
    )


@_register_command("--topic", "--output", *_KAFKA_OPTIONS, *_STREAM_OPTIONS)
def watch_lateness(spark: SparkSession, args: Namespace) -> StreamJob:
    """Flag late-arriving messages on a topic."""
    return flag_late_messages(_read_topic_stream(spark, args, args.topic), args.output)


@_register_command(*_TOPIC_OPTIONS, "--output", *_KAFKA_OPTIONS, *_STREAM_OPTIONS)
def watch_answers(spark: SparkSession, args: Namespace) -> StreamJob:
    """Track which input messages received a prediction on time."""
    streams = (
        _read_topic_stream(spark, args, name)
        for name in (args.input_topic, args.output_topic)
    )
    return match_results(*streams, args.output)


@_register_command("--input", "--output", *_MODEL_OPTIONS, *_STREAM_OPTIONS)
def watch_windows(spark: SparkSession, args: Namespace) -> StreamJob:
    """Classify each window of individual readings once it is complete."""
    steps = stream_table(spark, args.input, "series_steps")
    return readings.classify_windows(steps, _load_model(spark, args), args.output)


@_register_command("--input", "--output", *_MODEL_OPTIONS, *_STREAM_OPTIONS)
def watch_series(spark: SparkSession, args: Namespace) -> StreamJob:
    """Track the current class of each series from a stream of individual readings."""
    steps = stream_table(spark, args.input, "series_steps")
    return readings.track_series_status(steps, _load_model(spark, args), args.output)


@_register_command("--input", "--output", *_STREAM_OPTIONS)
def watch_files(spark: SparkSession, args: Namespace) -> StreamJob:
    """Ingest feature and label files into an examples table as they arrive."""
    return import_arriving_files(stream_file_tables(spark, args.input), args.output)


@_register_command("--input", "--output", *_MODEL_OPTIONS, *_STREAM_OPTIONS)
def watch_accuracy(spark: SparkSession, args: Namespace) -> StreamJob:
    """Score incoming feature files, and update daily accuracy as their labels arrive."""
    files = stream_file_tables(spark, args.input)
    return track_live_accuracy(files, _load_model(spark, args), args.output)


@_register_command("--input", "--model", "--state", *_STREAM_OPTIONS)
def learn(spark: SparkSession, args: Namespace) -> StreamJob:
    """Train the current model online on the output of 'watch-files', saving new versions."""
    examples = read_example_stream(spark, args.input, TRAIN)
    return train_online(examples, FILE_ORDER, _store(spark, args.model), args.state)


@_register_command("table")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Fully compact a keyed table to speed up reads. Its writer must be stopped first."""
    KeyedTable.open(spark, args.table).compact()


@_register_command("name", "--input", "--save-to")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder."""
    result = all_queries()[args.name](spark, args.input)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(50)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser("chartwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in _COMMANDS.items():
        name = func.__name__.replace("_", "-")
        help_text = func.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=func)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        job = args.command(SparkSession.getActiveSession() or build_session(), args)
        if job and args.drain:
            job.drain(args.interval)
        elif job:
            job.start(args.interval or "0 seconds").awaitTermination()
    except (OSError, NoUsableModel, NoExamples, publishing.DeliveryError) as error:
        log.error("%s", error)
        return 1
    except KeyboardInterrupt:
        log.info("interrupted; run the same command again to continue")
        return 130
    return 0


def _settings(args: Namespace) -> Settings:
    return Settings(args.units, args.learning_rate, replica_size=args.replica_size)


def _files(spark: SparkSession, args: Namespace) -> NumberedFiles:
    return open_numbered_files(spark, args.input).within(dict(args.range))


def _load_examples(
    spark: SparkSession, args: Namespace, import_dir: str | None = None
) -> tuple[DataFrame, Sequence[str]]:
    """Return a stored dataset and its key columns. Numbered files are imported first."""
    if not Folder(spark, f"{args.input}/series").exists():
        return (
            import_examples(_files(spark, args), import_dir or create_temp_dir(spark)),
            FILE_ORDER,
        )
    examples = spark.read.parquet(f"{args.input}/series")
    is_prepared = "split_idx" in examples.columns
    key_cols, index_col = (
        (LINE_KEY, "split_idx") if is_prepared else (FILE_ORDER, "file_no")
    )
    return filter_by_index_ranges(examples, index_col, dict(args.range)), key_cols


def _store(spark: SparkSession, path: str) -> ModelStore:
    training_store = models.ModelDirectory(spark, path).store
    return (
        training_store
        if Folder(spark, training_store.path).exists()
        else ModelStore(spark, path)
    )


def _load_model(spark: SparkSession, args: Namespace) -> Classifier:
    return _store(spark, args.model).load(args.model_id)


def _open_topic(args: Namespace, name: str) -> Topic:
    return open_topic(args.servers, name, dict(args.topic_option))


def _read_topic_stream(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return _open_topic(args, name).follow(spark, checkpoint_path(args.output))
