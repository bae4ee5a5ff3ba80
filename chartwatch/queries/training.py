"""Training jobs. Their results are reproducible but have no SQL reference query."""

from pyspark.sql import DataFrame, SparkSession

from chartwatch.domain import TEST, TRAIN, VALIDATE
from chartwatch.model.descent import Settings
from chartwatch.operators.examples import EXAMPLE_KEY, FILE_ORDER, IndexRanges
from chartwatch.operators.metrics import with_row_metrics
from chartwatch.operators.scoring import score
from chartwatch.plans.datasets import import_examples
from chartwatch.plans.models import (
    ModelDirectory,
    train_full_batch,
    fine_tune,
    record_learning_curve,
    train_each_dataset,
    tune,
)
from chartwatch.plans.workflow import run_workflow
from chartwatch.queries.inputs import (
    read_corpus_tables,
    load_current_model,
    examples,
    create_temp_model_store,
)
from chartwatch.session import create_temp_dir
from chartwatch.sources.inputs import open_numbered_files
from chartwatch.sources.model_store import ModelStore
from chartwatch.sources.numbered_files import read_file_tables
from chartwatch.sources.tables import create_small_df
from chartwatch.training.gradient import compute_gradient
from chartwatch.training.selection import cross_validate_folds
from chartwatch.training.shards import Shards

N_FOLDS = 5


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the files, train and save a model, and return its predictions on the test split."""
    output_dir = create_temp_dir(spark)
    dataset = import_examples(
        read_file_tables(spark, data_dir), f"{output_dir}/dataset"
    )
    model_dir = ModelDirectory(spark, f"{output_dir}/model")
    model, _ = model_dir.train(dataset, FILE_ORDER)
    return model_dir.test(dataset, FILE_ORDER, model)


def prepare_train_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow; return all prepared lines, with served predictions for test lines."""
    return run_workflow(*read_corpus_tables(spark, data_dir), create_temp_dir(spark))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curve: training loss and validation metrics after each epoch."""
    labelled = examples(spark, data_dir, TRAIN, VALIDATE)
    training_log = record_learning_curve(labelled, FILE_ORDER, create_temp_dir(spark))
    return training_log.epochs().drop("run_no", "iteration")


def epoch_validation_report(
    spark: SparkSession, data_dir: str, ranges: IndexRanges | None = None
) -> DataFrame:
    """Report per-class and macro-averaged validation precision, recall and F1 for each epoch."""
    files = open_numbered_files(spark, data_dir).within(ranges or {})
    labelled = files.only(TRAIN, VALIDATE).examples()
    training_log = record_learning_curve(
        labelled, FILE_ORDER, create_temp_dir(spark), measure_train_loss=False
    )
    return training_log.validation_report()


def training_loss_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mini-batch loss at every 20th training iteration, averaged across replicas."""
    train_examples = examples(spark, data_dir, TRAIN)
    training_log = record_learning_curve(
        train_examples, FILE_ORDER, create_temp_dir(spark), measure_train_loss=False
    )
    return training_log.loss_log()


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for four epochs, resume up to epoch ten, and return both runs' per-epoch losses."""
    path = create_temp_dir(spark)
    train_examples = examples(spark, data_dir, TRAIN)
    for epochs in (4, 10):
        model_dir = ModelDirectory(spark, path)
        _, training_log = model_dir.train(
            train_examples, FILE_ORDER, epochs=epochs, measure_train_loss=True
        )
    return training_log.epochs().select("epoch", "run_no", "n_train", "train_loss")


def loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and clipped training loss gradient for each weight of the current model."""
    model = load_current_model(spark, data_dir)
    clip_value = Settings.gradient_clip
    result = compute_gradient(
        Shards.deal(examples(spark, data_dir, TRAIN), FILE_ORDER), model
    )
    gradient = result.gradient if result else []
    rows = [
        (weight_no, value, value.clip(-clip_value, clip_value))
        for weight_no, value in enumerate(gradient)
    ]
    return create_small_df(
        spark, rows, "weight_no INT, gradient DOUBLE, clipped DOUBLE"
    )


def full_batch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loss and accuracy over ten full-batch training updates of the current model."""
    store = _create_writable_store(spark, data_dir)
    return train_full_batch(examples(spark, data_dir, TRAIN), FILE_ORDER, store)


def fine_tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the current model and score the test split with both the old and new versions."""
    old_model, new_model = fine_tune(
        examples(spark, data_dir, TRAIN),
        FILE_ORDER,
        _create_writable_store(spark, data_dir),
    )
    test_df = examples(spark, data_dir, TEST).drop("split")
    for prefix, model in (("old", old_model), ("new", new_model)):
        result_exprs = f"prediction AS {prefix}_prediction", f"loss AS {prefix}_loss"
        test_df = with_row_metrics(score(test_df, model)).selectExpr(
            *test_df.columns, *result_exprs
        )
    return test_df.drop("series_text")


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six combinations of layer size and learning rate on the validation split."""
    return tune(
        examples(spark, data_dir, TRAIN, VALIDATE),
        FILE_ORDER,
        create_temp_model_store(spark),
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report five-fold accuracy on the train and validation splits, holding out the test split."""
    labelled = examples(spark, data_dir, TRAIN, VALIDATE)
    with_folds = labelled.selectExpr("*", f"file_no % {N_FOLDS} AS fold")
    return cross_validate_folds(Shards.deal(with_folds, EXAMPLE_KEY), N_FOLDS)


def train_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model per dataset, and count correct predictions on its own test split."""
    store_path = f"{create_temp_dir(spark)}/store"
    return train_each_dataset(examples(spark, data_dir, TRAIN, TEST), store_path)


def _create_writable_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Create a temporary store seeded with the current model, since ``data_dir`` is read-only."""
    model = load_current_model(spark, data_dir)
    store = create_temp_model_store(spark)
    store.save(model, model_id=model.model_id)
    return store
