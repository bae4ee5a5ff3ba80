"""Tests for training: numerical correctness, held-out accuracy and bitwise reproducibility."""

import heapq
from itertools import batched

import numpy as np
import pytest

from chartwatch.domain import CLASS_NAMES
from chartwatch.model.descent import (
    Settings,
    init_optimizer_state,
    nadam_step,
    run_epoch,
    state_weights,
)
from chartwatch.operators.examples import FILE_ORDER
from chartwatch.operators.ordering import shuffle_rows
from chartwatch.plans import models
from chartwatch.queries import sql_parts as sql
from chartwatch.queries import training
from chartwatch.queries.inputs import examples, load_numbered_files, saved_models
from chartwatch.sources.model_store import ModelStore
from chartwatch.sources.tables import create_small_df
from chartwatch.training.estimator import SeriesClassifier, SeriesClassifierModel
from chartwatch.training.fitting import initialize_run
from chartwatch.training.gradient import compute_gradient
from chartwatch.training.per_group import count_correct_per_group, fit_per_group
from chartwatch.training.runs import Run, train, train_epoch
from chartwatch.training.selection import cross_validate_folds
from chartwatch.training.shards import (
    MAX_SHARD_EXAMPLES,
    NoExamples,
    Shards,
    plan_shards,
    replicas_per_shard,
)
from chartwatch.training.summation import FAN_IN, tree_reduce_parts
from tests import made_up, plain
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.test_network import gradient

SCHEMA = (
    "dataset_id BIGINT, split STRING, file_no BIGINT, label INT, series_text STRING"
)


def make_examples(dataset_id: int, split: str, file_numbers: range) -> list[tuple]:
    return [(dataset_id, split, n, n % 6, made_up.text(n % 6, n)) for n in file_numbers]


def read_stored_examples(data_dir: str, condition: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir,
        f"WITH {sql.EXAMPLES} SELECT series, label FROM examples WHERE {condition}",
    )


@pytest.fixture(scope="module")
def history(spark, medium_dir):
    return sorted(training.training_history(spark, medium_dir).collect())


def test_shard_size_is_bounded_and_shrinks_with_more_cores():
    assert [replicas_per_shard(860_000, 500, cores) for cores in (8, 100, 4000)] == [
        64,
        32,
        1,
    ]
    assert replicas_per_shard(2 * 10**11, 500, 8) * 500 <= MAX_SHARD_EXAMPLES
    assert replicas_per_shard(0, 500, 8) == replicas_per_shard(10**9, 10**6, 8) == 1


def test_model_is_independent_of_shard_count(spark):
    examples_df = create_small_df(spark, make_examples(1, "train", range(705)), SCHEMA)
    settings = Settings(replica_size=10)
    shardings = [
        Shards.deal(examples_df, FILE_ORDER, 10, cores) for cores in (1, 5, 1000)
    ]
    assert [shards.count for shards in shardings] == [1, 5, 71]
    states = [
        train(shards, [initialize_run(shards, settings)], 2)[0].state
        for shards in shardings
    ]
    assert len({state.tobytes() for state in states}) == 1


def max_core_load(task_sizes: list[int], cores: int) -> int:
    loads = [0] * cores
    for task_size in task_sizes:
        heapq.heapreplace(loads, loads[0] + task_size)
    return max(loads)


def make_short_series(spark, n_examples: int):
    series_expr = "concat_ws(',', sin(id), cos(id)) AS series_text"
    return spark.range(n_examples).selectExpr("id", "int(id % 6) AS label", series_expr)


@pytest.mark.parametrize("cores", [1, 8, 12, 100])
def test_planned_shards_are_aligned_and_load_balanced(cores):
    for n_examples in (
        1,
        499,
        86_000,
        384_001,
        860_000,
        5_160_000,
        *range(7, 10**6, 9973),
    ):
        sizes = np.repeat(*zip(*plan_shards(n_examples, 500, cores)))
        offsets = np.cumsum(sizes) - sizes
        assert offsets[-1] * 500 < n_examples <= sizes.sum() * 500
        assert set(sizes) <= {1, 2, 4, 8, 16, 32, 64} and not (offsets % sizes).any()
        assert max_core_load(sizes, cores) < n_examples / 500 / cores + 16


def test_last_task_wave_does_not_leave_cores_idle(spark):
    shards = Shards.deal(make_short_series(spark, 110_000), ["id"], cores=3)
    tasks = shards.rows.selectExpr(
        "spark_partition_id()", "length(labels) DIV 4"
    ).collect()
    partition_ids, sizes = zip(*sorted(tasks))
    assert partition_ids == tuple(range(shards.count)) and sum(sizes) == 110_000
    assert max_core_load(sizes, 3) <= 1.05 * 110_000 / 3


def test_uneven_shards_produce_same_model(spark):
    examples_df = make_short_series(spark, 37_250)
    states = set()
    assert len(plan_shards(37_250, 500, 2)) == 2 and plan_shards(37_250, 500, 99) == [
        (1, 75)
    ]
    for cores in (1, 2, 99):
        shards = Shards.deal(examples_df, ["id"], cores=cores)
        states.add(train(shards, [initialize_run(shards)], 1)[0].state.tobytes())
    assert len(states) == 1


def test_uneven_shards_exceeding_fan_in_produce_same_sum(spark):
    examples_df = make_short_series(spark, 270_250)
    few_shards, many_shards = (
        Shards.deal(examples_df, ["id"], cores=cores) for cores in (4, 60)
    )
    assert (
        few_shards.count <= FAN_IN < many_shards.count
        and len(plan_shards(270_250, 500, 60)) == 2
    )
    sums = [
        shards.total(
            lambda replicas: [[replica.series[:100].ravel() for replica in replicas]]
        )
        for shards in (few_shards, many_shards)
    ]
    np.testing.assert_array_equal(*sums)


def test_tree_reduce_is_independent_of_partitioning(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(50, 3))
        * 10.0 ** np.arange(-25, 25)[:, None]
    )
    parts_df = create_small_df(
        spark, list(enumerate(vectors)), "part BIGINT, vector ARRAY<DOUBLE>"
    )
    sums = [
        tree_reduce_parts(parts_df.repartition(n), [], 50, fan_in=4).collect()
        for n in (1, 7)
    ]
    assert sums[0] == sums[1] and len(sums[0]) == 1
    np.testing.assert_allclose(sums[0][0].vector, vectors.sum(axis=0))


def test_gradient_matches_reference_with_few_and_many_shards(spark, odd_dir, model):
    train_examples = read_stored_examples(odd_dir, "split = 'train'")
    normalizer = model.normalizer
    _, actual, clipped = np.array(
        sorted(training.loss_gradient(spark, odd_dir).collect())
    ).T
    for direction in np.random.default_rng(0).normal(size=(3, 546)):
        expected = plain.slope(
            model.weights, direction, train_examples, normalizer.mean, normalizer.std
        )
        assert actual @ direction == pytest.approx(expected, 1e-9)
    np.testing.assert_array_equal(clipped, actual.clip(-0.5, 0.5))
    many_shards = Shards.deal(
        examples(spark, odd_dir, "train"), FILE_ORDER, replica_size=1, cores=FAN_IN
    )
    np.testing.assert_allclose(
        compute_gradient(many_shards, model).gradient, actual, 1e-9, 1e-14
    )


def test_epoch_state_is_weighted_mean_of_replica_states(spark, model):
    examples_df = create_small_df(spark, make_examples(1, "train", range(703)), SCHEMA)
    settings = Settings(replica_size=300)
    initial_run = Run.continuing(model, settings)
    expected = 0
    for replica in batched(
        shuffle_rows(examples_df, FILE_ORDER, None).orderBy("position").collect(), 300
    ):
        series, labels = zip(
            *((row.series_text.split(","), row.label) for row in replica)
        )
        series = model.normalizer.apply(np.array(series, float))
        (epoch_result,) = run_epoch(
            [initial_run.state], [series], [np.array(labels)], settings
        )
        expected += len(labels) / 703 * epoch_result.state
    (averaged_run,) = train_epoch(
        Shards.deal(examples_df, FILE_ORDER, 300), [initial_run]
    )
    np.testing.assert_allclose(averaged_run.state, expected, 1e-9, 1e-15)
    assert averaged_run.iteration == 30


def test_full_batch_descent_matches_local_loop(spark, odd_dir, model):
    series, labels = map(
        np.array, zip(*read_stored_examples(odd_dir, "split = 'train'"))
    )
    series, state, expected = (
        model.normalizer.apply(series),
        init_optimizer_state(model.weights),
        [],
    )
    for step in range(11):
        probs = np.array(
            [plain.predict_probabilities(state_weights(state), x) for x in series]
        )
        loss = -np.log(probs[range(len(probs)), labels]).mean()
        expected.append((step, loss, (probs.argmax(axis=1) == labels).mean()))
        nadam_step(
            state,
            gradient(state_weights(state), series, labels),
            Settings(learning_rate=0.001),
        )
    assert_same_rows(training.full_batch_descent(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("tables", "floor"), [("medium_dir", 0.75), ("large_dir", 0.85)]
)
def test_trained_classifier_is_accurate_on_test_split(spark, request, tables, floor):
    data_dir = request.getfixturevalue(tables)
    rows = training.train_classifier(spark, data_dir).collect()
    assert len(rows) == len(read_stored_examples(data_dir, "split = 'test'"))
    assert np.mean([row.label == row.prediction for row in rows]) >= floor


def test_training_loss_decreases(history, medium_dir):
    split_sizes = tuple(
        len(read_stored_examples(medium_dir, f"split = '{s}'"))
        for s in ("train", "validate")
    )
    assert [row[:3] for row in history] == [
        (epoch, *split_sizes) for epoch in range(1, 31)
    ]
    assert history[-1].train_loss < history[0].train_loss / 2
    assert history[-1].validate_accuracy >= 0.75


def test_validation_report_matches_training_history(spark, history, medium_dir):
    report = training.epoch_validation_report(spark, medium_dir).collect()
    assert len(report) == 210
    for epoch_metrics in history:
        rows_by_class = {
            row.class_name: row for row in report if row.epoch == epoch_metrics.epoch
        }
        macro, class_rows = rows_by_class["macro"], [
            rows_by_class[name] for name in CLASS_NAMES
        ]
        assert macro.support == macro.n_predicted == epoch_metrics.n_validate
        assert macro.n_correct / macro.support == epoch_metrics.validate_accuracy
        for _, _, support, n_predicted, n_correct, *scores in class_rows:
            denominators = n_predicted, support, (support + n_predicted) / 2
            assert scores == [
                n_correct / denom if denom else None for denom in denominators
            ]
        metrics = np.array([row[2:] for row in class_rows], float)
        assert macro[2:] == pytest.approx(
            [*metrics[:, :3].sum(0), *np.nanmean(metrics[:, 3:], 0)]
        )


def test_training_jobs_are_accurate_on_large_dataset(spark, large_dir):
    def compute_metric(query, metric_expr: str, condition: str = "true") -> float:
        return (
            query(spark, large_dir).where(condition).selectExpr(metric_expr).first()[0]
        )

    is_correct = f"int(class_name = array{CLASS_NAMES}[label])"
    assert len(read_stored_examples(large_dir, "split = 'train'")) >= 5000
    assert (
        compute_metric(training.training_history, "validate_accuracy", "epoch = 30")
        >= 0.8
    )
    assert compute_metric(training.cross_validate, "avg(accuracy)") >= 0.8
    assert (
        compute_metric(training.tune_hyperparameters, "validate_accuracy", "is_best")
        >= 0.8
    )
    assert compute_metric(training.prepare_train_serve, f"avg({is_correct})") >= 0.8
    pooled_accuracy = "sum(n_correct) / sum(n_test)"
    assert (
        compute_metric(training.train_per_dataset, pooled_accuracy, "n_train >= 400")
        >= 0.8
    )


def test_resumed_run_matches_uninterrupted_run(spark, history, medium_dir):
    resumed = sorted(training.resume_training(spark, medium_dir).collect())
    assert [row.run_no for row in resumed] == [1] * 4 + [2] * 6
    assert [row.train_loss for row in resumed] == [
        row.train_loss for row in history[:10]
    ]


def test_loss_is_logged_every_twenty_iterations(spark, small_dir):
    steps_per_epoch = -(-len(read_stored_examples(small_dir, "split = 'train'")) // 10)
    log = sorted(training.training_loss_log(spark, small_dir).collect())
    assert [row[:2] for row in log] == [
        (n, n // steps_per_epoch + 1) for n in range(0, 30 * steps_per_epoch, 20)
    ]
    assert log[-1].loss < log[0].loss


def test_model_depends_only_on_training_examples(spark, tmp_path, configure):
    def train_model(dir_name, examples_df):
        model_dir = models.ModelDirectory(spark, str(tmp_path / dir_name))
        return model_dir.train(
            examples_df, FILE_ORDER, epochs=2, measure_train_loss=True
        )

    train_rows = make_examples(1, "train", range(900))
    validation_rows = make_examples(1, "validate", range(900, 930))
    first_model, _ = train_model("first", create_small_df(spark, train_rows, SCHEMA))
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    second_model, journal = train_model(
        "second",
        create_small_df(spark, validation_rows + train_rows[::-1], SCHEMA).repartition(
            5
        ),
    )
    assert first_model.normalizer == second_model.normalizer
    np.testing.assert_array_equal(first_model.weights, second_model.weights)

    pairs = [
        (made_up.make_control_chart(label, n), label)
        for _, _, n, label, _ in validation_rows
    ]
    loss = plain.mean_loss(
        second_model.weights,
        pairs,
        second_model.normalizer.mean,
        second_model.normalizer.std,
    )
    last_epoch = journal.epochs(2).first()
    macro = (
        journal.validation_report().where("epoch = 2 AND class_name = 'macro'").first()
    )
    assert (last_epoch.validate_loss, last_epoch.validate_accuracy) == pytest.approx(
        (loss, macro.n_correct / macro.support), 1e-9
    )


def test_retraining_adds_version_only_when_inputs_change(spark, tmp_path):
    def train_model(n_examples, epochs):
        examples_df = create_small_df(
            spark, make_examples(1, "train", range(n_examples)), SCHEMA
        )
        return models.ModelDirectory(spark, str(tmp_path)).train(
            examples_df, FILE_ORDER, epochs=epochs
        )[0]

    trained_models = [
        train_model(*args) for args in ((30, 1), (30, 1), (31, 1), (30, 2), (30, 1))
    ]
    assert [model.model_id for model in trained_models] == [1, 1, 2, 3, 4]
    np.testing.assert_array_equal(trained_models[0].weights, trained_models[-1].weights)


def test_fine_tuning_reduces_test_loss(spark, medium_dir):
    losses_df = training.fine_tune_model(spark, medium_dir)
    old_loss, new_loss = losses_df.selectExpr("avg(old_loss)", "avg(new_loss)").first()
    assert new_loss < 0.9 * old_loss


def test_fine_tuning_on_empty_input_preserves_weights(spark, model, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save(model)
    _, tuned_model = models.fine_tune(
        create_small_df(spark, [], SCHEMA), FILE_ORDER, store, epochs=1
    )
    np.testing.assert_array_equal(tuned_model.weights, model.weights)


def test_tuning_selects_first_trial_with_highest_accuracy(spark, medium_dir):
    trials = sorted(training.tune_hyperparameters(spark, medium_dir).collect())
    assert [row[1:3] for row in trials] == [
        (n_units, learning_rate)
        for n_units in (5, 10, 20)
        for learning_rate in (0.001, 0.01)
    ]
    best = max(trials, key=lambda row: row.validate_accuracy)
    assert [row for row in trials if row.is_best] == [
        best
    ] and best.validate_accuracy >= 0.7


def test_best_model_is_saved_for_serving(spark, odd_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    examples_df = examples(spark, odd_dir)
    trials_df = models.tune(
        examples_df, FILE_ORDER, store, [Settings(3), Settings(4)], epochs=1
    )
    assert store.load().n_units == trials_df.where("is_best").first().n_units
    files = load_numbered_files(spark, odd_dir)
    candidate_store = saved_models(spark, odd_dir)
    best = (
        models.promote_best_model(files, candidate_store, store)
        .where("model_rank = 1")
        .first()
    )
    np.testing.assert_array_equal(
        store.load().weights, candidate_store.load(best.model_id).weights
    )


def test_cross_validation_fits_on_remaining_folds(spark, medium_dir):
    folds = sorted(training.cross_validate(spark, medium_dir).collect())
    n_examples = len(read_stored_examples(medium_dir, "split != 'test'"))
    assert [row.fold for row in folds] == list(range(5))
    for row in folds:
        train_series = np.array(
            [
                x
                for x, _ in read_stored_examples(
                    medium_dir, f"split != 'test' AND file_no % 5 != {row.fold}"
                )
            ]
        )
        assert row[1:5] == pytest.approx(
            (
                len(train_series),
                n_examples - len(train_series),
                train_series.mean(),
                train_series.std(),
            ),
            1e-11,
        )
    assert np.mean([row.accuracy for row in folds]) >= 0.7


def test_cross_validation_does_not_leak_held_out_fold(spark):
    examples_df = create_small_df(
        spark, make_examples(1, "train", range(240)), SCHEMA
    ).where("label < 2")
    folds_df = cross_validate_folds(
        Shards.deal(examples_df.selectExpr("*", "label AS fold"), FILE_ORDER), 3
    )
    expected = [(40, 40, 0.0), (40, 40, 0.0), (80, 0, None)]
    assert_same_rows(folds_df.select("n_fit", "n_held_out", "accuracy"), expected)


def test_one_model_is_saved_per_dataset(spark, medium_dir, tmp_path):
    rows = models.train_each_dataset(
        examples(spark, medium_dir), f"{tmp_path}/store"
    ).collect()
    for row in rows:
        train_series = np.array(
            [
                x
                for x, _ in read_stored_examples(
                    medium_dir, f"split = 'train' AND dataset_id = {row.dataset_id}"
                )
            ]
        )
        assert (row.n_train, row.norm_mean, row.norm_std) == pytest.approx(
            (len(train_series), train_series.mean(), train_series.std()), 1e-11
        )
        saved_model = ModelStore(spark, f"{tmp_path}/store").load(row.dataset_id)
        assert saved_model.normalizer.mean == row.norm_mean
    assert_same_rows(training.train_per_dataset(spark, medium_dir), rows)
    largest = max(rows, key=lambda row: row.n_train)
    test_examples = read_stored_examples(
        medium_dir, f"split = 'test' AND dataset_id = {largest.dataset_id}"
    )
    assert largest.n_test == len(test_examples)
    assert largest.n_correct >= 0.7 * largest.n_test


def test_per_group_training_matches_standalone_regardless_of_partitioning(
    spark, configure
):
    settings = Settings(replica_size=300)

    def fit(rows, part_replicas=1):
        examples_df = create_small_df(spark, rows, SCHEMA)
        return fit_per_group(
            examples_df, "dataset_id", "file_no", settings, 6, part_replicas
        )

    large_group = make_examples(1, "train", range(890))
    small_group = make_examples(2, "train", range(50))
    models_df = fit(
        large_group
        + small_group
        + make_examples(3, "train", range(400))
        + make_examples(4, "train", range(1))
    ).cache()
    weights = {row.dataset_id: row.weights for row in models_df.collect()}
    assert len(weights) == 4
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for row in fit(small_group + large_group[::-1], part_replicas=4).collect():
        assert row.weights == weights[row.dataset_id]
    shards = Shards.deal(create_small_df(spark, large_group, SCHEMA), FILE_ORDER, 300)
    assert (
        train(shards, [initialize_run(shards, settings)], 6)[0].model.weights.tolist()
        == weights[1]
    )
    test_df = create_small_df(
        spark, make_examples(1, "test", range(1990, 2110)), SCHEMA
    )
    ((_, n_examples, n_correct),) = count_correct_per_group(
        test_df, models_df, "dataset_id", "file_no"
    ).collect()
    assert n_examples == 120 and n_correct >= 70


def test_end_to_end_workflow_predicts_all_test_rows_with_sufficient_accuracy(
    spark, medium_dir
):
    rows = training.prepare_train_serve(spark, medium_dir).collect()
    assert [(len(rows),)] == fetch_sql_rows(
        medium_dir, f"WITH {sql.LINES} SELECT count(*) FROM accepted"
    )
    assert all((row.class_name is None) == (row.split != "test") for row in rows)
    is_correct = [
        CLASS_NAMES[row.label] == row.class_name for row in rows if row.class_name
    ]
    assert np.mean(is_correct) >= 0.7


@pytest.mark.parametrize(
    "job",
    [
        training.train_classifier,
        training.resume_training,
        training.tune_hyperparameters,
    ],
)
def test_training_raises_on_empty_input(spark, empty_dir, job):
    with pytest.raises(NoExamples):
        job(spark, empty_dir)


def test_reports_are_empty_without_examples(spark, empty_dir):
    for job in (
        training.loss_gradient,
        training.full_batch_descent,
        training.train_per_dataset,
    ):
        assert job(spark, empty_dir).isEmpty()
    assert_same_rows(
        training.cross_validate(spark, empty_dir),
        [(k, 0, 0, None, None, None) for k in range(5)],
    )


def test_history_metrics_are_null_for_empty_splits(spark, empty_dir):
    expected = [(epoch, 0, 0, None, None, None) for epoch in range(1, 31)]
    assert_same_rows(training.training_history(spark, empty_dir), expected)


def test_resuming_with_different_examples_raises(spark, tmp_path):
    examples_df = create_small_df(spark, make_examples(1, "train", range(12)), SCHEMA)
    models.record_learning_curve(examples_df, FILE_ORDER, str(tmp_path), epochs=1)
    with pytest.raises(ValueError, match="other examples"):
        models.record_learning_curve(
            examples_df.where("file_no > 0"), FILE_ORDER, str(tmp_path), epochs=2
        )


def test_estimator_fits_saves_and_transforms(spark, tmp_path):
    rows = [
        (n, n % 2 * 2.0, made_up.make_control_chart(n % 2 * 2, n)) for n in range(200)
    ] + [(200, 1.0, [1.0])]
    examples_df = create_small_df(
        spark, rows, "id INT, label DOUBLE, features ARRAY<DOUBLE>"
    )
    fitted_model = SeriesClassifier(
        keyCols=["id"], maxIter=4, predictionCol="guess"
    ).fit(examples_df.where("id >= 50"))
    fitted_model.save(f"{tmp_path}/stage")
    predictions_df = SeriesClassifierModel.load(f"{tmp_path}/stage").transform(
        examples_df
    )
    assert predictions_df.columns == ["id", "label", "features", "probability", "guess"]
    assert predictions_df.where("id < 50 AND guess = label").count() >= 45
    assert predictions_df.where("id = 200").first().guess is None
