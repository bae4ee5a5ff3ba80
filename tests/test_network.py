"""The arithmetic inside tasks, against the textbook equations."""

import tracemalloc

import numpy as np
import pytest

from chartwatch.model import network
from chartwatch.model.classifier import Classifier, Normalizer
from chartwatch.model.descent import (
    Settings,
    init_optimizer_state,
    nadam_step,
    run_epoch,
    state_weights,
)
from tests import plain

WEIGHTS = np.random.default_rng(0).normal(0, 0.4, 546)


def make_batch(n_series: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    return random.normal(size=(n_series, 60)), random.integers(0, 6, n_series)


def gradient(weights, series, labels) -> np.ndarray:
    shares = np.full((1, len(labels)), 1 / len(labels))
    backpropagate = network.Backpropagation(10, (1, *series.shape))
    return backpropagate(weights[None], series[None], labels[None], shares)[0][0]


def test_series_of_any_length_end_at_their_own_last_step():
    random = np.random.default_rng(1)
    lengths = np.append(random.integers(1, 9, 1100), 700)
    values = random.normal(size=lengths.sum())
    expected = [
        plain.predict_probabilities(WEIGHTS, x)
        for x in np.split(values, lengths.cumsum()[:-1])
    ]
    np.testing.assert_allclose(
        np.exp(network.forward(WEIGHTS, values, lengths)), expected, 1e-11
    )


def test_a_step_never_depends_on_later_ones():
    values = np.random.default_rng(2).normal(size=12)
    prefixes = [values[:n] for n in range(1, 6)] + [values[5:n] for n in range(6, 13)]
    scores = np.exp(network.forward(WEIGHTS, values, np.array([5, 7]), every_step=True))
    np.testing.assert_allclose(
        scores, [plain.predict_probabilities(WEIGHTS, x) for x in prefixes], 1e-11
    )


def test_the_largest_spikes_give_finite_scores():
    model = Classifier(Normalizer(30.0, 1e-5), WEIGHTS)
    scores = model.log_probabilities(np.array([1.7e308, -1.7e308, 0.0]), np.array([3]))
    assert np.exp(scores).sum() == pytest.approx(1)


def test_every_partial_derivative_is_exact():
    series, labels = make_batch(2)
    expected = [
        plain.slope(WEIGHTS, unit, list(zip(series, labels))) for unit in np.eye(546)
    ]
    np.testing.assert_allclose(gradient(WEIGHTS, series, labels), expected, 1e-8, 1e-14)


def test_nadam_follows_its_equations():
    state = init_optimizer_state(WEIGHTS)
    weights = WEIGHTS
    m = 0
    v = 0
    for k, raw in enumerate(np.random.default_rng(3).normal(size=(5, 546)), 1):
        nadam_step(state, raw, Settings(learning_rate=0.001))
        g = raw.clip(-0.5, 0.5)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
        ahead = (0.9 * m + 0.1 * g) / (1 - 0.9**k)
        weights = weights - 0.001 * ahead / (np.sqrt(v / (1 - 0.999**k)) + 1e-8)
    np.testing.assert_allclose(state_weights(state), weights, 1e-12, 1e-15)


def test_an_epoch_is_a_loop_over_mini_batches_of_ten():
    (series, labels), state = make_batch(33), init_optimizer_state(WEIGHTS)
    (epoch,) = run_epoch([state], [series], [labels], Settings())
    for first, logged in zip(range(0, 33, 10), epoch.losses, strict=True):
        x = series[first : first + 10]
        y = labels[first : first + 10]
        assert logged == pytest.approx(plain.mean_loss(state[:546], zip(x, y)), 1e-4)
        nadam_step(state, gradient(state_weights(state), x, y), Settings())
    np.testing.assert_allclose(epoch.state, state, atol=1e-4)


def test_scoring_does_not_clip_large_readings():
    weights = np.where(np.arange(546) < 40, WEIGHTS * 1e-40, WEIGHTS)
    model = Classifier(Normalizer(0.0, 1.0), weights)
    scores = model.log_probabilities(np.array([1e40]), np.array([1]))
    np.testing.assert_allclose(
        np.exp(scores[0]), plain.predict_probabilities(WEIGHTS, [1.0]), 1e-11
    )


def test_runs_in_lock_step_equal_runs_alone_bit_for_bit():
    sizes = 7, 45, 20, 0, 1234, 45, 1, 405, *range(21, 32)
    series, labels = zip(*(make_batch(size, size) for size in sizes))
    starts = [
        init_optimizer_state(network.initial_weights(10, seed))
        for seed in range(len(sizes))
    ]
    for k, together in enumerate(run_epoch(starts, series, labels, Settings())):
        (alone,) = run_epoch([starts[k]], [series[k]], [labels[k]], Settings())
        np.testing.assert_array_equal(together.state, alone.state)


@pytest.mark.parametrize("n_units", [5, 20])
def test_many_replicas_equal_runs_alone_at_any_layer_size(n_units):
    series, labels = zip(*(make_batch(size, size) for size in range(1, 71)))
    start = init_optimizer_state(network.initial_weights(n_units, 0))
    settings = Settings(n_units)
    for k, together in enumerate(run_epoch([start] * 70, series, labels, settings)):
        (alone,) = run_epoch([start], [series[k]], [labels[k]], settings)
        np.testing.assert_array_equal(together.state, alone.state)


def test_a_backward_pass_needs_little_memory_and_leaves_nothing_behind():
    series, labels = map(np.stack, zip(*(make_batch(10, seed) for seed in range(16))))
    weights = np.stack([network.initial_weights(20, seed) for seed in range(16)])
    work = weights, series, labels, np.full(labels.shape, 0.1)
    backpropagate = network.Backpropagation(20, series.shape, np.float32)
    tracemalloc.start()
    first, _ = backpropagate(*work)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2_000_000
    np.testing.assert_array_equal(backpropagate(*work)[0], first)


def test_layer_size_follows_from_the_weights():
    assert network.weight_count(10) == len(network.initial_weights(10, 123)) == 546
    assert [network.unit_count(network.weight_count(n)) for n in (1, 5, 20)] == [
        1,
        5,
        20,
    ]
    with pytest.raises(ValueError):
        network.unit_count(400)
