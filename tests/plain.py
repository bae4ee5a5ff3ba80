"""Row-at-a-time Python reference implementations used to verify the Spark jobs."""

import math
import re

import numpy as np

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def check(
    text: str | None, separator: str, length: int | None = 60
) -> tuple[str, int, str | None]:
    """Validate a series string and return its status, field count and wire-format text."""
    body = (text or "").strip(" \t\r\n")
    body = body.rstrip(",") if separator == "," else body
    if not body:
        return "empty", 0, None
    fields = [
        field.strip(" \t\r\n")
        for field in re.split(" +" if separator == " " else separator, body)
    ]
    if not all(
        _NUMBER_PATTERN.fullmatch(field) and math.isfinite(float(field))
        for field in fields
    ):
        return "bad_number", len(fields), None
    if length and len(fields) != length:
        return "bad_length", len(fields), None
    return "valid", len(fields), ",".join(fields)


def predict_probabilities(
    weights, series, mean: float = 0.0, std: float = 1.0
) -> np.ndarray:
    """Compute class probabilities for the 10-unit network using the standard LSTM equations."""
    w = np.asarray(weights)
    hidden, cell = np.zeros(10), np.zeros(10)
    for reading in series:
        z = (
            (reading - mean) / std * w[:40]
            + hidden @ w[40:440].reshape(10, 40)
            + w[440:480]
        )
        gates = 1 / (1 + np.exp(-z))
        cell = gates[10:20] * cell + gates[:10] * np.tanh(z[20:30])
        hidden = gates[30:] * np.tanh(cell)
    exp_logits = np.exp(hidden @ w[480:540].reshape(10, 6) + w[540:])
    return exp_logits / exp_logits.sum()


def mean_loss(weights, examples, mean: float = 0.0, std: float = 1.0):
    """Return the mean cross-entropy over (series, label) pairs. Supports complex weights."""
    return np.mean(
        [-np.log(predict_probabilities(weights, x, mean, std)[y]) for x, y in examples]
    )


def slope(weights, direction, examples, mean: float = 0.0, std: float = 1.0) -> float:
    """Return the exact directional derivative of `mean_loss` using the complex-step method."""
    return mean_loss(weights + 1e-30j * direction, examples, mean, std).imag / 1e-30
