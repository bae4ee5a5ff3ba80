"""Column expressions for labels, targets and class scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwatch.domain import CLASS_NAMES, DEFAULT_BLOCK_SIZE, N_CLASSES, SERIES_LENGTH
from chartwatch.functions.series import PADDING_CHARS
from chartwatch.model.classifier import PROBABILITY_FLOOR


def label_by_block(line_no: str, block_size: str | int = DEFAULT_BLOCK_SIZE) -> Column:
    """Derive the class label from a line number, or return null if it is outside every block.

    A null or non-positive block size falls back to the default.
    """
    block = f"({line_no}) DIV IF({block_size} > 0, {block_size}, {DEFAULT_BLOCK_SIZE})"
    return F.expr(f"IF({line_no} >= 0 AND {block} < {N_CLASSES}, int({block}), NULL)")


def parse_label(text: str) -> Column:
    """Parse a single-digit class label, ignoring padding. Return null for any other input."""
    digits = tuple(str(label) for label in range(N_CLASSES))
    return F.expr(
        f"int(nullif(array_position(array{digits}, btrim({text}, '{PADDING_CHARS}')), 0) - 1)"
    )


def one_hot(label: str) -> Column:
    """One-hot encode a label. A null label yields all zeros."""
    return F.expr(
        f"array({', '.join(f'int(({label}) <=> {k})' for k in range(N_CLASSES))})"
    )


def last_step_mask(step_no: str, length: str | int = SERIES_LENGTH) -> Column:
    """Return 1 at the final step of a series, the only one whose output is used, else 0."""
    return F.expr(f"int({step_no} = {length} - 1)")


def get_step_scores(step_scores: str, step_no: str | int = SERIES_LENGTH - 1) -> Column:
    """Return the class scores at the given step, or null if the step is out of range."""
    return F.expr(f"get({step_scores}, {step_no})")


def argmax(scores: str) -> Column:
    """Return the index of the highest score, breaking ties by lowest index."""
    return F.expr(f"int(array_position({scores}, array_max({scores})) - 1)")


def class_name(index: str) -> Column:
    """Return the class name for an index, or null if the index is out of range."""
    return F.expr(f"get(array{CLASS_NAMES}, {index})")


def cross_entropy(probabilities: str, label: str) -> Column:
    """Return the negative log of the clipped true-class probability, or null if unscored."""
    true_prob = f"get({probabilities}, {label})"
    return F.expr(
        f"-ln(IF({true_prob} < {PROBABILITY_FLOOR}D, {PROBABILITY_FLOOR}D, {true_prob}))"
    )


def to_class_columns(values: str, prefix: str) -> list[Column]:
    """Expand a per-class array into one column per class, named ``<prefix><label>``."""
    return [F.expr(f"{values}[{k}] AS {prefix}{k}") for k in range(N_CLASSES)]
