"""Jobs that build a labelled dataset. Each overwrites the previous run's output in its directory.

``series`` holds the labelled series partitioned by split, ``quarantine`` the rejected input with
the rejection reason, and ``text`` the splits as lines that a producer can send.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartwatch.domain import SPLITS
from chartwatch.operators.corpus import LINE_KEY, filter_accepted_lines, validate_lines
from chartwatch.operators.examples import NumberedFiles, file_verdicts, select_examples
from chartwatch.operators.ordering import shuffle_rows
from chartwatch.operators.splits import SHUFFLE_SEED, Counts, Percentages, assign_splits
from chartwatch.session import cached, truncate_lineage, run_concurrently, materialize
from chartwatch.sources.outputs import replace_table
from chartwatch.sources.text_files import write_ordered_text

log = logging.getLogger(__name__)

# Reasons for rejecting a corpus line or a numbered file.
_REJECTION_REASONS = (
    *("bad_bytes", "empty", "bad_number", "bad_length", "bad_label"),
    *("stray", "out_of_range", "malformed", "unpaired", "partner_malformed"),
)


def prepare_corpora(
    lines: DataFrame,
    corpora: DataFrame,
    output: str,
    seed: int = SHUFFLE_SEED,
    sizes: Percentages | Counts = Percentages(),
) -> DataFrame:
    """Label, shuffle and split the lines of raw corpora. Returns the stored series.

    The text is parsed once and shuffled once. That shuffle determines the order of both outputs.
    """
    rejected_text = "IF(verdict = 'accepted', NULL, line_text) AS line_text"
    validated = materialize(
        validate_lines(lines, corpora).selectExpr("* EXCEPT (line_text)", rejected_text)
    )
    rejected = validated.where("verdict != 'accepted'").select(
        *LINE_KEY, "verdict", "line_text"
    )
    with cached(
        assign_splits(
            shuffle_rows(filter_accepted_lines(validated), LINE_KEY, seed), sizes
        )
    ) as splits:
        write_text = partial(write_ordered_text, splits, ["split_idx"], output)
        return _store(splits, rejected, output, write_text)


def import_examples(files: NumberedFiles, output: str) -> DataFrame:
    """Parse and pair numbered files once for downstream jobs. Returns the stored examples."""
    pairs = truncate_lineage(files.pairs())
    return _store(
        select_examples(pairs), file_verdicts(pairs).where("verdict != 'used'"), output
    )


def store_series(series: DataFrame, output: str) -> DataFrame:
    """Write labelled series partitioned by split, log each split's size, and return the stored table."""
    observed, split_counts = _observe_value_counts(series, "split", SPLITS)
    stored = replace_table(observed, output, "series", "split")
    for split in SPLITS:
        log.info(
            "%d series for %s under %s", split_counts.get.get(split, 0), split, output
        )
    return stored


def quarantine(rejected: DataFrame, output: str) -> None:
    """Write rejected input with its ``verdict`` as the reason, and log the count per reason."""
    observed, reason_counts = _observe_value_counts(
        rejected.withColumnRenamed("verdict", "reason"), "reason", _REJECTION_REASONS
    )
    replace_table(observed, output, "quarantine")
    for reason, count in reason_counts.get.items():
        if count:
            log.info("%d left out as %s, see %s/quarantine", count, reason, output)


def _observe_value_counts(
    df: DataFrame, column: str, values: Sequence[str]
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an attached Observation that counts each value during the write."""
    observation = Observation()
    metrics = (F.expr(f"count_if({column} = '{value}') AS {value}") for value in values)
    return df.observe(observation, *metrics), observation


def _store(
    series: DataFrame, rejected: DataFrame, output: str, *extra_writes: Callable
) -> DataFrame:
    writes = (
        partial(store_series, series, output),
        partial(quarantine, rejected, output),
        *extra_writes,
    )
    return run_concurrently(series.sparkSession, *writes)[0]
