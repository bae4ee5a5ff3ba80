"""Test that multi-stage operators return the same results when tasks fail and are retried."""

import pytest

from chartwatch.llm.jaccard import similarity_classes
from chartwatch.llm.language_model import train_language_model
from chartwatch.llm.mixing import cycle_weights, plan_mix
from chartwatch.llm.repeats import remove_repeats
from chartwatch.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.test_failures import inject_task_failures

OPERATORS = {
    "repeats": remove_repeats,
    "classes": similarity_classes,
    "scores": lambda docs_df: train_language_model(docs_df).score(docs_df),
    "mix": lambda docs_df: plan_mix(docs_df, cycle_weights(docs_df, [3, 1])).copies(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, small_dir, name):
    docs_df = read_corpus_table(spark, small_dir, "documents")
    assert_same_rows(
        OPERATORS[name](inject_task_failures(docs_df.repartition(3))),
        OPERATORS[name](docs_df),
    )
