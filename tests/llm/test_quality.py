from itertools import product

import numpy as np
import pytest

from chartwatch.llm.crf import ChainCrf
from chartwatch.llm.quality import fit_line_labeller, filter_by_quality, quality_report
from chartwatch.llm.queries import document_quality
from chartwatch.llm.tables import read_corpus_table
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_prose,
    read_stored_rows,
    table,
    generate_words,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def labeller(spark, medium_dir):
    input_dfs = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    return fit_line_labeller(*input_dfs)


def build_quality_reports(docs_df, labeller):
    return docs_df.select("doc_id", quality_report(labeller).alias("r")).select(
        "doc_id", "r.*"
    )


def compute_path_scores(weights, features):
    return {
        path: (features @ weights[:4])[range(len(path)), path].sum()
        + weights[4:][path[:-1], path[1:]].sum()
        for path in product(range(3), repeat=len(features))
    }


def test_viterbi_finds_best_path_for_each_sequence():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(7, 3))
    offsets = np.cumsum([0, 3, 0, 1, 6, 2, 6, 0])
    features = rng.normal(size=(offsets[-1], 4))
    expected = []
    for sequence in filter(len, np.split(features, offsets)):
        scores = compute_path_scores(weights, sequence)
        expected += max(scores, key=scores.get)
    assert (
        ChainCrf(weights[:4], weights[4:]).decode(features, offsets).tolist()
        == expected
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(7, 3))
    features = rng.normal(size=(4, 4))
    labels = (2, 0, 0, 1)

    def log_likelihood(params):
        scores = compute_path_scores(params, features)
        return scores[labels] - np.logaddexp.reduce(list(scores.values()))

    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    expected = [
        (log_likelihood(weights + d) - log_likelihood(weights - d)) / 2e-6
        for d in perturbations
    ]
    model = ChainCrf(weights[:4], weights[4:])
    gradient = model.gradient(features[:, None], np.array(labels)[:, None])
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_query_counts_match_brute_force(spark, small_dir):
    expected = [
        (doc_id, *quality_counts(text)) for doc_id, text in read_stored_rows(small_dir)
    ]
    assert_same_rows(
        [row[:7] for row in document_quality(spark, small_dir).collect()], expected
    )


def test_predictions_match_labels_of_held_out_corpus(spark, labeller, large_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    predictions_df = (
        build_quality_reports(docs_df, labeller)
        .join(labels_df, "doc_id")
        .where("NOT base_failed")
    )
    pass_rates = dict(
        predictions_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.02


def test_line_labels_depend_on_adjacent_lines(spark, labeller):
    menu = " | ".join(generate_words(0, 12))
    lines = [
        generate_prose(1, 30),
        "Yes.",
        generate_prose(2, 30),
        generate_prose(3, 30),
        menu,
        menu.upper(),
        f"{menu} |",
    ]
    mostly_menu = "\n".join(
        [generate_prose(4, 20), *(" | ".join(generate_words(n, 30)) for n in range(3))]
    )
    docs_df = table(spark, [(1, "\n\n".join(lines)), (2, mostly_menu)])
    prose_report, menu_report = sorted(
        build_quality_reports(docs_df, labeller).collect()
    )
    assert prose_report.kept and prose_report.boilerplate_lines == [8, 10, 12]
    assert (
        not menu_report.base_failed
        and not menu_report.kept
        and 0 < menu_report.content_share < 0.5
    )


def test_handles_edge_case_rows(spark, labeller):
    rows = make_edge_case_documents() + [
        (None, generate_prose(5, 50)),
        (None, generate_prose(5, 50)),
        (20, generate_prose(6, 49)),
    ]
    docs_df = table(spark, rows)
    actual = [row[:7] for row in build_quality_reports(docs_df, labeller).collect()]
    assert_same_rows(actual, [(doc_id, *quality_counts(text)) for doc_id, text in rows])
    filtered_df = filter_by_quality(docs_df, labeller)
    assert_same_rows(filtered_df, docs_df.where("doc_id IS NULL OR doc_id IN (6, 7)"))
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("labels", [[], [(None, 0), (1, None), (2, 1), (2, 1)]])
def test_falls_back_to_rules_without_examples_of_both_classes(spark, labels):
    docs_df = table(
        spark,
        [(1, " | ".join(generate_words(0, 60))), (2, generate_prose(0, 60)), (3, None)],
    )
    filtered_df = filter_by_quality(
        docs_df, fit_line_labeller(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert_same_rows(filtered_df.select("doc_id"), [(1,), (2,)])


def test_handles_empty_input(spark):
    docs_df = table(spark, [])
    assert (
        build_quality_reports(
            docs_df, fit_line_labeller(docs_df, table(spark, [(1, 0)], LABELS_SCHEMA))
        ).collect()
        == []
    )
