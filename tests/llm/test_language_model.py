import random
import zlib

import numpy as np
import pytest

from chartwatch.llm.language_model import ModelSettings, train_language_model
from chartwatch.llm.maxent import (
    N_LEAVES,
    N_DEDICATED_LEAVES,
    N_SHARED_LEAVES,
    ClassTree,
    Network,
    Tokens,
)
from chartwatch.llm.queries import language_model_scores
from tests.compare import assert_same_rows
from tests.llm.brute_force import unigram_scores
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_prose,
    read_stored_rows,
    table,
    generate_words,
)


def test_conditional_leaf_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    frequent_tokens = np.arange(1, N_DEDICATED_LEAVES + 1)
    counts = rng.uniform(1, 9, N_LEAVES)
    network = Network.blank(ClassTree(frequent_tokens, counts), hash_bits=8)
    network.weights[:] = rng.normal(size=network.weights.shape)
    next_tokens = np.concatenate(
        [frequent_tokens, 8 * N_SHARED_LEAVES + np.arange(N_SHARED_LEAVES)]
    )
    sequences = np.column_stack(
        [np.tile([5, 6, 7], (N_LEAVES, 1)), next_tokens, np.zeros(N_LEAVES)]
    )
    log_gains = network.log_gains(
        Tokens(sequences.astype(np.uint64).ravel(), 5 * np.arange(N_LEAVES + 1))
    )
    assert np.exp(log_gains[3::5]) @ counts / counts.sum() == pytest.approx(1, 1e-5)
    assert log_gains[::5] == pytest.approx(log_gains[0], 1e-5)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_dir
):
    docs = read_stored_rows(medium_dir)
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 10]
    rows = language_model_scores(spark, medium_dir).collect()
    unigram_rows = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    ]
    assert_same_rows(unigram_rows, unigram_scores(train_docs, docs))
    assert {row.doc_id for row in rows if not row.held_out} == dict(train_docs).keys()
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert (
        np.mean([row.base_score < row.score < 0 for row in rows if row.held_out]) > 0.8
    )


def test_learns_word_order_regardless_of_partitioning_and_shortlist_size(spark):
    rng = random.Random(0)
    phrases = [" ".join(generate_words(n, 4)) for n in range(50)]
    train_docs = [(n, " ".join(rng.choices(phrases, k=40))) for n in range(300)]
    fluent_text = " ".join(rng.choices(phrases, k=40))
    test_df = table(
        spark, [(1, fluent_text), (2, " ".join(rng.sample(fluent_text.split(), 160)))]
    )
    scores = sorted(
        train_language_model(table(spark, train_docs)).score(test_df).collect()
    )
    assert scores[0].unigram_score == pytest.approx(scores[1].unigram_score)
    assert scores[0].score > scores[0].unigram_score / 2
    assert scores[1].score < scores[1].unigram_score
    reordered_df = table(spark, train_docs[::-1]).coalesce(1)
    retrained_model = train_language_model(reordered_df, ModelSettings(shortlist=9))
    assert_same_rows(retrained_model.score(test_df), scores)


def test_handles_edge_case_rows(spark):
    train_docs = make_edge_case_documents() + [
        (None, generate_prose(3, 20)),
        (None, generate_prose(3, 20)),
    ]
    docs = train_docs + [(50, "NEVER seen WORD")]
    rows = (
        train_language_model(table(spark, train_docs))
        .score(table(spark, docs))
        .collect()
    )
    assert_same_rows([row[:4] for row in rows], unigram_scores(train_docs, docs))
    assert all(-np.inf < row.score < 0 for row in rows)


def test_handles_empty_training_set(spark):
    model = train_language_model(table(spark, []))
    docs = [(1, "two words")]
    assert_same_rows(
        [model.score(table(spark, docs)).first()[:4]], unigram_scores([], docs)
    )
    assert model.score(table(spark, [])).collect() == []
