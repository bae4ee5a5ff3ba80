from collections import Counter

import pytest

import corpus_pipeline
from chartwatch.llm.tables import read_corpus_table
from chartwatch.session import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_prose,
    read_stored_rows,
    table,
    generate_words,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def iter_stage_results(spark, docs_df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.drop("copy_no").dtypes == docs_df.dtypes
        docs_df = result_df
        yield name, result_df.collect()


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    benchmark_text = read_corpus_table(spark, small_dir, "benchmark").first().text
    texts_by_id = {
        20: generate_prose(20, 300),
        21: generate_prose(20, 300),
        22: apply_random_edits(generate_prose(20, 300), 0, 3),
        23: " | ".join(generate_words(23, 200)),
        24: f"{generate_prose(24, 2000)} {benchmark_text}\n{generate_prose(25, 100)}",
        # Synthetic email address.
        25: f"{generate_prose(26, 100)} Write to someone@example.org today.",
        None: generate_prose(27, 100),
    }
    rows = [*make_edge_case_documents(), *texts_by_id.items(), (20, texts_by_id[20])]
    rows_with_metadata = [
        (n, text, None, "web" if n == 6 else None, None) for n, text in rows
    ]
    docs_df = table(spark, rows_with_metadata, DOCUMENTS_SCHEMA)
    results = dict(iter_stage_results(spark, docs_df, small_dir))
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert id_counts["quality"] == Counter([6, 7, 20, 20, 21, 22, 24, 25, None])
    assert id_counts["near_duplicates"] == Counter([6, 7, 20, 24, 25, None])
    assert (
        id_counts["decontamination"]
        == id_counts["personal_data"]
        == Counter([6, 7, 20, 25, None])
    )
    for row in results["mixing"]:
        assert row.text == dict(rows)[row.doc_id].replace(
            "someone@example.org", "[EMAIL]"
        )
        assert row.n_chars == len(row.text)
    assert id_counts["mixing"] == Counter([6, *[7, 20, 25, None] * 2])


def test_end_to_end_run_produces_clean_mix_of_target_size(spark, medium_dir):
    mixed_rows = (
        corpus_pipeline.run(spark, medium_dir).select("doc_id", "text").collect()
    )
    docs = set(mixed_rows)
    assert len(docs) > 400
    assert all(
        doc_id == component_id
        for doc_id, _, component_id in brute_force.similarity_classes(docs, 5, 80)
    )
    assert not brute_force.contamination(
        docs, read_stored_rows(medium_dir, "benchmark", ("item_id", "text"))
    )
    assert not any(brute_force.find_rule_based_pii_spans(text) for _, text in docs)
    n_mixed_words, n_deduplicated_words = (
        sum(len(text.split()) for _, text in rows) for rows in (mixed_rows, docs)
    )
    assert n_mixed_words / n_deduplicated_words == pytest.approx(1.6, abs=0.15)


def test_handles_empty_input(spark, small_dir):
    assert not any(
        rows
        for _, rows in iter_stage_results(
            spark, table(spark, [], DOCUMENTS_SCHEMA), small_dir
        )
    )
