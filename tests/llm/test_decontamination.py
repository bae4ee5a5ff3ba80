import pickle

import pytest

from chartwatch.llm.decontamination import (
    SearchSettings,
    drop_contaminated,
    find_contamination,
)
from chartwatch.llm.queries import BENCHMARK_LEAKS_SQL, benchmark_leaks
from tests.compare import assert_matches_sql, assert_same_rows, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_prose,
    table,
    generate_words,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def test_query_matches_reference_sql(spark, medium_dir):
    leaks_df = benchmark_leaks(spark, medium_dir)
    assert not leaks_df.isEmpty()
    assert_matches_sql(leaks_df, medium_dir, BENCHMARK_LEAKS_SQL)


@pytest.mark.parametrize("block_bytes", [5000, 1 << 20])
def test_finds_items_of_any_length_at_any_offset(spark, block_bytes):
    sizes = [4, 5, 6, 12, 13, 20, 21, 37, 70, 300, 1500]
    items = [(size, generate_prose(100 + size, size)) for size in sizes]
    docs = make_edge_case_documents() + [
        (99, f"{generate_prose(7, 50_000)} {items[3][1]} {generate_prose(8, 9)}")
    ]
    for size, text in items:
        mid = text.rindex(" ", 0, len(text) // 2 + 8)
        variants = [
            text,
            text.upper(),
            apply_random_edits(text, 0, 1),
            apply_random_edits(text, 1, 1 + size // 18),
        ]
        variants += [text[:mid], f"{text[:mid]} {generate_prose(9, 300)} {text[mid:]}"]
        for n, variant in enumerate(variants):
            docs.append(
                (
                    100 * size + n,
                    f"{generate_prose(n, 37 * n)} {variant} {generate_prose(-n, 11 * (n % 2))}",
                )
            )
    items += [
        (None, items[5][1]),
        (1, None),
        (2, ""),
        (3, "la la la la la la"),
        items[4],
    ]
    docs += [(None, items[6][1]), docs[-1]]
    settings = SearchSettings(block_bytes=block_bytes)
    matches_df = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), settings
    )
    assert_same_rows(matches_df, brute_force.contamination(docs, items))


def test_preserves_clean_documents_and_evaluates_udf_once(spark):
    item_text = generate_prose(50, 20)
    docs_df = table(
        spark,
        [*make_edge_case_documents(), (99, f"{generate_prose(51, 90)} {item_text}")],
    )
    clean_df = drop_contaminated(docs_df, table(spark, [(1, item_text)], ITEMS_SCHEMA))
    assert_same_rows(clean_df, docs_df.where("doc_id != 99"))
    assert get_executed_plan(clean_df).count("ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    docs = [(1, generate_prose(0, 20))]
    items = [(1, generate_prose(0, 20))]
    assert (
        find_contamination(
            table(spark, []), table(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_contamination(table(spark, docs), table(spark, [], ITEMS_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize("n_words, n_copied", [(5, 5), (6, 6), (8, 8), (37, 32)])
def test_finds_all_consecutive_contaminated_documents(spark, n_words, n_copied):
    words = generate_words(n_words, n_words)
    items = [(1, " ".join(words))]
    docs = [(n, " ".join(words[:n_copied])) for n in range(512)]
    input_dfs = table(spark, docs).coalesce(1), table(spark, items, ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(*input_dfs), brute_force.contamination(docs, items)
    )
    assert drop_contaminated(*input_dfs).collect() == []


def test_multi_block_benchmark_is_joined_without_broadcast(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda v: broadcast_values.append(v) or original_broadcast(v),
    )
    items = [(n, generate_prose(n, 5 + n % 60)) for n in range(400)]
    docs = [(n, f"{items[0][1]} {n}") for n in range(300)] + [
        (7, "clean"),
        (None, None),
    ]
    docs += [(n, f"{generate_prose(900 + n, 30)} {text}") for n, text in items[::9]] * 2
    args = (
        table(spark, docs),
        table(spark, items, ITEMS_SCHEMA),
        SearchSettings(block_bytes=20_000),
    )
    assert_same_rows(find_contamination(*args), brute_force.contamination(docs, items))
    assert len(pickle.dumps(broadcast_values)) < 21_000
    clean_df = drop_contaminated(*args)
    assert_same_rows(clean_df, args[0].where("text IS NULL OR text = 'clean'"))
