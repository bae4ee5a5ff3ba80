import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartwatch.llm import rtree
from chartwatch.llm.cells import SimilaritySettings
from chartwatch.llm.components import connected_components
from chartwatch.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from chartwatch.llm.queries import near_duplicate_classes
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_prose,
    read_stored_rows,
    table,
    generate_words,
)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=60),
    st.integers(1, 100),
)
def test_tree_edges_and_components_match_brute_force(shingle_sets, threshold_pct):
    tree = rtree.CountVectorTree(
        [np.array(sorted(shingles), np.uint64) * 6 for shingles in shingle_sets]
    )
    similar_pairs = [
        (a, b)
        for a, set_a in enumerate(shingle_sets)
        for b, set_b in enumerate(shingle_sets)
        if 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
    ]
    all_edges = sorted(
        (min(a, b), max(a, b)) for a, b, _ in tree.links(threshold_pct, spanning=False)
    )
    assert all_edges == [(a, b) for a, b in similar_pairs if a < b]
    spanning_edges = [edge[:2] for edge in tree.links(threshold_pct, spanning=True)]
    nodes = range(len(shingle_sets))
    assert set(spanning_edges) <= set(similar_pairs) and len(spanning_edges) < len(
        shingle_sets
    )
    assert brute_force.components(nodes, spanning_edges) == brute_force.components(
        nodes, similar_pairs
    )


def test_similarity_bound_prunes_unrelated_sets(monkeypatch):
    shingle_sets = list(
        np.sort(np.random.default_rng(0).integers(0, 1 << 63, (600, 50), np.uint64))
    )
    find_calls, original_find = [], rtree.find
    monkeypatch.setattr(
        rtree, "find", lambda a, b: find_calls.append(1) or original_find(a, b)
    )
    edges = list(
        rtree.CountVectorTree([*shingle_sets, shingle_sets[17][1:]]).links(
            90, spanning=False
        )
    )
    assert [sorted(edge[:2]) for edge in edges] == [[17, 600]] and len(find_calls) == 1


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_connected_components_of_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((150, leaf) for leaf in range(100, 200)), (-5, -5)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    component_ids = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, edges, "a BIGINT, b BIGINT"), links_per_task
    )
    assert_same_rows(
        components_df,
        [(node, root) for node, root in component_ids.items() if node != root],
    )


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force.similarity_classes(read_stored_rows(medium_dir), 3, 90)
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) > 50
    assert_same_rows(near_duplicate_classes(spark, medium_dir), expected)


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    words = [f"w{n}" for n in range(40)]
    docs = make_edge_case_documents() + [
        (20, apply_random_edits(generate_prose(1, 60_000), 0, 300)),
        (21, ""),
        (22, None),
    ]
    docs += [(100 - n, " ".join(words[: n + 2])) for n in (8, 9, 10, 18, 20, 22, 25)]
    classes_df = similarity_classes(table(spark, docs), SimilaritySettings(3, 90))
    assert_same_rows(classes_df, brute_force.similarity_classes(docs, 3, 90))


def test_tiling_many_near_duplicates_preserves_components(spark):
    base_text = " ".join(generate_words(0, 100))
    variants = [apply_random_edits(base_text, n, 2 + n % 3) for n in range(120)]
    texts = [
        *variants,
        *(f"{text} more" for text in variants[::2]),
        *[generate_prose(1, 30)] * 150,
    ]
    docs = list(enumerate(random.Random(0).sample(texts, len(texts))))
    classes_df = similarity_classes(
        table(spark, docs), SimilaritySettings(3, 78), task_shingles=6000
    )
    expected = brute_force.similarity_classes(docs, 3, 78)
    assert 5 < len({component_id for *_, component_id in expected}) < 120
    assert_same_rows(classes_df, expected)


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = [
        apply_random_edits(" ".join(generate_words(0, 60)), n, n % 4) for n in range(50)
    ]
    docs = [*enumerate(texts * 2), (100, ""), (101, ""), (102, None), (None, texts[0])]
    pairs_df, members_df = find_similar_pairs(
        table(spark, docs), SimilaritySettings(3, 80), task_shingles=4000
    )
    shingle_sets = {texts.index(text): brute_force.shingles(text, 3) for text in texts}
    expected = [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
    ]
    assert_same_rows(pairs_df, [pair for pair in expected if pair[2] >= 0.8])
    assert_same_rows(
        members_df, [(n, texts.index(text) if n and text else n) for n, text in docs]
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_prose(0, 200)
    other_text = generate_prose(1, 200)
    docs_df = table(
        spark,
        [
            (2, text),
            (2, text),
            (3, apply_random_edits(text, 0, 1)),
            (None, text),
            (4, other_text),
        ],
    )
    classes_df = similarity_classes(docs_df).select("doc_id", "component_id")
    assert_same_rows(classes_df, [(2, 2), (2, 2), (3, 2), (None, None), (4, 4)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "cell"),
        [(2, "extra"), (4, "extra"), (None, "extra")],
    )


def test_handles_empty_input(spark):
    assert similarity_classes(table(spark, [])).collect() == []
