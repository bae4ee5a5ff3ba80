import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from chartwatch.llm.mixing import MixSettings, cycle_weights, plan_mix
from chartwatch.llm.queries import source_mix
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.brute_force import split
from tests.llm.corpora import make_edge_case_documents, read_stored_rows, table

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def compute_expected_targets(sizes, weights, growth=1.5, max_copies=2):
    capped = set()
    while uncapped := sizes.keys() - capped:
        remaining_budget = growth * sum(sizes.values()) - max_copies * sum(
            sizes[source] for source in capped
        )
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[s] for s in uncapped)
            for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not over_cap:
            return targets | {source: max_copies * sizes[source] for source in capped}
        capped |= over_cap


def assert_meets_targets(rows, docs):
    source_by_doc_id = {doc_id: source for doc_id, _, source in docs}
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    rows_by_source = defaultdict(list)
    assert_same_rows(
        [row[:2] for row in rows], [(n, len(split(text))) for n, text, _ in docs]
    )
    for row in rows:
        rows_by_source[source_by_doc_id[row.doc_id]].append(row)
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            targets[source], 1e-5, 0.02
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_query_meets_source_targets_with_exponentially_tilted_rates(spark, medium_dir):
    mixed_df = source_mix(spark, medium_dir)
    assert_meets_targets(
        mixed_df.collect(),
        read_stored_rows(medium_dir, columns=("doc_id", "text", "source")),
    )
    assert "Python" not in get_executed_plan(mixed_df)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, configure):
    rng = random.Random(0)
    sources = [None, "", "a", "B", "é", "😀", "\uffee"]
    docs = [(n, text, sources[n % 3]) for n, text in make_edge_case_documents()] + [
        (50, "", "blank")
    ]
    docs += [
        (100 + n, "x " * rng.randrange(300), rng.choice(sources)) for n in range(500)
    ]
    docs += [docs[-1], (None, "no id", "a")]
    docs_df = table(spark, docs, DOCS_SCHEMA)
    mix_plan = plan_mix(docs_df, cycle_weights(docs_df, [5, 2, 1]))
    rows = mix_plan.copies().collect()
    assert_meets_targets(rows, docs)

    mixed_df = mix_plan.apply(docs_df)
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    expected = [(row.doc_id, n, "extra") for row in rows for n in range(row.copies)]
    assert_same_rows(mixed_df.select("doc_id", "copy_no", "size"), expected)

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        plan_mix(docs_df.repartition(5), cycle_weights(docs_df, [5, 2, 1])).copies(),
        rows,
    )


def test_excludes_sources_without_weight(spark):
    docs_df = table(
        spark, [(n, "one two", "abc"[n % 3]) for n in range(30)], DOCS_SCHEMA
    )
    weights_df = table(
        spark, [("a", 1.0), ("b", None), ("z", 9.0)], "source STRING, weight DOUBLE"
    )
    copies_df = plan_mix(
        docs_df, weights_df, MixSettings(growth=2, max_copies=3)
    ).copies()
    assert_same_rows(
        copies_df.select("doc_id", "copies"),
        [(n, 0 if n % 3 else 3) for n in range(30)],
    )


def test_handles_empty_input(spark):
    docs_df = table(spark, [], DOCS_SCHEMA)
    assert plan_mix(docs_df, cycle_weights(docs_df, [1])).apply(docs_df).collect() == []
