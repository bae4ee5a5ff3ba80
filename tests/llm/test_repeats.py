import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartwatch.llm import bwt, repeats
from chartwatch.llm.arrays import byte_view
from chartwatch.llm.census import unpack_records
from chartwatch.llm.queries import repeated_passages
from chartwatch.llm.repeats import remove_repeats
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_prose,
    read_stored_rows,
    table,
)


def collect_cleaned_rows(df):
    return [
        (
            row.doc_id,
            row.n_bytes,
            bytes(row.kept),
            [tuple(span) for span in row.removed],
        )
        for row in df.collect()
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0é", max_size=30), min_size=1, max_size=5), min_size=1
    )
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards):
    transforms, strings = [], []
    for shard in shards:
        transform, order = bwt.transform(*byte_view(pa.array(shard)))
        transforms.append(transform)
        strings += [shard[i].encode() + b"\xff" for i in order]
    merged = bwt.Shards.of(transforms)
    interleave, lcp = merged.merge(depth=70)
    text = b"".join(strings)
    end_offsets = np.cumsum(list(map(len, strings))) - 1
    suffixes = [
        text[start : text.index(255, start) + 1]
        for start in merged.locate(end_offsets)[interleave]
    ]
    assert suffixes == sorted(
        string[start:] for string in strings for start in range(len(string))
    )
    adjacent_pairs = zip([b"\xff", *suffixes], suffixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix([a[:-1], b[:-1]])) for a, b in adjacent_pairs
    ]


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned),
            len(removed_spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, n_bytes, cleaned, removed_spans in brute_force.remove_duplicate_spans(
            sorted(read_stored_rows(small_dir))
        )
    ]
    assert sum(row[2] for row in expected) > 10_000
    assert_same_rows(repeated_passages(spark, small_dir), expected)


def test_handles_edge_case_texts_and_repeats_near_min_length(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=150))
    docs = make_edge_case_documents() + [
        (20, passage),
        (21, f"<{passage[:99]}>"),
        (22, f"<{passage[10:110]}>"),
        (23, passage[:75]),
        (24, passage[75:]),
        (25, passage[:100] + passage[50:]),
        (26, "é" + generate_prose(3, 40) + "é"),
        (27, "©" + generate_prose(3, 40) + "è"),
        (28, generate_prose(1, 60_000)[100_000:250_000]),
        (29, generate_prose(4, 40)),
        (29, generate_prose(4, 40)),
        (None, passage),
    ]
    result_df = remove_repeats(table(spark, docs))
    assert_same_rows(
        collect_cleaned_rows(result_df), brute_force.remove_duplicate_spans(docs)
    )
    assert result_df.where("doc_id = 22").first().text == "<>"


@pytest.mark.parametrize("window", [8, 33])
def test_custom_window_sizes_match_brute_force_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    docs = [
        (n, "".join(rng.choices("ab", [9, 1], k=rng.randrange(400)))) for n in range(60)
    ]
    result_df = remove_repeats(table(spark, docs), min_bytes=window, block_bytes=1500)
    assert_same_rows(
        collect_cleaned_rows(result_df),
        brute_force.remove_duplicate_spans(docs, window),
    )


def test_common_phrase_does_not_cause_bucket_skew(spark, monkeypatch):
    phrase = "a stock phrase that stands in the middle of every single page of this large site"
    docs = [
        (
            n,
            f"{generate_prose(n % 12_000, 8)} {phrase} {generate_prose(-n % 12_000, 8)}",
        )
        for n in range(13_000)
    ]
    docs += [
        (20_000 + n, apply_random_edits(generate_prose(0, 80), n, n % 3))
        for n in range(300)
    ]
    original_merge = repeats._first_windows

    def merge_with_size_check(bucket, window):
        assert unpack_records(bucket, repeats._ORIGIN)["length"].sum() < 1 << 20
        return original_merge(bucket, window)

    monkeypatch.setattr(repeats, "_first_windows", merge_with_size_check)
    assert_same_rows(
        collect_cleaned_rows(remove_repeats(table(spark, docs))),
        brute_force.remove_duplicate_spans(docs),
    )


def test_query_scans_input_once(spark, small_dir):
    assert get_executed_plan(repeated_passages(spark, small_dir)).count("FileScan") == 1


def test_handles_empty_input(spark):
    assert remove_repeats(table(spark, [])).collect() == []
