"""Assign documents to cells (candidate buckets) so that any two similar documents share a cell.

Uses prefix filtering: with shingles in one global order, rarest first, two similar sets share a
token in their prefixes (Chaudhuri et al. 2006). Prefix tokens are aggregated per set-size band (see
`census`), and the minimum doc id containing a token is used as a cell id. Near-duplicates share
many tokens but few minimum doc ids, so they are assigned to few cells. A document that shares no
prefix token is assigned to none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.arrays import (
    to_list_array,
    distinct,
    find,
    run_start_mask,
    pieces,
    expand_run_lengths,
)
from chartwatch.llm.census import Blocks, KeyedAggregator
from chartwatch.llm.words import GOLDEN_RATIO_64, Words

_N_COUNTERS = 1 << 21
_PREFIX_TOKEN_AGGREGATOR = KeyedAggregator(
    holder=("<i8", np.minimum),
    least_size=("<i4", np.minimum),
    reach=("<i4", np.maximum),
)
_CELL_ASSIGNMENT_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, cells ARRAY<BIGINT>, text STRING"
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle ``width`` in words, and the minimum Jaccard similarity as a percentage."""

    width: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("width must be at least 1, and min_percent from 1 to 100")

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingles of each text."""
        for chunk in pieces(texts):
            shingles, offsets = Words.of(texts[chunk]).shingles(self.width)
            yield from (
                distinct(shingles[start:end]) for start, end in pairwise(offsets)
            )


def assign_cells(
    docs: DataFrame, similarity: SimilaritySettings, block_bytes: int | None
) -> DataFrame:
    """Return ``doc_id, n_shingles, cells, text`` per row. ``text`` is null if it has no cells."""
    frequencies = docs.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(docs, similarity)
    )

    def extract_keys(rows: pa.Table, _: None) -> dict:
        return _extract_prefix_tokens(rows, similarity, frequencies.value)[2]

    def assign_block_cells(rows: pa.Table, messages: pa.Table) -> pa.Table:
        sizes, row_indices, tokens = _extract_prefix_tokens(
            rows, similarity, frequencies.value
        )
        aggregates = _PREFIX_TOKEN_AGGREGATOR.read(messages)
        matched, positions = find(aggregates["key"], tokens["key"])
        aggregates = aggregates.take(positions)
        size_mask = aggregates["least_size"] <= tokens["reach"][matched]
        size_mask &= tokens["least_size"][matched] <= aggregates["reach"]
        members, cells = np.unique(
            [row_indices[matched][size_mask], aggregates["holder"][size_mask]], axis=1
        )
        offsets = np.searchsorted(members, np.arange(len(rows) + 1))
        texts = pc.if_else(np.diff(offsets) > 0, rows["text"], None)
        columns = [rows["doc_id"], sizes, to_list_array(cells, offsets), texts]
        return pa.table(columns, ["doc_id", "n_shingles", "cells", "text"])

    blocks = Blocks.of(docs, block_bytes)
    return blocks.apply(
        assign_block_cells,
        _CELL_ASSIGNMENT_SCHEMA,
        _PREFIX_TOKEN_AGGREGATOR.take(blocks, extract_keys),
    )


def _extract_prefix_tokens(
    rows: pa.Table, similarity: SimilaritySettings, frequencies: np.ndarray
) -> tuple:
    """Return each row's set size, and each prefix token's row index and aggregation fields.

    A token's ``reach`` is the size of the largest set that could still be similar if this were the
    first shared token (positional filtering, Xiao et al. 2008). Size bands are wide enough that
    ``reach`` falls in the set's own band or the next, in which case the token is emitted for both.
    """
    percent = similarity.min_percent
    sizes = []
    prefixes = []
    has_ids = rows["doc_id"].is_valid().to_pylist()
    for tokens, has_id in zip(similarity.shingle_sets(rows["text"]), has_ids):
        rarest_first = np.argsort(frequencies[tokens % _N_COUNTERS], kind="stable")
        max_unmatched = len(tokens) * (100 - percent) // 100
        prefixes.append(tokens[rarest_first[: max_unmatched + 1 if has_id else 0]])
        sizes.append(len(tokens))
    sizes, (row_indices, positions) = np.array(sizes), expand_run_lengths(
        [len(prefix) for prefix in prefixes]
    )
    max_sizes = (sizes[row_indices] - positions) * (100 + percent) // percent - sizes[
        row_indices
    ]
    lower_band, upper_band = (
        np.log([sizes[row_indices], max_sizes]) // np.log(101 / percent)
    ).astype(np.uint64)
    cross_band = np.flatnonzero(upper_band > lower_band)
    token_indices = np.concatenate([np.arange(len(row_indices)), cross_band])
    bands = np.concatenate([lower_band, upper_band[cross_band]])
    row_indices = row_indices[token_indices]
    fields = {
        "key": np.concatenate(prefixes)[token_indices] + bands * GOLDEN_RATIO_64,
        "holder": rows["doc_id"].fill_null(0).to_numpy()[row_indices],
        "least_size": sizes[row_indices],
        "reach": max_sizes[token_indices],
    }
    return sizes, row_indices, fields


def _estimate_shingle_frequencies(
    docs: DataFrame, similarity: SimilaritySettings
) -> np.ndarray:
    """Return log-scaled counts of repeated shingles for a fixed number of hash slots.

    Repeats are counted within batches, so unique shingles contribute nothing. Any shingle order
    gives the same result; ordering by frequency keeps common phrases out of the prefixes.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_N_COUNTERS, np.int64)
        for batch in batches:
            for chunk in pieces(batch["text"], 32 << 20):
                shingles = np.concatenate(
                    list(similarity.shingle_sets(batch["text"][chunk]))
                )
                shingles.sort()
                np.add.at(
                    counters, shingles[~run_start_mask(shingles)] % _N_COUNTERS, 1
                )
        slots = np.flatnonzero(counters)
        yield pa.record_batch({"slot": slots.astype(np.int32), "n": counters[slots]})

    counts = (
        docs.select("text")
        .mapInArrow(count_repeats, "slot INT, n BIGINT")
        .groupBy("slot")
    )
    log_counts = counts.agg(F.expr("tinyint(log2(sum(n)) + 1) AS level")).toArrow()
    frequencies = np.zeros(_N_COUNTERS, np.uint8)
    frequencies[log_counts["slot"].to_numpy()] = log_counts["level"].to_numpy()
    return frequencies
