"""Document quality filtering based on line-level sequence labelling.

A conditional random field (CRF) labels each line as content or boilerplate. It decodes a document's
lines jointly, so short or ambiguous lines tend to get the same label as their neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    pieces,
    expand_run_lengths,
)
from chartwatch.llm.crf import ChainCrf, fit_chain_crf
from chartwatch.llm.lines import FEATURES, LineStats, compute_line_stats

CONTENT, BOILERPLATE = 0, 1

_REPORT_TYPE = """STRUCT<
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, content_share DOUBLE, boilerplate_lines ARRAY<BIGINT>>"""
_EXAMPLES_SCHEMA = "draw BIGINT, place BIGINT, features ARRAY<DOUBLE>, label BIGINT"
_RUN_LINES, _SEQUENCE_LINES = 8, 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the filter. Content share is measured in words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_lines: int = 20_000,
) -> ChainCrf:
    """Fit a line-labelling CRF from document-level ``quality`` labels (0 or 1).

    All lines in low-quality documents are labelled boilerplate, as are short legal and site notices
    in high-quality ones. Runs of lines from different documents are concatenated into sequences so
    that the model learns label transitions. It is fitted on a deterministic sample of at most
    ``max_lines`` lines from at most ``max_documents`` documents.

    Null ids and labels are ignored, and ids with several labels use the minimum. If the sample does
    not contain both classes, the model labels every line as content.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.expr("min(quality) = 0 AS is_poor"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    hashed_docs = sampled_docs.selectExpr(
        "xxhash64(doc_id, text) AS draw", "text", "is_poor"
    )
    lines = hashed_docs.mapInArrow(_extract_line_examples, _EXAMPLES_SCHEMA)
    run_hash = F.expr(f"xxhash64(draw, place div {_RUN_LINES})")
    examples = lines.orderBy(run_hash, "place").limit(max_lines).toArrow()
    line_labels = examples["label"].to_numpy()
    if len(set(line_labels)) < 2:
        return ChainCrf.blank(len(FEATURES), 2)
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(line_labels), -1)
    )
    n_sequences = -(-len(line_labels) // _SEQUENCE_LINES)
    sequence_indices = np.resize(
        np.arange(len(line_labels)), (n_sequences, _SEQUENCE_LINES)
    ).T
    return fit_chain_crf(
        features[sequence_indices], line_labels[sequence_indices], n_labels=2
    )


def quality_report(
    labeller: ChainCrf, rules: QualityRules = QualityRules(), text: str = "text"
) -> Column:
    """Return a struct column of quality metrics and a ``kept`` flag for each text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts lines that contain a word and
    duplicate an earlier line, and ``n_repeat_words`` counts words in repeated trigrams.
    ``base_failed`` is set if the text is too short or too repetitive. Other texts are kept if their
    ``content_share`` meets the threshold. ``boilerplate_lines`` holds the zero-based indices of the
    lines labelled as boilerplate.

    Null or empty text has no words and fails. Each row's text is evaluated independently and in
    full, so duplicate rows get identical reports and other columns have no effect.
    """

    @F.arrow_udf(_REPORT_TYPE)
    def evaluate_quality(texts: pa.Array) -> pa.Array:
        chunk_stats = (compute_line_stats(texts[chunk]) for chunk in pieces(texts))
        return pa.concat_arrays(
            [_build_report(lines, labeller, rules) for lines in chunk_stats]
        )

    return evaluate_quality.asNondeterministic()(text)


def filter_by_quality(
    docs: DataFrame, labeller: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `quality_report` marks as ``kept``, unchanged and without a shuffle."""
    return docs.where(quality_report(labeller, rules)["kept"])


def _extract_line_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            docs = batch[chunk]
            lines = compute_line_stats(docs["text"])
            doc_indices, line_indices = expand_run_lengths(np.diff(lines.offsets))
            is_low_quality = docs["is_poor"].to_numpy(zero_copy_only=False)[doc_indices]
            features = to_list_array(
                lines.features.ravel(), len(FEATURES) * np.arange(len(doc_indices) + 1)
            )
            labels = np.where(is_low_quality | lines.is_notice, BOILERPLATE, CONTENT)
            doc_hashes = docs["draw"].take(doc_indices)
            yield pa.record_batch(
                dict(
                    draw=doc_hashes, place=line_indices, features=features, label=labels
                )
            )


def _build_report(
    lines: LineStats, labeller: ChainCrf, rules: QualityRules
) -> pa.StructArray:
    is_content = labeller.decode(lines.features, lines.offsets) == CONTENT
    n_words = lines.per_text(lines.n_words)
    n_repeat_words = lines.per_text(lines.n_repeat_words)
    content_share = lines.per_text(lines.n_words * is_content) / np.maximum(n_words, 1)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    fields = {
        "n_words": n_words,
        "word_chars": lines.per_text(lines.word_chars),
        "n_symbols": lines.per_text(lines.n_symbols),
        "n_dup_lines": lines.per_text(lines.is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": to_list_array(
            lines.line_no[~is_content], counts_to_offsets(lines.per_text(~is_content))
        ),
    }
    return pa.record_batch(fields).to_struct_array()
