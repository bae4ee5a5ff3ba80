"""Predefined corpus queries. Each takes a Spark session and a corpus directory."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.llm.cells import SimilaritySettings
from chartwatch.llm.decontamination import find_contamination
from chartwatch.llm.jaccard import similarity_classes
from chartwatch.llm.language_model import train_language_model
from chartwatch.llm.mixing import cycle_weights, plan_mix
from chartwatch.llm.pii.candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    AMBIGUOUS_GENERATORS,
)
from chartwatch.llm.pii.detector import fit_detector
from chartwatch.llm.pii.seeds import generate_seed_examples
from chartwatch.llm.quality import fit_line_labeller, quality_report
from chartwatch.llm.repeats import remove_repeats
from chartwatch.llm.site_templates import extract_main_text
from chartwatch.llm.tables import read_corpus_table, read_texts

SOURCE_WEIGHTS = (5, 2, 1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report removals per document."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""
    kinds = list(
        dict.fromkeys(
            generator.kind
            for generator in HIGH_CONFIDENCE_GENERATORS + AMBIGUOUS_GENERATORS
        )
    )
    high_confidence_kinds = kinds[: len(HIGH_CONFIDENCE_GENERATORS)]

    def filter_by_kind(kind: str) -> Column:
        return F.filter("found", lambda span: span.kind == kind)

    def serialize_spans(selected_kinds: list[str]) -> Column:
        spans = F.concat(*map(filter_by_kind, selected_kinds))
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    spans = fit_detector(generate_seed_examples(spark)).spans()
    detections = read_texts(spark, data_dir).select(
        "doc_id", F.explode(F.array(spans)).alias("found")
    )
    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(serialize_spans(high_confidence_kinds), 256).alias("base_sha256"),
        serialize_spans(kinds).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for a 150% mix with sources weighted 5, 2, 1."""
    docs = read_texts(spark, data_dir)
    copies = plan_mix(docs, cycle_weights(docs, SOURCE_WEIGHTS)).copies()
    return copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking texts with at least 90% Jaccard similarity on three-word shingles."""
    return similarity_classes(
        read_texts(spark, data_dir), SimilaritySettings(width=3, min_percent=90)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and ``kept`` flag."""
    training_tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    report = quality_report(fit_line_labeller(*training_tables)).alias("report")
    return (
        read_texts(spark, data_dir)
        .select("doc_id", report)
        .select("doc_id", "report.*")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    docs = read_texts(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 10 <=> 0")
    model = train_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_texts(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination, returning one row per document and benchmark item it contains."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    leaks = find_contamination(read_texts(spark, data_dir), benchmark)
    return leaks.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


BENCHMARK_LEAKS_SQL = rf"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM split
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS n_shared, n_shingles,
    count(*) / n_shingles AS containment
FROM shingles d JOIN items i USING (shingle) WHERE NOT d.is_item
GROUP BY d.id, i.id, n_shingles HAVING 100 * count(*) >= 80 * n_shingles
"""
