"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and weigh.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which
contains the quality labels and the benchmark. All stages but the last preserve their input columns.

Usage: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.llm.decontamination import drop_contaminated
from chartwatch.llm.jaccard import drop_near_duplicates
from chartwatch.llm.mixing import cycle_weights, plan_mix
from chartwatch.llm.pii.detector import fit_detector
from chartwatch.llm.pii.seeds import generate_seed_examples
from chartwatch.llm.quality import fit_line_labeller, filter_by_quality
from chartwatch.llm.queries import SOURCE_WEIGHTS
from chartwatch.llm.tables import read_corpus_table, read_texts
from chartwatch.session import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or mostly boilerplate."""
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(docs, fit_line_labeller(*training_tables))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingle Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = docs.withColumn(
        "text", fit_detector(generate_seed_examples(spark)).redacted()
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Adds ``copy_no``."""
    return plan_mix(docs, cycle_weights(docs, SOURCE_WEIGHTS)).apply(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
