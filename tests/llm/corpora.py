"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.sources.tables import create_small_df

# Column names used by the operators, which could collide with input columns.
CONFLICTING_COLUMNS = """block kept removed cell cells tile size key draw rate copies doc pos shard row token n
    score report spans c x hits host template subtree item_id component_id turns given""".split()


def table(spark, data, schema="doc_id BIGINT, text STRING") -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    data = create_small_df(spark, data, schema).repartition(3)
    return data.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in data.columns
        }
    )


def read_stored_rows(
    data_dir: str, name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    syllables = "an be cho dé er fi gu hä in jo ka le mo ñu or pa qui re sa tu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    words = generate_words(seed, n_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return null, blank, tiny, repetitive, non-ASCII and very long documents with unique IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "word",
        "Word",
        "two words",
        "a" * 5000,
        "la " * 3000,
        "nul\0inside no\xa0break wide\u3000space \ufeffmark 😀 ÄÖÜ äöü\r\n" * 9,
        generate_prose(1, 60_000),
        "\n\n".join(
            ["Same line here."] * 3
            + [generate_prose(2, 70), "Same line here. ", " ", " "]
        ),
    ]
    return [(i - 3, text) for i, text in enumerate(texts)]
