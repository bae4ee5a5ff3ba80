import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwatch.llm.token_counts import count_tokens
from tests.compare import assert_same_rows

END_TOKEN_ID = 0x0102


def split_documents(file_name, tokens):
    rows, start = [], 0
    for offset, token in enumerate(tokens):
        if token == END_TOKEN_ID:
            rows.append((file_name, len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(file_name, len(rows), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 10**6)]
)
def test_counts_are_independent_of_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "mixed 100%.bin": random.Random(0).choices(
            [END_TOKEN_ID, 5, 9], [1, 4, 4], k=300
        ),
        "long.bin": [
            END_TOKEN_ID,
            *[7] * 500,
            END_TOKEN_ID,
            END_TOKEN_ID,
            3,
            END_TOKEN_ID,
        ],
        "unclosed.bin": [4] * 70,
        "straddling.bin": [0x0200, 0x0001, END_TOKEN_ID],
        "separators.bin": [END_TOKEN_ID] * 14,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        partial_token = b"\2" * (name == "long.bin")
        (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes() + partial_token)
    counts_df = count_tokens(spark, str(tmp_path), END_TOKEN_ID, dtype, block_tokens)
    expected = [
        row for name, tokens in files.items() for row in split_documents(name, tokens)
    ]
    assert_same_rows(
        counts_df.withColumn("path", F.substring_index("path", "/", -1)), expected
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), END_TOKEN_ID).collect() == []


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError):
        count_tokens(spark, str(tmp_path), 100_257)
