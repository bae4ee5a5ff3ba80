"""Per-document token counts for flat token files, which have separators but no index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwatch.llm.arrays import to_list_array
from chartwatch.session import get_shuffle_partitions, materialize
from chartwatch.sources.file_tree import resolve_filesystem

_SCANNED_BLOCK_SCHEMA = (
    "path STRING, first BIGINT, stop BIGINT, is_last BOOLEAN, ends ARRAY<BIGINT>"
)


def count_tokens(
    spark: SparkSession,
    path: str,
    eos_id: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return ``path, doc_no, start, n_tokens, is_closed`` per document in the files at ``path``.

    Each file is a raw array of NumPy type ``dtype``, in which the separator ``eos_id`` follows each
    document and is not counted. Files are scanned in blocks of ``block_tokens``, so a file of any
    size can be split across tasks. A prefix scan over per-block summaries then gives each block
    the number of preceding documents and the start offset of its first document.

    Two consecutive separators delimit a document of 0 tokens. Tokens after a file's last separator
    form an unterminated document (``is_closed`` is false). Empty files and directories produce no
    rows. Trailing bytes that do not form a whole token are ignored. Tasks read with PyArrow, so
    the files must be on a filesystem it supports.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= eos_id <= np.iinfo(token_dtype).max:
        raise ValueError(f"{eos_id} is no value of type {dtype}")
    files = spark.read.format("binaryFile").load(path)
    file_sizes = files.selectExpr(
        "path", f"length div {token_dtype.itemsize} AS n"
    ).where("n > 0")
    blocks = file_sizes.selectExpr(
        "*", f"explode(sequence(0L, n - 1, {block_tokens}L)) AS first"
    )
    blocks = blocks.selectExpr(
        "path",
        "first",
        f"least(first + {block_tokens}, n) AS stop",
        "stop = n AS is_last",
    )

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                tokens = _read_tokens(
                    block["path"], block["first"], block["stop"], token_dtype
                )
                ends = block["first"] + np.flatnonzero(tokens == eos_id)
                yield batch.slice(row_idx, 1).append_column(
                    "ends", to_list_array(ends, [0, len(ends)])
                )

    scanned = blocks.repartition(get_shuffle_partitions(spark)).mapInArrow(
        find_separators, _SCANNED_BLOCK_SCHEMA
    )
    summarized = scanned.selectExpr(
        "*", "size(ends) AS n_ends", "array_max(ends) AS last"
    )
    return _blocks_to_documents(materialize(summarized))


def _read_tokens(uri: str, start: int, stop: int, dtype: np.dtype) -> np.ndarray:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        raw = file.read_at((stop - start) * dtype.itemsize, start * dtype.itemsize)
    return np.frombuffer(raw, dtype, stop - start)


def _blocks_to_documents(blocks: DataFrame) -> DataFrame:
    preceding = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max("last").over(preceding), F.lit(-1)).alias("end_before"),
    )
    has_trailing_tokens = "is_last AND coalesce(last, end_before) < stop - 1"
    joined = blocks.join(block_offsets, ["path", "first"]).withColumn(
        "ends", F.expr(f"if({has_trailing_tokens}, array_append(ends, stop), ends)")
    )
    return joined.selectExpr("*", "posexplode(ends) AS (place, end)").selectExpr(
        "path",
        "docs_before + place AS doc_no",
        "coalesce(get(ends, place - 1), end_before) + 1 AS start",
        "end - start AS n_tokens",
        "end < stop AS is_closed",
    )
