"""Streaming deduplication that tolerates heavily skewed keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, with no watermark. Only the keys are held in state.

    Streaming ``dropDuplicates`` has no map-side combine, so all duplicates of a hot key would be
    shuffled to one task. To avoid this, each Arrow batch is deduplicated first.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(np.asarray(first_rows["_row_min"]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )
