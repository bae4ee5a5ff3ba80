"""Skew-tolerant joins against lookup tables of any size."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the number of rows per key that share a salt value.
_SALT_BITS = 12


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold.strip().lower()).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit)
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold_bytes
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], position_expr: str
) -> DataFrame:
    """Left-join ``df``, which may have skewed keys, to a lookup table with one row per key.

    The lookup table is broadcast if it passes `fits_broadcast`. Otherwise the join is salted by
    bucketing ``position_expr``, a row's integer position within its key, into blocks of 4,096.
    Lookup rows are replicated once per salt value present, so hot keys are spread in proportion to
    their size and small keys add no overhead.
    """
    join_keys = list(join_keys)
    salted = df.withColumn(
        "_salt", F.expr(f"shiftright({position_expr}, {_SALT_BITS})")
    )
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, "left")
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, join_keys)
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], "left").drop("_salt")
