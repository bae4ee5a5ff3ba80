"""Spark session helpers and the shared directory that lets jobs recover from executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chartwatch.sources.folder import Folder
from chartwatch.sources.outputs import write_table

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and training reuse more distinct plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing call sites adds milliseconds of overhead per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("chartwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map=_SESSION_DEFAULTS | (config or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _create_unique_dir(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_temp_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    return _create_unique_dir(spark, get_shared_dir(spark))


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def pin_partitions(df: DataFrame) -> DataFrame:
    """Return ``df`` with partitioning that stays fixed across jobs, without persisting any data.

    Spark otherwise recomputes file splits for each job, based on the cores available at the time.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary table, which has a known size and allows column pruning."""
    return write_table(df, f"{create_temp_dir(df.sparkSession)}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context. Lineage is kept so lost partitions can be recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _create_unique_dir(spark: SparkSession, parent: str) -> str:
    folder = Folder(spark, f"{parent}/chartwatch-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder.path
