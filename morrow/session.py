"""SparkSession setup and session utilities shared by all jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
MAX_CONCURRENT_ACTIONS = 6

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run in any other session, in any time zone."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a call site for every column expression slows plan building down by a third.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Streaming and batched jobs rerun the same plans; these two settings let them reuse the generated code.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Large enough to buffer a window partition with forty years of daily rows in an in-memory array.
        "spark.sql.windowExec.buffer.in.memory.threshold": "16384",
    }
    builder = SparkSession.builder.appName("morrow").config(
        map=defaults | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_path(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``, which a cluster must set.

    Only a session that runs in a single process may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="morrow-"))
    return configured_dir or sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, a proxy for the expected data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the block finishes, rather than at the next garbage collection.

    Has no effect if the session already sets the cleanup option explicitly.
    """
    if was_unset := spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_path(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow join input and broadcast it if it has at most ``max_rows`` rows; otherwise the join shuffles."""
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
