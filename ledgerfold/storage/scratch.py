"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.session import default_settings
from ledgerfold.storage.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MATERIALIZE_SETTINGS = {
    # Shuffle files are not needed after materialization. By default, Spark keeps them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit off-heap memory use: each Arrow batch sent to Python is held in several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted when the application exits."""
    return _create_folder(spark, purpose)[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created inside the context. Intended for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, to truncate lineage and get accurate size statistics."""
    spark = df.sparkSession
    folder, cleanup = _create_folder(spark, "step")
    with default_settings(spark, MATERIALIZE_SETTINGS):
        df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def _create_folder(spark: SparkSession, purpose: str) -> tuple[str, Callable[[], None]]:
    root = Folder(spark, _get_shared_root(spark))
    path = root.new_subfolder(f"ledgerfold-{purpose}", temporary=True)
    cleanup = partial(root.discard_own, path)
    if scope := _scope.get():
        scope.callback(cleanup)
    return path, cleanup


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"
