"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakeline.errors import WakelineError
from wakeline.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.split("[")[0] != "local":
        raise WakelineError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, removed when the application or enclosing ``scratch_scope`` exits."""
    folder = TemporaryFolder(spark, shared_root(spark))
    if (scope := _current_scope.get()) is not None:
        scope.callback(folder.remove)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders created inside this block or decorated function.

    Use for steps that return no DataFrame, so that streams and long-running loads do not fill shared storage.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``reader_session`` if given.

    This truncates the lineage like a checkpoint, but downstream steps also get column pruning and accurate
    size statistics for join planning.
    """
    spark = reader_session or rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
