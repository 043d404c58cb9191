"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalogrec.session import overridden
from catalogrec.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="catalogrec-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, or a new path in the shared directory that is not cleaned up."""
    return path or files.join_path(
        shared_folder(spark), f"catalogrec-out-{uuid.uuid4().hex}"
    )


def working_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, or a new scratch path deleted no later than application exit."""
    if path:
        return path
    parent = _step_folder.get() or _scratch_folder(spark, shared_folder(spark))
    return files.join_path(parent, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a ``working_folder`` and reading it back.

    The copy survives executor loss, truncates the lineage of iterative jobs, and gives the
    optimizer accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    path = working_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """``materialize`` a DataFrame and evaluate the aggregates during the write."""
    observation = Observation()
    metric_exprs = {f"value_{i}": expr for i, expr in enumerate(aggregates)}
    materialized_df = materialize(
        df.observe(
            observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
        )
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in metric_exprs]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """``materialize`` a DataFrame and count its rows without a second pass."""
    materialized_df, (count,) = materialize_with_metrics(df, F.count("*"))
    return materialized_df, count


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted as soon as their query finishes."""
    return overridden(spark, SHUFFLE_CLEANUP_SETTING, "true")


def tidy[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and free its scratch space.

    Shuffle files are deleted as soon as their query finishes, and intermediate tables are deleted
    when the step returns.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        with (
            files.passing_folder(spark, working_folder(spark)) as step_dir,
            eager_shuffle_cleanup(spark),
        ):
            token = _step_folder.set(step_dir)
            try:
                result_df = step(df, *args, **kwargs)
            finally:
                _step_folder.reset(token)
            return materialize(result_df)

    return wrapper


@cache
def _scratch_folder(spark: SparkSession, parent: str) -> str:
    scratch_dir = files.join_path(parent, f"catalogrec-scratch-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, scratch_dir)
    return scratch_dir
