"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from adweir.sources.files import HadoopFileSystem

_log = logging.getLogger(__name__)
_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_current_scratch_dir: ContextVar[str | None] = ContextVar(
    "scratch_folder", default=None
)


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Generate and log a unique scratch directory path that all executors can access."""
    path = _new_scratch_path(spark, label)
    _log.info("writing %s to %s", label, path)
    return path


def materialize(
    df: DataFrame, spark: SparkSession | None = None, *, apart_by: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch space and read it back, in its own session or the given one.

    This truncates the lineage, avoids recomputation, and gives the optimizer accurate size
    statistics. The files are kept until the enclosing :func:`scratch_scope` or application ends.
    ``apart_by`` names a low-cardinality column to partition by, which enables partition pruning.
    """
    spark = spark or df.sparkSession
    scope_dir = _current_scratch_dir.get()
    path = (
        f"{scope_dir}/{uuid4().hex}"
        if scope_dir
        else _new_scratch_path(spark, "scratch")
    )
    df.write.parquet(path, partitionBy=apart_by)
    if not scope_dir:
        HadoopFileSystem(spark).remove_at_exit(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running streams don't fill the disk."""
    scope_dir = _new_scratch_path(spark, "scratch")
    token = _current_scratch_dir.set(scope_dir)
    try:
        yield
    finally:
        _current_scratch_dir.reset(token)
        HadoopFileSystem(spark).remove(scope_dir)


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adweir-"))
    return sc.getCheckpointDir()
