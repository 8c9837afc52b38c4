"""Persist intermediate data to shared storage so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stowline.sources.folders import join_path, resolve_hadoop_path
from stowline.sources.sinks import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for this application under the shared checkpoint directory."""
    app_folder = f"stowline-{spark.sparkContext.applicationId}"
    folder = join_path(
        _get_checkpoint_dir(spark), app_folder, f"{prefix}-{uuid.uuid4().hex}"
    )
    _scoped_folders.get([]).append(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a scratch folder for a one-off run."""
    return new_scratch_folder(spark, "output") if output is None else str(output)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Unlike ``DataFrame.checkpoint``, writing a table gives Spark accurate size statistics for safe
    broadcast decisions, and lets readers prune columns and skip row groups.
    """
    return write_table(df, new_scratch_folder(df.sparkSession, "step"), "rows")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Write results before leaving it."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stowline-"))
    return sc.getCheckpointDir()
