"""Working storage that outlives an executor: the shared folder in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from trendloom.sources import files

_CHECKPOINT_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may go without one; it gets a temporary folder.
    """
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="trendloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, for jobs with no explicit output path."""
    return f"{get_checkpoint_dir(spark)}/trendloom-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint directory, truncating its lineage.

    Unlike ``DataFrame.checkpoint``, a table supports column pruning and gives the planner accurate
    size statistics. An inherited size estimate would be squared by every self-join of an iterative
    job, eventually stalling query planning. The folder created by this call is deleted by
    ``release_checkpoints``, or otherwise on application exit.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark)
    df.write.partitionBy(*partition_by).parquet(folder, mode="errorifexists")
    file_system, hadoop_path = files.get_fs_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    checkpoint_df = spark.read.schema(df.schema).parquet(folder)
    _CHECKPOINT_FOLDERS[checkpoint_df] = folder
    return checkpoint_df


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files backing ``checkpoint`` results, which must not be read afterwards.

    Other DataFrames are ignored, so only folders created by this application can be deleted.
    """
    for checkpoint_df in checkpoints:
        if folder := _CHECKPOINT_FOLDERS.pop(checkpoint_df, None):
            file_system, hadoop_path = files.get_fs_and_path(
                checkpoint_df.sparkSession, folder
            )
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def temporary(df: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Checkpoint ``df`` for the duration of a ``with`` block, such as one micro-batch."""
    checkpoint_df = checkpoint(df, partition_by)
    try:
        yield checkpoint_df
    finally:
        release_checkpoints(checkpoint_df)


def replace_checkpoint(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Checkpoint the next iteration's state and release the previous checkpoint."""
    checkpoint_df = checkpoint(df)
    release_checkpoints(previous_df)
    return checkpoint_df
