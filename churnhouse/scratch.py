"""Storage for intermediate results in the cluster's shared checkpoint folder, so that they survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from churnhouse.session import is_local
from churnhouse.sources.filesystem import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's folder under `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder.

    Raises:
        RuntimeError: If the session runs on a cluster and names no shared folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(
            f"{Folder(spark, configured_dir).uri.rstrip('/')}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that yields a unique path in the shared folder and deletes it on exit."""
    return Folder(spark, get_shared_folder(spark)).temporary_subfolder()


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage. Best for results that are read back in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame,
    base_dir: str | None = None,
    partition_col: str | None = None,
    **options: str,
) -> DataFrame:
    """Write `df` to Parquet and read it back, giving later steps column pruning and accurate size statistics.

    Pass a `temporary_folder` as `base_dir` unless the result is part of a job's return value. `options` are passed to
    the writer. Set `partition_col` to enable partition pruning on that column, which must not contain empty strings.
    """
    path = f"{base_dir or get_shared_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    writer = df.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, partitionBy=partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path)
