"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the context's folder."""
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    return value or spark.sparkContext.getCheckpointDir() or None


def shared_dir(spark: SparkSession) -> str:
    """A folder that the driver and all executors see.

    The checkpoint folder where the cluster names one, else a folder beside the catalog's
    warehouse, which every executor can reach as well.
    """
    folder = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "-scratch"
    return folder.rstrip("/")


def write_scratch(df: DataFrame, area: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    A written table cuts the lineage, survives lost executors and starts a fresh plan with
    statistics from its files; a checkpointed plan would keep the estimates of all it replaces.
    """
    path = f"{shared_dir(df.sparkSession)}/{area}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``write_scratch`` made earlier in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder where it is missing, on whatever file system the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Hold session settings while a job writes its tables, then put back what was there."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
