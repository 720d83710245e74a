"""Intermediate tables of multi-step jobs, kept in the cluster's shared folder."""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import new_output_path

#: The tables written by this process, each with the file system that holds it.
_written: list[tuple] = []

#: Whether Spark deletes a query's shuffle files when the query ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps then start from the written rows: nothing is computed twice,
    and a lost executor costs only the tasks it was running. Shuffle files go as soon
    as the rows are written; otherwise those of all steps would fill the disks until
    the driver collects its garbage. The table is deleted when the process ends, as
    DataFrames may read it until then.
    """
    spark = df.sparkSession
    folder = new_output_path(spark, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    _written.append((path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path))
    with _shuffles_freed(spark):
        df.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@atexit.register
def delete_stored() -> None:
    """Delete the tables that :func:`stored` wrote in this process."""
    while _written:
        files, path = _written.pop()
        files.delete(path, True)
