"""Session settings and the shared folder for durable intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # checkpoints go when nothing refers to them any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # streaming state (line de-duplication keys, window sums) lives in RocksDB
    # on local disk with changelog checkpoints, not on the executor heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "orderlens", master: str | None = None, **conf) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is ``spark.checkpoint.dir`` from the session. When that is unset and
    Spark runs in local mode, a fresh folder is created and set; on a cluster an
    unset folder is an error, because a machine-local folder would be lost with
    its executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for durable checkpoints"
            )
        folder = tempfile.mkdtemp(prefix="orderlens-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/{name}/{uuid.uuid4().hex}"


def durable(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two branches of a plan must see identical rows (for example a
    sampled range partitioning) and where recomputation after a lost executor
    must not change results.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffled_over(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Deal every shuffle of the queries that run inside over ``tasks`` tasks, none of them merged.

    For steps whose tasks need far more memory than the bytes they read let Spark guess.
    """
    wanted = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
