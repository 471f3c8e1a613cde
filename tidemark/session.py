"""Session settings the operators rely on, and the shared work folder.

Event-time arithmetic is done on epoch numbers and UTC instants, so results do
not depend on the session zone; the zone is still pinned to UTC so that
timestamps print and collect as UTC.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only what has been measured: no broadcast from size estimates
    # at planning time; adaptive execution broadcasts a join side once its
    # actual shuffle output is known to be below the limit.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # Python workers receive Arrow batches for pandas functions.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Session windows merge rows within each input partition before the
    # shuffle, so a busy sensor ships sessions rather than rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Keyed stream state lives in RocksDB, beyond the executors' heap; no batch
    # runs without input just to drop old state.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A running count of the stored rows would cost one more lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session and ship the package."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``tidemark`` importable in Python workers (once per SparkContext).

    Pandas functions, table functions and keyed processes run library code
    in the workers.  The package is zipped on the driver and added with
    ``addPyFile``; Spark then serves the archive to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tidemark_shipped", False):
        return
    import zipfile

    import tidemark

    package = os.path.dirname(os.path.abspath(tidemark.__file__))
    parent = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="tidemark-code-"), "tidemark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    sc._tidemark_shipped = True


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session with ``name`` set to ``value`` meanwhile."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def one_pass_writes(spark: SparkSession):
    """Let tasks that write to a few folders keep a file open in each, instead of sorting their rows by folder first."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "20")


def state_by_cores(spark: SparkSession):
    """Let streams started meanwhile keep their state in two partitions per core, if that is fewer than the session's shuffles have.

    Every batch opens and saves a store, and mostly a Python worker, for each
    partition.  For streams whose batches are of bounded size.
    """
    name = "spark.sql.shuffle.partitions"
    return setting(spark, name, str(min(int(spark.conf.get(name)), 2 * spark.sparkContext.defaultParallelism)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  A
    local session without it gets a fresh folder under the system temp dir,
    which is only acceptable because all its tasks share one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for jobs that "
                "keep state or write intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Cuts the lineage: executors lost later cost no more than a new read.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
