"""Session settings and shared folders.

Jobs take the caller's ``SparkSession``. ``configure`` applies the settings
the library relies on, and ``work_dir`` names a fresh folder under the
cluster's shared checkpoint directory for tables a job writes for itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects: adaptive execution (runtime broadcast choice,
#: partition coalescing and skew-join splitting) and UTC for any timestamp
#: shown to a user.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


#: Heap of a local session, whose executors are threads of the driver JVM.
LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str = "local[*]", app_name: str = "revlens", **conf: str) -> SparkSession:
    """A session for local runs and tests; clusters pass their own."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    A local session without either gets a fresh local folder; on a cluster
    this raises instead, since a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/revlens/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern``; other trouble raises.

    Tells a log that has not been started from one that cannot be read.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint root if unset."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


class Scratch:
    """Tables that one job writes for itself and that are deleted when it ends.

    Used as a context manager. ``table`` writes a frame as Parquet under the
    shared checkpoint root and reads it back, which cuts its lineage: a lost
    executor costs a re-read. ``result`` does the same outside the scratch
    folder, so what the job returns outlives it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.root = work_dir(spark, name)
        self.count = 0

    def table(self, frame: DataFrame) -> DataFrame:
        self.count += 1
        return write_and_read(frame, f"{self.root}/{self.count}")

    def result(self, frame: DataFrame) -> DataFrame:
        return write_and_read(frame, work_dir(self.spark, f"{self.name}-result"))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        if self.count:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to the new folder ``path`` as Parquet and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, name: str = "stage", small: bool = False) -> DataFrame:
    """Write ``frame`` once under the shared checkpoint root and read it from there.

    For intermediates that several branches of one job read: without it each
    branch would rescan and re-aggregate its input. Writing cuts the lineage,
    so a lost executor costs a re-read, not a recomputation. Large tables are
    written as Parquet (columnar, compressed, with file sizes that give
    adaptive execution real statistics); ``small`` tables of bounded size use
    a reliable ``checkpoint``, which costs less for a few rows.
    """
    spark = frame.sparkSession
    if small:
        ensure_checkpoint_dir(spark)
        return frame.checkpoint(eager=True)
    path = work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)
