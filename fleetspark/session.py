"""Session settings and the shared work folder.

Jobs that write intermediate or target tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, S3, ...), because any executor may be lost and its replacement
must find the data.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for date arithmetic, adaptive
# execution for runtime re-planning (partition coalescing, skew-join splits,
# broadcast of sides measured small at runtime), Arrow for pandas transfer.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster.  Shuffles start with many partitions and
# adaptive execution coalesces them to ~256 MB each from measured sizes, so one
# setting serves every job size; a partition far above the median is split
# for joins; scans read 256 MB splits; stream state that grows with the number
# of keys (running totals, per-partition lateness) lives in RocksDB rather
# than on the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fleetspark", extra: dict | None = None,
                  cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster the launcher usually supplies the master; pass ``master=None``
    to leave it to the launcher, and ``cluster=True`` for
    :data:`CLUSTER_SETTINGS` (``shuffle_partitions`` is then ignored).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if cluster:
        conf.update(CLUSTER_SETTINGS)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when the session has
    none (a laptop or a unit test) does it create a private folder and set it,
    so that a cluster setting is never overridden.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="fleetspark-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root.

    Each run gets its own folder, so concurrent or repeated runs never read or
    overwrite each other's files.
    """
    return f"{checkpoint_root(spark)}/fleetspark/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python on executors (Arrow-batched decoding, stateful
    pandas steps) pickle functions by module path, so the executors need the
    package.  It is zipped in memory once per Spark application, written
    through Hadoop's file system API into the shared checkpoint folder (HDFS,
    S3 or a local path alike) and added with ``addPyFile``, which hands it to
    current and future executors.
    """
    import hashlib
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    data = buffer.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    target = f"{checkpoint_root(spark)}/fleetspark/pyfiles/{app}/fleetspark-{digest}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
