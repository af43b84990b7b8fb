"""Session settings and the shared folder that jobs use to cut lineage and keep state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: File bytes that pass between Spark and a Python worker together. A worker holds a few such parts at a time,
#: so its memory depends on this and on the largest file, not on the number of files.
BYTES_AT_ONCE = 8 * 1024 * 1024
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Settings the jobs are tuned for. AQE coalesces the small shuffles of audit queries, splits
# skewed join partitions (one site or one OCR job can hold a tenth of the rows) and turns joins
# into broadcasts only when their runtime size is below the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Raw PDFs are large values: Arrow batches to Python are bounded by rows and by bytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    BATCH_BYTES: str(BYTES_AT_ONCE),
    # Decoding costs about 0.4 s of CPU per MB of PDF; 64 MiB splits keep a task near half a minute.
    "spark.sql.files.maxPartitionBytes": str(64 * 1024 * 1024),
    # Paid remote calls must not be issued twice by a speculative copy of a task.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "papersift", **conf: str) -> SparkSession:
    """Return a session with ``RECOMMENDED_CONF`` plus ``conf`` (dots written as underscores are not translated)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints (``spark.checkpoint.dir``).

    Jobs write intermediate tables and streaming state below it so that a lost executor never
    loses work that a later stage depends on. A single-machine session (``local[...]`` master)
    without the setting gets a fresh folder of its own; on a cluster the setting is required,
    because a machine-local folder would vanish with the executor that wrote it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    import tempfile

    sc.setCheckpointDir(tempfile.mkdtemp(prefix="papersift-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/papersift/{purpose}/{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``papersift`` importable in Python workers (once per SparkContext).

    Clusters that install the package on every node need nothing; otherwise a zip of the package
    is added with ``addPyFile``, which Spark copies to each executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zip_path = tempfile.mkstemp(prefix="papersift-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(id(sc))


def bound_batches(spark: SparkSession) -> None:
    """Let this session hand file bytes to Python ``BYTES_AT_ONCE`` at a time, unless it has a setting of its own.

    Spark's default of 64 MiB costs each Python worker several times as much memory.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(BYTES_AT_ONCE))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly into the shared checkpoint folder.

    Used where a later stage re-reads a result many times or where recomputing it after a lost
    executor would repeat costly work (PDF decoding, file writes).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return the table read back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
