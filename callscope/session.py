"""Session settings the reports rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every report assumes: UTC session clock, ANSI arithmetic, AQE on so that
# the physical join strategy, partition counts and skew splits are decided from
# runtime statistics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "200",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "callscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """Let Python workers of this session get ``size`` bytes of rows at a time, unless it has a limit already.

    By default Spark sends 10,000 rows or 64 MB.  Of long texts, each task then holds several
    such batches in the executor and in its worker.  The limit stays set, as Spark reads it
    when a result is computed.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, size)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging tables and streaming state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session with no
    such setting gets a fresh temporary folder, which is then registered as the
    session's checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="callscope-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, for tables a job writes for itself."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root."""
    return scratch_path(spark, "runs", f"{name}-{os.getpid()}-{os.urandom(6).hex()}")


def materialize(df, path: str):
    """Write ``df`` as Parquet at ``path`` and read it back: the plan is computed once
    and later steps start from the stored table, not from its lineage.  Shuffle files of
    the write go as soon as it is done."""
    conf, clean = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(clean, "false")
    conf.set(clean, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        conf.set(clean, before)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that its path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the current run created for itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
