"""Session construction and the shared working folder for materialized state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for this workload on any cluster size: adaptive execution
# re-plans joins and shuffle sizes from runtime statistics and splits hot keys.
# Streaming state (re-sent line hashes, current review versions) grows with
# the feed, so it lives in RocksDB on local disk rather than on the JVM heap,
# with changelog checkpoints so each micro-batch uploads only what changed.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reviewlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    the cluster is expected to name a shared file system there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared location")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the working folder for one run of job ``name``."""
    return f"{work_dir(spark)}/reviewlens/{name}/{uuid.uuid4().hex}"


def materialize(df, expensive: bool = False):
    """Checkpoint ``df`` reliably to the shared checkpoint folder.

    An eager checkpoint evaluates its input twice (once to count, once to
    write the files). For an ``expensive`` input (a scan and aggregation of a
    large table) the input is cached first, so the second pass is a cache
    read; the cache is released once the files exist. The result reads only
    from the checkpoint files, so its lineage is cut either way.
    """
    work_dir(df.sparkSession)
    if not expensive:
        return df.checkpoint(eager=True)
    cached = df.cache()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder of the working folder, and read from there."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] if it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
