"""Session construction and shared storage locations.

Jobs that cut lineage or write side outputs (checkpoints, fitted models,
quarantine tables) use the folder the cluster names in ``spark.checkpoint.dir``.
That folder is expected to be on shared storage (HDFS, S3, ...), so nothing in
the library writes to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.creditpulse.outputDir"


def build_session(
    master: str | None = None,
    app_name: str = "creditpulse",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    AQE stays on so that joins against small aggregates become broadcast
    joins only after their runtime size is known, and so that skewed shuffle
    partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoint files of a run are removed by Spark once their data is no
        # longer referenced, so shared storage does not fill up run after run.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). A missing setting is an error: the caller decides where
    shared scratch data lives.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that checkpoint or write side outputs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with an eager reliable checkpoint.

    The rows are written to the shared checkpoint folder, so later stages
    (and recomputation after a lost executor) read them instead of re-running
    the plan. Persisting first was measured slower for wide frames: the
    columnar cache costs more than the checkpoint job it would save.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's side outputs (tables, models, reports).

    ``spark.creditpulse.outputDir`` wins; otherwise a ``creditpulse`` folder
    beside the checkpoints is used.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark).rstrip("/"), "creditpulse")
    return os.path.join(root, *parts)


def fresh_output_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under :func:`output_dir` for one run."""
    return output_dir(spark, *parts, uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def remove_fresh_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run made under :func:`fresh_output_dir`, once nothing reads it any more."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any Hadoop-compatible storage."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any Hadoop-compatible storage."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def tables_state(spark: SparkSession, tables_dir: str) -> tuple:
    """The folder with each table's files, bytes and time of change: another value once a table has changed."""
    fs, root = _fs(spark, tables_dir)
    entries = [(st.getPath(), st.getModificationTime()) for st in fs.listStatus(root)]
    sizes = [(str(path.getName()), changed, fs.getContentSummary(path)) for path, changed in entries]
    return tables_dir, tuple(sorted((name, changed, s.getFileCount(), s.getLength()) for name, changed, s in sizes))


def next_numbered_dir(spark: SparkSession, root: str, prefix: str = "run_") -> tuple[int, str]:
    """The next free ``<prefix>NNNN`` folder under ``root``; earlier ones are kept."""
    taken = [name[len(prefix):] for name in list_dir(spark, root) if name.startswith(prefix)]
    numbers = [int(t) for t in taken if t.isdigit()]
    n = max(numbers, default=0) + 1
    return n, os.path.join(root, f"{prefix}{n:04d}")
