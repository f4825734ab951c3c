"""Access to the stored Parquet tables and to the shared folder for durable job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Projections and filters applied later are pushed into the Parquet scan by Catalyst.
    """
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Where the files of a stored table lie, and the pattern of their names, for reading it as a stream.

    A table is one Parquet file, or a folder of part files as Spark writes it.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{name}.parquet"))
    system = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if system.getFileStatus(path).isDirectory():
        return os.path.join(folder, f"{name}.parquet"), "*.parquet"
    return folder, f"{name}.parquet"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and durable job output.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder, which is then registered as the
    session's checkpoint folder; on a cluster the setting is required, because a folder
    local to one machine would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (for example on HDFS "
            "or object storage) so that checkpoints and outputs survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="cellarml-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared root for one run of ``job``."""
    return os.path.join(shared_root(spark), f"{job}-{uuid.uuid4().hex}")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder; later steps read it and never recompute it."""
    session = df.sparkSession
    root = shared_root(session)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(root)
    return df.checkpoint()
