"""Writing intermediate tables where every executor can read them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellarml.sources.tables import new_job_folder


#: With this setting Spark deletes a job's shuffle files when the job ends, not when the driver forgets its plan.
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _tidy(spark: SparkSession) -> Iterator[None]:
    """Writes within leave no shuffle files behind; what they wrote makes those useless."""
    before = spark.conf.get(TIDY, "false")
    spark.conf.set(TIDY, "true")
    try:
        yield
    finally:
        spark.conf.set(TIDY, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read again, for large intermediate tables."""
    path = new_job_folder(df.sparkSession, job)
    with _tidy(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Workspace:
    """Intermediate tables of one run, in a new shared folder.  Each can be removed once nothing reads it any more."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = new_job_folder(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as the table ``name`` and read again; later steps never compute it anew."""
        path = os.path.join(self._folder, name)
        with _tidy(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that ``store`` wrote."""
        for name in names:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self._folder, name))
            path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
