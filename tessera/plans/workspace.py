"""Where jobs keep their intermediate and output folders.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(storage every executor can reach).  Where that is unset they use the SQL
warehouse folder, provided the session runs on one machine or the warehouse is
in a shared store.  Each job run gets its own folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The configured checkpoint folder, else the warehouse folder.

    Raises ``ValueError`` on a cluster whose only candidate is a machine-local
    warehouse folder, which executors could not share.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        local_files = root.startswith("file:") or "://" not in root
        if local_files and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of ``job``: ``<root>/tessera/<job>/<run>``."""
    run = run or uuid.uuid4().hex
    return f"{shared_root(spark)}/tessera/{job}/{run}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of ``job`` and read it back.

    Cuts the lineage: later steps read files that outlive any executor.
    """
    spark = df.sparkSession
    path = job_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reaches."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
