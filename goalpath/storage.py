"""Where tables are read from and where jobs keep the data they write.

Jobs that cut lineage or persist results write under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "goalpath.workspace.root"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up on first use.

    On a cluster the folder must be named in ``spark.checkpoint.dir``.  A local
    session without it (tests, notebooks) gets a new private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="goalpath-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared folder for one job's outputs."""
    base = shared_dir(spark)
    return join_path(base, f"goalpath-{kind}-{uuid.uuid4().hex}")


def workspace_root(spark: SparkSession) -> str:
    """Root of analysts' workspaces: ``goalpath.workspace.root`` or a shared default."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured
    return join_path(shared_dir(spark), "goalpath-workspaces")


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs (``hdfs://``, ``s3a://``) alike."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def cut_lineage(df: DataFrame, kind: str = "table") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used where later steps read the same rows in several passes and must see
    identical values, even if executors are lost and tasks re-run.  Unlike an
    RDD checkpoint, the rows are computed once, and later reads prune columns
    and push filters into the scan.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def publish_files(spark: SparkSession, folder: str, root: str) -> None:
    """Move the only file of each ``file_name=<name>`` folder in ``folder`` to ``root/<name>``.

    ``folder`` is a table just written with ``partitionBy("file_name")`` and one
    task for each name.  Files are moved one by one; a file that is already
    there is an error.
    """
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    fs = path_of(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for part in fs.globStatus(path_of(join_path(folder, "file_name=*", "part-*"))) or []:
        name = unquote(part.getPath().getParent().getName().removeprefix("file_name="))
        target = path_of(join_path(root, name))
        fs.mkdirs(target.getParent())
        if not fs.rename(part.getPath(), target):
            raise FileExistsError(f"{target} could not be written")
