"""Where jobs keep the state and tables they write.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``; it
must be visible to every executor (HDFS, S3, a shared mount).  Only a local session may
leave it unset; its warehouse folder is used then.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master) is None:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of a job; a fresh run id unless one is given."""
    return f"{checkpoint_root(spark)}/{job}/{run or uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None when it does not exist."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see either its old or its new text, never a part."""
    jvm, draft = spark.sparkContext._jvm, f"{path}.{uuid.uuid4().hex}"
    fs, source = hadoop_fs(spark, draft)
    out = fs.create(source, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(source, target, overwrite)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote itself."""
    fs, p = hadoop_fs(spark, path)
    fs.delete(p, True)
