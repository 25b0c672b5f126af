"""Writers for result tables and exports.

Stored tables are Parquet folders. `publish_table` gives readers an atomic
switch: each run writes a new version folder and then replaces a one-line
pointer file, so a reader sees either the old or the new table, never a
half-written one, and a stopped run can simply be started again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Taken from the session (`spark.checkpoint.dir` or the context's
    checkpoint directory). Only a local-mode session without one gets a
    fresh private folder, which is then also set as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cartwise-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the work root for one run of `job`."""
    return f"{work_root(spark)}/cartwise/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept in the shared folder, where it outlives executors."""
    work_root(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, path: str, name: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Store `df` as Parquet at `path` and return the stored table.

    The default mode fails if the table already exists. With `name`, the
    table is also registered in the session catalog under that name.
    """
    spark = df.sparkSession
    if name:
        df.write.mode(mode).option("path", path).format("parquet").saveAsTable(name)
        return spark.table(name)
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `df` as comma-separated text with a header line, as part files.

    NULL is written as an empty field, which the readers turn back into NULL.
    """
    df.write.mode(mode).option("header", True).csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    fs, target, jvm = _fs(spark, path)
    staging = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(staging, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(staging), fs.makeQualified(target), options)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, target, jvm = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def _new_version(root: str, name: str, version: str | None) -> str:
    """A folder that no earlier attempt at this version has written to."""
    attempt = uuid.uuid4().hex
    return f"{root.rstrip('/')}/{name}/v={version}.{attempt}" if version else f"{root.rstrip('/')}/{name}/v={attempt}"


def _switch_to(spark: SparkSession, folder: str) -> None:
    table, _, version = folder.rpartition("/")
    _write_text_atomically(spark, f"{table}/{POINTER}", version)


def publish_table(df: DataFrame, root: str, name: str, version: str | None = None) -> DataFrame:
    """Write `df` as a new version of table `name` under `root`, then switch
    readers to it atomically. Returns the published table.

    Every attempt writes a folder of its own, so a stopped run can be repeated
    under the same `version` while readers go on with what is published."""
    return df.sparkSession.read.parquet(publish_version(df, root, name, version))


def publish_version(df: DataFrame, root: str, name: str, version: str | None = None) -> str:
    """`publish_table`, returning the folder of the new version."""
    folder = _new_version(root, name, version)
    df.write.parquet(folder)
    _switch_to(df.sparkSession, folder)
    return folder


def publish_csv(df: DataFrame, root: str, name: str, version: str | None = None) -> str:
    """`export_csv` as a new version of `name`, published like a table.
    `published_folder` finds the latest."""
    folder = _new_version(root, name, version)
    export_csv(df, folder)
    _switch_to(df.sparkSession, folder)
    return folder


def published_folder(spark: SparkSession, root: str, name: str) -> str:
    """The folder that holds the current version of `name`."""
    current = _read_text(spark, f"{root.rstrip('/')}/{name}/{POINTER}")
    if current is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return f"{root.rstrip('/')}/{name}/{current.strip()}"


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table written by `publish_table`."""
    return spark.read.parquet(published_folder(spark, root, name))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """First line of a small text file on the cluster file system, or None."""
    return _read_text(spark, path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small single-line text file atomically."""
    _write_text_atomically(spark, path, text)
