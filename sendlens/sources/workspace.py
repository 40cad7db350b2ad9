"""The shared work folder for intermediate tables, stream state and default outputs.

On a cluster this must be a folder every executor can reach (HDFS, S3, ...).
It is taken from the session's ``spark.checkpoint.dir`` setting so that
lineage cuts, stream checkpoints and scratch tables all live in the place
the cluster names for them.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster an unset folder is an error: a machine-local folder would
    not be visible to the executors. A local-mode session (one machine)
    without the setting gets a fresh temporary folder as its checkpoint
    directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for work files")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sendlens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path under the work root (not yet created)."""
    return f"{work_root(spark)}/sendlens/{purpose}-{uuid.uuid4().hex[:12]}"


def default_output_dir(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """Where a job over ``source_dir`` writes when no folder is named: the same on every run."""
    key = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/sendlens/{purpose}-of-{key}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def file_sizes(spark: SparkSession, path: str, deep: bool = False) -> dict[str, int]:
    """The files in a folder with their sizes, by path within it; none if it does not exist."""
    return {name: size for name, size, _ in _files(spark, path, deep)}


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """All files in the folders, or under the names, that match a pattern; hidden ones left out."""
    fs, p = _fs_path(spark, pattern)
    out = []
    for status in fs.globStatus(p) or []:
        path = status.getPath().toString()
        names = file_sizes(spark, path, deep=True)
        out += [f"{path}/{name}".rstrip("/") for name in names if not name.rpartition("/")[2].startswith(("_", "."))]
    return out


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes whenever a file of these tables is added, removed or written anew."""
    known = hashlib.sha256()
    for path in paths:
        for file in sorted(_files(spark, path, deep=True)):
            known.update(repr((path, *file)).encode())
    return known.hexdigest()


def _files(spark: SparkSession, path: str, deep: bool) -> list[tuple[str, int, int]]:
    """(path within the folder, bytes, time of change) of each file; of a file, itself."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    root, found, out = fs.getFileStatus(p).getPath().toUri().getPath(), fs.listFiles(p, deep), []
    while found.hasNext():
        status = found.next()
        name = status.getPath().toUri().getPath()[len(root) :].lstrip("/")
        out.append((name, status.getLen(), status.getModificationTime()))
    return out


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that readers see whole or not at all; FileExistsError if it is there."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    part = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(part)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    try:
        # Unlike the file system's own rename, this one never replaces a file.
        context.rename(part, p, spark.sparkContext._gateway.new_array(rename, 0))
    except Py4JJavaError as error:
        fs.delete(part, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            raise FileExistsError(path) from None
        raise


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (scratch data only)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
