"""List folders and manage small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def validate_path_segment(name: str) -> str:
    """Check that ``name`` is a single folder name with no path traversal, and return it."""
    if not re.fullmatch(r"[^\W_][\w .-]*", name):
        raise ValueError(f"{name!r} cannot be used as a folder name")
    return name


def list_folder(
    spark: SparkSession, folder: str, missing_ok: bool = False
) -> list[str]:
    """Return the sorted names of the entries directly inside ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
    if missing_ok:
        return []
    raise FileNotFoundError(f"folder not found: {folder}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_folder(spark: SparkSession, folder: str) -> None:
    if not exists(spark, folder):
        raise FileNotFoundError(f"folder not found: {folder}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if overwriting ``path`` would delete anything other than previous Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        spark_outputs = fs.globStatus(hadoop_path.suffix("/{part-*,*=*,_*,.*}"))
        if len(spark_outputs or ()) < len(fs.listStatus(hadoop_path)):
            raise FileExistsError(f"{path} holds files that are not an earlier output")


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a fully written file or folder to its final path, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, staging_path)[1], target_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a new small file."""
    staging_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
