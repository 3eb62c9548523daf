"""Folder and commit marker utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def list_entries(spark: SparkSession, path: str) -> dict[str, bool]:
    """Map each name directly under ``path`` to whether it is a folder, skipping hidden entries."""
    fs, folder = _get_fs_and_path(spark, path)
    entries = fs.listStatus(folder) if fs.exists(folder) else []
    named_entries = ((entry.getPath().getName(), entry) for entry in entries)
    return {
        name: entry.isDirectory()
        for name, entry in named_entries
        if not name.startswith(("_", "."))
    }


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    return sorted(
        name for name, is_folder in list_entries(spark, path).items() if is_folder
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partitions directly under ``path``."""
    prefix = f"{column}="
    return [
        name[len(prefix) :]
        for name in list_subfolders(spark, path)
        if name.startswith(prefix)
    ]


def get_commit_time(spark: SparkSession, path: str) -> int | None:
    """Return the commit time of ``path`` in epoch milliseconds, or ``None`` if uncommitted.

    Spark adds the ``_SUCCESS`` marker only after every task's output is committed.
    """
    fs, marker = _get_fs_and_path(spark, f"{path}/_SUCCESS")
    if not fs.exists(marker):
        return None
    return fs.getFileStatus(marker).getModificationTime()


def get_last_modified_time(spark: SparkSession, path: str) -> int | None:
    """Return the latest modification time directly under ``path``, or ``None`` if it is empty."""
    fs, folder = _get_fs_and_path(spark, path)
    entries = fs.listStatus(folder) if fs.exists(folder) else []
    return max((entry.getModificationTime() for entry in entries), default=None)


def try_commit_staged(spark: SparkSession, staging_path: str, path: str) -> bool:
    """Move a folder staged by this run to ``path`` and add a ``_SUCCESS`` marker.

    Return ``False`` without changing anything if ``path`` exists or is on another file system.
    """
    (fs, source), (target_fs, target) = _get_fs_and_path(
        spark, staging_path
    ), _get_fs_and_path(spark, path)
    if not fs.getUri().equals(target_fs.getUri()):
        return False
    if fs.exists(target) or not fs.exists(source):
        return False
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        return False
    return fs.createNewFile(target.suffix("/_SUCCESS"))


@contextmanager
def staging_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a unique staging path under ``root``, hidden from readers and deleted on exit."""
    path = f"{root.rstrip('/')}/_staged-{uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def replace_file(spark: SparkSession, source_path: str, path: str) -> None:
    """Move ``source_path`` to ``path``, overwriting it. Atomic on local disks and HDFS."""
    (fs, source), (_, target) = _get_fs_and_path(spark, source_path), _get_fs_and_path(
        spark, path
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    if fs.getUri().getScheme() == "file":
        # The session's local file system may be Hive's, which has no atomic replacement.
        local_fs = hadoop.LocalFileSystem()
        local_fs.initialize(fs.getUri(), fs.getConf())
        if not local_fs.rename(source, target):
            raise OSError(f"cannot write the new version of {path}")
        return
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(source, target, options)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small settings file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def paths_overlap(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    first, second = (f"{qualify_path(spark, p)}/" for p in (path, other_path))
    return first.startswith(second) or second.startswith(first)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
