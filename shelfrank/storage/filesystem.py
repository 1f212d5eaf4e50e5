"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import posixpath
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders that match a glob pattern, excluding hidden ones."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    paths = [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]
    return [path for path in paths if not is_hidden(path)]


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip this file as hidden, as they do marker and checksum files."""
    return posixpath.basename(path).startswith(("_", "."))


def walk_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the paths of all files at or under ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        yield file_iterator.next().getPath().toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
