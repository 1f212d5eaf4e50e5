"""Versioned output folders, where an overwrite adds a version and never deletes existing data.

Every write goes to a new numbered subfolder such as ``v000003-full``, and is committed once Spark writes
its ``_SUCCESS`` marker. An interrupted job therefore leaves the previous output readable, even on
object stores. Each folder supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.storage import filesystem

FULL = "full"
APPEND = "append"
UPSERT = "upsert"
COMPACT = "compact"

_VERSION_NAME_PATTERN = re.compile(
    rf"v(\d+)-({FULL}|{APPEND}|{UPSERT}|{COMPACT})(?:-(.+))?"
)

_SUCCESS_MARKER_OPTION = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Version:
    """A single write: a ``FULL`` overwrite, an ``APPEND`` or ``UPSERT`` delta, or a ``COMPACT`` of some partitions.

    ``tag`` identifies the input of the write.
    """

    number: int
    kind: str
    tag: str | None
    path: str

    def is_finished(self, spark: SparkSession) -> bool:
        """Return whether the write has been committed."""
        return filesystem.exists(spark, f"{self.path}/_SUCCESS")


class VersionHistory:
    """Caches a folder's versions, so that a job that writes repeatedly need not list the folder each time.

    Every write after the first records its version number in ``_started``. The cache is refreshed only when
    a marker there shows that a newer version has been started.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known: list[Version] = []

    def newest_first(self) -> Iterator[Version]:
        """Return all versions, newest first, including uncommitted ones."""
        if not self._known or filesystem.exists(
            self._spark, self._mark(self._known[-1].number + 1)
        ):
            self._known = list_versions(self._spark, self._folder)
        return reversed(self._known)

    def next_number(self) -> int:
        """Return the next version number. The numbers of uncommitted versions are not reused."""
        return next((version.number for version in self.newest_first()), 0) + 1

    def add(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        *partition_by: str,
        **options: str,
    ) -> Version:
        """Write ``df`` to Parquet as the next version."""
        number = self.next_number()
        version = Version(
            number, kind, tag, _version_path(self._folder, number, kind, tag)
        )
        if self._known:
            filesystem.make_folder(self._spark, self._mark(number))
        writer = df.write.options(**options).option(*_SUCCESS_MARKER_OPTION)
        writer.parquet(version.path, partitionBy=list(partition_by) or None)
        self._known = [
            *(cached for cached in self._known if cached.number < number),
            version,
        ]
        return version

    def _mark(self, number: int) -> str:
        return f"{self._folder}/_started/{number}"


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return all versions in a folder, oldest first, including uncommitted ones."""
    matches = filter(
        None,
        map(
            _VERSION_NAME_PATTERN.fullmatch, filesystem.list_child_names(spark, folder)
        ),
    )
    versions = [
        Version(int(match[1]), match[2], match[3], f"{folder}/{match[0]}")
        for match in matches
    ]
    return sorted(versions, key=lambda version: version.number)


def list_live_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the versions visible to readers: the latest committed full version and all later committed ones."""
    live_versions = []
    for version in reversed(list_versions(spark, folder)):
        if version.is_finished(spark):
            live_versions.append(version)
            if version.kind == FULL:
                break
    return live_versions[::-1]


def list_superseded_paths(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the paths of superseded versions and partitions in ``folder``, for retention cleanup.

    Keep the ``_SUCCESS`` file of a tagged version for as long as its input may be replayed.
    """
    live_versions = list_live_versions(spark, folder)
    for name in _list_visible_names(spark, folder):
        if not (match := _VERSION_NAME_PATTERN.fullmatch(name)):
            yield from list_superseded_paths(spark, f"{folder}/{name}")
        elif live_versions and int(match[1]) < live_versions[0].number:
            yield f"{folder}/{name}"
    compacted = set()
    for version in reversed(live_versions):
        partitions = (
            _list_visible_names(spark, version.path)
            if compacted or version.kind == COMPACT
            else []
        )
        yield from (
            f"{version.path}/{name}" for name in partitions if name in compacted
        )
        if version.kind == COMPACT:
            compacted.update(partitions)


def resolve_input_paths(spark: SparkSession, path: str) -> list[str]:
    """Resolve a versioned folder, plain folder, file or glob pattern to the paths to read."""
    if not filesystem.exists(spark, path):
        if matches := filesystem.glob_paths(spark, path):
            return matches
        raise FileNotFoundError(f"input not found: {path}")
    if not list_versions(spark, path):
        return [str(path)]
    live_versions = list_live_versions(spark, path)
    if not live_versions:
        raise FileNotFoundError(f"no finished version in {path}")
    return [version.path for version in live_versions]


def publish(
    df: DataFrame, folder: str, file_format: str = "parquet", **options: str
) -> str:
    """Write ``df`` as a new full version of ``folder`` and return the version's path."""
    path = _next_version_path(df.sparkSession, folder)
    df.write.format(file_format).options(**options).option(
        *_SUCCESS_MARKER_OPTION
    ).save(path)
    return path


def publish_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new full version of ``folder``, in UTF-8 CSV with a header."""
    return publish(df, folder, "csv", **CSV_OPTIONS)


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of a new full version that spans several writes, and commit it if the block succeeds."""
    path = _next_version_path(spark, folder)
    yield path
    filesystem.create_text_file(spark, f"{path}/_SUCCESS", "")


def _list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        name
        for name in filesystem.list_child_names(spark, folder)
        if not filesystem.is_hidden(name)
    )


def _next_version_path(spark: SparkSession, folder: str) -> str:
    return _version_path(
        folder, VersionHistory(spark, folder).next_number(), FULL, None
    )


def _version_path(folder: str, number: int, kind: str, tag: str | None) -> str:
    return f"{folder}/v{number:06d}-{kind}" + (f"-{tag}" if tag else "")
