"""Parquet tables with a declared schema, atomic writes and optional exactly-once semantics."""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.session import create_empty_df
from shelfrank.storage import filesystem, versions

# Reads slow down as deltas accumulate, so a partition is compacted once it has this many.
COMPACT_AFTER = 32

# Number of hash partitions for a new keyed table. An existing table keeps its partition count.
PARTITIONS_SETTING = "spark.shelfrank.keyedTable.partitions"
DEFAULT_PARTITIONS = 8

_PARTITION_NAME_PATTERN = re.compile(r"part_of_(\d+)=(\d+)")


class StoredTable:
    """A table that supports full overwrites and appends.

    A write may have a ``tag`` that identifies its input, such as a delivery. The tag is committed atomically with
    the rows, so a restarted job can tell which inputs were applied. ``options`` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, **options: str):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self._options = options
        self._types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        self._history = versions.VersionHistory(spark, self.folder)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(
            version.is_finished(self.spark) for version in self._history.newest_first()
        )

    def has_applied(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(
            version.tag == tag and version.is_finished(self.spark)
            for version in self._history.newest_first()
        )

    def last_tag(self) -> str | None:
        """Return the most recently committed tag, if any."""
        tagged_versions = (
            version for version in self._history.newest_first() if version.tag
        )
        return next(
            (
                version.tag
                for version in tagged_versions
                if version.is_finished(self.spark)
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. It is empty before the first write."""
        return self._scan(
            [
                version.path
                for version in versions.list_live_versions(self.spark, self.folder)
            ],
            self.schema,
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        version = self._history.add(
            df.select(*self._declared()), versions.FULL, tag, **self._options
        )
        return self._scan([version.path], self.schema)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df``, unless ``tag`` has already been applied."""
        if not (tag and self.has_applied(tag)):
            self._history.add(
                df.select(*self._declared()), versions.APPEND, tag, **self._options
            )

    def _declared(self) -> list[Column]:
        return [F.col(name).cast(data_type) for name, data_type in self._types.items()]

    def _scan(self, paths: Sequence[str], schema: str) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per non-null key, updated by upserts.

    Every write is plain Parquet, hash-partitioned by ``looked_up_by`` (the key, or a subset of its columns)
    and sorted by key. An upsert writes only a delta, and readers take the latest row for each key. A lookup
    scans only the partitions that its keys hash to, and each partition is compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        looked_up_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema)
        self.key = list(key)
        self.looked_up_by = list(looked_up_by or key)
        self._partition_count = int(
            spark.conf.get(PARTITIONS_SETTING, str(DEFAULT_PARTITIONS))
        )
        self._partitions_of: dict[versions.Version, dict[int, str]] = {}

    def read(self) -> DataFrame:
        return self._merged(self._live_folders().values())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on the ``looked_up_by`` columns. ``keys_df`` is evaluated twice."""
        live_folders = self._live_folders()
        lookup_df = keys_df.select(*self.looked_up_by)
        part_ids = (
            [row[0] for row in lookup_df.select(self._partition()).distinct().collect()]
            if live_folders
            else []
        )
        stored_df = self._scan_with_marks(
            [folder for part_id in part_ids for folder in live_folders.get(part_id, [])]
        )
        return self._newest(
            stored_df.join(lookup_df.distinct(), self.looked_up_by, "left_semi")
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        self._write(df, versions.FULL, tag, F.lit(False))
        return self.read()

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        self.upsert(df, tag)

    def upsert(
        self, df: DataFrame, tag: str | None = None, delete_when: Column | None = None
    ) -> None:
        """Insert or update one row per key, unless ``tag`` has already been applied.

        Rows that match ``delete_when`` are written as tombstones, which delete their keys.
        """
        if tag and self.has_applied(tag):
            return
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        self._write(
            df,
            versions.UPSERT if self._live_folders() else versions.FULL,
            tag,
            is_deleted,
        )
        to_compact = {
            part_id: paths
            for part_id, paths in self._live_folders().items()
            if len(paths) > COMPACT_AFTER
        }
        if to_compact:
            compacted = self._write(
                self._merged(to_compact.values()), versions.COMPACT, None, F.lit(False)
            )
            # Spark does not create a folder for a partition whose rows have all been deleted.
            for part_id in to_compact:
                filesystem.make_folder(
                    self.spark,
                    f"{compacted.path}/part_of_{self._partition_count}={part_id}",
                )

    def _partition(self) -> Column:
        hash_cols = (F.col(name).cast(self._types[name]) for name in self.looked_up_by)
        return F.pmod(F.xxhash64(*hash_cols), F.lit(self._partition_count))

    def _write(
        self, df: DataFrame, kind: str, tag: str | None, is_deleted: Column
    ) -> versions.Version:
        part_col = f"part_of_{self._partition_count}"
        metadata_cols = is_deleted.alias("_deleted"), F.lit(
            self._history.next_number()
        ).alias("_version")
        output_df = df.select(
            *self._declared(), *metadata_cols, self._partition().alias(part_col)
        )
        return self._history.add(
            output_df.hint("rebalance", part_col).sortWithinPartitions(
                part_col, *self.key
            ),
            kind,
            tag,
            part_col,
        )

    def _live_folders(self) -> dict[int, list[str]]:
        """Return each partition's folders, newest first, back to its latest full write or compaction."""
        live_folders = defaultdict(list)
        compacted_ids = set()
        for version in self._history.newest_first():
            if version not in self._partitions_of and version.is_finished(self.spark):
                self._partitions_of[version] = self._list_partitions(
                    version, adopt_count=not live_folders
                )
            active_folders = {
                n: path
                for n, path in self._partitions_of.get(version, {}).items()
                if n not in compacted_ids
            }
            if (
                active_folders or version.kind == versions.FULL
            ) and version.is_finished(self.spark):
                for part_id, path in active_folders.items():
                    live_folders[part_id].append(path)
                if version.kind == versions.FULL:
                    break
                if version.kind == versions.COMPACT:
                    compacted_ids.update(active_folders)
        return live_folders

    def _list_partitions(
        self, version: versions.Version, adopt_count: bool
    ) -> dict[int, str]:
        names = filesystem.list_child_names(self.spark, version.path)
        if any(name.endswith(".parquet") for name in names):
            raise ValueError(
                f"{version.path} is not partitioned by key; build the keyed table in a new folder"
            )
        matches = list(filter(None, map(_PARTITION_NAME_PATTERN.fullmatch, names)))
        if matches and adopt_count:
            self._partition_count = int(matches[0][1])
        return {int(match[2]): f"{version.path}/{match[0]}" for match in matches}

    def _merged(self, partitions: Collection[list[str]]) -> DataFrame:
        """Merge each partition's deltas into its base (oldest) folder.

        The base is usually the largest, so it is only filtered rather than aggregated.
        """
        base_df = self._scan_with_marks([folders[-1] for folders in partitions])
        deltas_df = self._scan_with_marks(
            [folder for folders in partitions for folder in folders[:-1]]
        )
        unchanged_df = base_df.filter(~F.col("_deleted")).join(
            deltas_df, self.key, "left_anti"
        )
        return unchanged_df.select(*self._types).union(self._newest(deltas_df))

    def _newest(self, df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(name for name in self._types if name not in self.key), "_deleted"
        )
        latest_df = df.groupBy(*self.key).agg(
            F.max_by(value_struct, "_version").alias("newest")
        )
        return (
            latest_df.filter(~F.col("newest._deleted"))
            .select(*self.key, "newest.*")
            .select(*self._types)
        )

    def _scan_with_marks(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders, f"{self.schema}, _deleted boolean, _version int")
