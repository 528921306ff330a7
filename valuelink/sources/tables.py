"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory deletes it first, so a job that fails midway loses the table, and a job cannot
overwrite its own input. Here every write goes to new directories, which readers ignore until an empty marker
file marks the version as committed::

    <table>/_data/[season=2025/]version=3/part-*.parquet
    <table>/_versions/3.started
    <table>/_versions/3.committed

An interrupted write therefore needs no cleanup. Nothing is ever deleted; ``unused_folders`` lists what a retention job
may remove, and the marker files must be retained. Each table supports only one writer at a time.

A plain Parquet reader would mix rows from all versions, so the layout makes it fail instead: it skips directories that
start with an underscore, and the only file it finds is a text file explaining how to read the table.
"""

from bisect import bisect_left
from collections.abc import Collection, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valuelink.operators.ranking import last_per_key
from valuelink.sources.folders import Folder
from valuelink.sources.parquet import empty_table

MARKER_FILE_NAME = "READ_WITH_valuelink.sources.tables"


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Open a table, which need not exist yet. If ``schema`` is omitted, it is inferred from the data written."""
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._data_path = f"{path}/_data"
        self._folder, self._data = Folder(spark, path), Folder(spark, self._data_path)
        self._known_commits: set[int] = set()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._last_committed() > 0

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Return a snapshot of the committed rows, limiting file listing to ``partitions`` if given."""
        return self._read_folders(self._current_folders(partitions)).drop("version")

    def stage(self, rows: DataFrame) -> int:
        """Write ``rows`` as a new, uncommitted version and return its number."""
        if not self._folder.contains(MARKER_FILE_NAME):
            self._folder.make_note(
                MARKER_FILE_NAME,
                f"Only some versions here count. Read them with {type(self).__name__}.\n",
            )
        version = self._last_started() + 1
        self._folder.make_marker(f"_versions/{version}.started")
        self.schema = self.schema or rows.schema.toNullable()
        rows = rows.to(self.schema)
        if self.partition_by:
            versioned_df = rows.withColumn("version", F.lit(version))
            versioned_df.write.partitionBy(self.partition_by, "version").parquet(
                self._data_path, mode="append"
            )
        else:
            rows.write.parquet(f"{self._data_path}/version={version}")
        return version

    def commit(self, version: int) -> None:
        """Make a staged version visible to readers."""
        self._folder.make_marker(f"_versions/{version}.committed")

    def unused_folders(self) -> list[str]:
        """List directories that new readers skip: superseded versions and uncommitted writes before the last commit."""
        latest_version = self._last_committed()
        unused = set(self._data_folders()) - set(self._current_folders())
        return [
            f"{self._data_path}/{folder}"
            for folder in sorted(unused)
            if _parse_version(folder) < latest_version
        ]

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data directories, including the ``version`` column."""
        paths = [f"{self._data_path}/{folder}" for folder in folders]
        reader = self.spark.read.option("basePath", self._data_path)
        if self.schema is not None:
            schema = StructType([*self.schema]).add("version", "integer")
            return (
                reader.schema(schema).parquet(*paths).to(schema)
                if paths
                else empty_table(self.spark, schema)
            )
        if not paths:
            raise FileNotFoundError(f"no rows have been committed at {self.path}")
        return reader.parquet(*paths, mergeSchema=True)

    def _last_started(self) -> int:
        """Find the last started version. Version numbers have no gaps, so binary search handles long histories."""

        def is_unused(version: int) -> bool:
            return not self._folder.contains(f"_versions/{version}.started")

        upper_bound = next(filter(is_unused, (2**power for power in count())))
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def _last_committed(self) -> int:
        return next(filter(self._is_committed, range(self._last_started(), 0, -1)), 0)

    def _is_committed(self, version: int) -> bool:
        if version not in self._known_commits and self._folder.contains(
            f"_versions/{version}.committed"
        ):
            self._known_commits.add(version)
        return version in self._known_commits

    def _data_folders(self, partitions: Collection[object] | None = None) -> list[str]:
        if not self.partition_by:
            return self._data.glob("version=*")
        values = {"*"} if partitions is None else set(partitions)
        return [
            folder
            for value in values
            for folder in self._data.glob(f"{self.partition_by}={value}/version=*")
        ]

    def _current_folders(
        self, partitions: Collection[object] | None = None
    ) -> list[str]:
        # Pin the latest commit before listing, since the listing may be incomplete for any version committed later.
        latest = self._last_committed()
        versions = {
            folder: _parse_version(folder)
            for folder in sorted(self._data_folders(partitions), key=_parse_version)
        }
        return [
            folder
            for folder, version in versions.items()
            if version <= latest and self._is_committed(version)
        ]


class SnapshotTable(_VersionedTable):
    """A table where each write overwrites the affected partitions, or the whole table if it is unpartitioned."""

    def replace(self, rows: DataFrame, partitions: Collection[object] = ()) -> None:
        """Write and commit ``rows``. The given ``partitions`` are overwritten even if they receive no rows."""
        version = self.stage(rows)
        for value in partitions:
            self._data.make_folder(f"{self.partition_by}={value}/version={version}")
        self.commit(version)

    def _current_folders(
        self, partitions: Collection[object] | None = None
    ) -> list[str]:
        latest_by_partition = {
            folder.rpartition("/")[0]: folder
            for folder in super()._current_folders(partitions)
        }
        return list(latest_by_partition.values())


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per ``key``, which upserts batches without rewriting existing data.

    Every write appends its rows, and readers take each key's row from the latest version that contains it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return a snapshot of the latest committed row for each key."""
        folders = self._current_folders()
        # The first version may be an imported table. Deduplicating it would hide duplicate keys from quality checks.
        base_df = self._read_folders(folders[:1]).drop("version")
        if len(folders) < 2:
            return base_df
        return upsert(
            base_df,
            last_per_key(self._read_folders(folders[1:]), self.key, ["version"]),
            self.key,
        )

    def upsert(self, rows: DataFrame) -> None:
        """Write and commit ``rows``, which must be unique by key."""
        self.commit(self.stage(rows))


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append_new(
        self,
        rows: DataFrame,
        key: Sequence[str],
        candidates_df: DataFrame | None = None,
    ) -> None:
        """Append the rows whose ``key`` is not in the table yet, so that replaying a batch is idempotent.

        ``rows`` must be unique by ``key``. ``candidates_df`` is the subset of this table that could already contain
        them, such as their date range; by default the whole table is scanned.
        """
        existing_df = self.read() if candidates_df is None else candidates_df
        join_condition = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in key
        ]
        self.commit(
            self.stage(
                rows.alias("new").join(
                    existing_df.alias("stored"), join_condition, "left_anti"
                )
            )
        )

    def append_distinct(
        self,
        rows: DataFrame,
        key: Sequence[str],
        candidates_df: DataFrame | None = None,
    ) -> None:
        """Append one row per new ``key``. Like ``append_new``, but for large batches that may have duplicate keys.

        Duplicates and existing keys are dropped in a single shuffle with no sort before it. ``dropDuplicates`` would
        sort each task's entire input, and the subsequent join would shuffle the full rows again.
        """
        existing_keys_df = (
            self.read() if candidates_df is None else candidates_df
        ).select(*key, F.lit(False).alias("_is_offered"))
        combined_df = rows.withColumn("_is_offered", F.lit(True)).unionByName(
            existing_keys_df, allowMissingColumns=True
        )
        # Filtering on ``row_number`` would reintroduce the pre-shuffle sort.
        is_first = (
            F.lag("_is_offered")
            .over(Window.partitionBy(*key).orderBy("_is_offered"))
            .isNull()
        )
        new_df = combined_df.withColumn(
            "_is_new", is_first & F.col("_is_offered")
        ).filter("_is_new")
        self.commit(self.stage(new_df.drop("_is_offered", "_is_new")))


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("=")[2])
