"""Versioned Parquet tables with atomic partition overwrites.

Spark's partition overwrite cannot clear a partition for which a rerun has no rows, and an
interrupted commit leaves partitions missing. Instead, each write goes to a new version directory,
and a single journal entry then maps each partition to its directory. No files are overwritten or
deleted. A table supports one writer at a time; a concurrent writer fails on commit.
"""

import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    length,
    lit,
    regexp_replace,
    url_decode,
    url_encode,
)
from pyspark.sql.types import StringType, StructField, StructType

from bonusgrid.operators.relational import keep_first_with_ties, key_in
from bonusgrid.sources.files import Journal, Location
from bonusgrid.sources.tables import create_local_df

PartitionKey = tuple[str, ...]

_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_MAX_FOLDER_NAME_LENGTH = 255


class StagedWrite(NamedTuple):
    """The schema and partition directories of an uncommitted write."""

    schema: StructType
    folders: dict[PartitionKey, str]


class StoredTable:
    """A table partitioned by non-null `keys`. Without keys, each write replaces the whole table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
        compression: str = "snappy",
        sorted_by: Sequence[str] = (),
    ):
        self.keys = tuple(keys)
        self._spark = spark
        self._schema = schema
        self._compression = compression
        self._sorted_by = sorted_by
        self._data = Location(spark, f"{folder}/data")
        self._commits = Journal(spark, f"{folder}/commits")

    def partitions(self, cleared: bool = False) -> list[PartitionKey]:
        """List the keys of non-empty partitions as strings, optionally including cleared ones."""
        _, partition_dirs, _ = self._state()
        return [key for key, folder in partition_dirs.items() if folder or cleared]

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default.

        The DataFrame is pinned to the current commit and is unaffected by later writes.
        """
        _, dirs, schema = self._state()
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self._data.uri}")
        selected_keys = (
            dirs if partitions is None else set(map(_to_partition_key, partitions))
        )
        paths = sorted(
            f"{self._data.uri}/{dirs[key]}" for key in selected_keys if dirs.get(key)
        )
        if not paths:
            return create_local_df(self._spark, [], schema)
        reader = self._spark.read.option("basePath", self._data.uri)
        typed_reader = reader.schema(
            StructType([*schema, StructField("version", StringType())])
        )
        decoded = {
            key: coalesce(url_decode(key), lit("")) for key in self._text_keys(schema)
        }
        return typed_reader.parquet(*paths).withColumns(decoded).select(*schema.names)

    def replace(
        self, rows: DataFrame, clear: Iterable[Sequence] = (), rebalance: bool = True
    ) -> list[PartitionKey]:
        """Overwrite the partitions present in `rows` and empty any others listed in `clear`.

        Rebalancing writes one file per small partition and splits large ones across tasks. Disable
        it to avoid a shuffle when the rows span only a few partitions.
        Returns the keys of the partitions that received rows.
        """
        position, partition_dirs, _ = self._state()
        return self._commit(
            position, partition_dirs, clear, self.draft(rows, rebalance)
        )

    def draft(self, rows: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Stage `rows` without making them visible to readers. Safe to call concurrently."""
        balanced_df = (
            rows.hint("rebalance", *self.keys) if rebalance and self.keys else rows
        )
        typed_df = balanced_df if self._schema is None else balanced_df.to(self._schema)
        return StagedWrite(typed_df.schema, self._write_version(typed_df))

    def publish(
        self, staged: StagedWrite, clear: Iterable[Sequence] = ()
    ) -> list[PartitionKey]:
        """Commit a write staged by `draft`. Does not trigger a Spark job."""
        position, partition_dirs, _ = self._state()
        return self._commit(position, partition_dirs, clear, staged)

    def start_over(
        self, rows: DataFrame, clear: Iterable[Sequence] = ()
    ) -> list[PartitionKey]:
        """Overwrite the whole table, as if calling `replace` on a new one."""
        position, _ = self._commits.head()
        return self._commit(position, {}, clear, self.draft(rows, rebalance=False))

    def read_over(
        self, history_df: DataFrame | None, partitions: Iterable[Sequence] | None = None
    ) -> DataFrame:
        """Union the result of `read` with `history_df` rows from partitions never written here."""
        stored_df = self.read(partitions)
        if history_df is None:
            return stored_df
        base_df = history_df.filter(
            ~key_in(history_df, self.keys, self.partitions(cleared=True))
        )
        return base_df.unionByName(stored_df, allowMissingColumns=True)

    def superseded_versions(self) -> list[str]:
        """List unreferenced version directories, which a retention job can delete between runs."""
        _, partition_dirs, _ = self._state()
        active = {
            folder.partition("/")[0] for folder in partition_dirs.values() if folder
        }
        return [
            f"{self._data.uri}/{name}"
            for name in self._data.names()
            if name not in active
        ]

    def _state(self) -> tuple[int, dict[PartitionKey, str | None], StructType | None]:
        position, commit = self._commits.head()
        if commit is None:
            return position, {}, self._schema
        partition_dirs = {
            tuple(entry["key"]): entry["folder"] for entry in commit["partitions"]
        }
        return (
            position,
            partition_dirs,
            self._schema or StructType.fromJson(commit["schema"]),
        )

    def _commit(
        self,
        position: int,
        existing_dirs: dict[PartitionKey, str | None],
        clear: Iterable[Sequence],
        staged: StagedWrite,
    ) -> list[PartitionKey]:
        merged_dirs = (
            existing_dirs
            | dict.fromkeys(map(_to_partition_key, clear))
            | staged.folders
        )
        entries = [
            {"key": key, "folder": folder} for key, folder in merged_dirs.items()
        ]
        self._commits.append(
            {"schema": staged.schema.jsonValue(), "partitions": entries}, position
        )
        return list(staged.folders)

    def _write_version(self, rows: DataFrame) -> dict[PartitionKey, str]:
        version = f"version={uuid.uuid4().hex}"
        encoded_df = rows.withColumns(
            {key: _encode_partition_value(key) for key in self._text_keys(rows.schema)}
        )
        if self._sorted_by:
            encoded_df = encoded_df.sortWithinPartitions(*self.keys, *self._sorted_by)
        writer = encoded_df.write.partitionBy(*self.keys)
        writer.parquet(f"{self._data.uri}/{version}", compression=self._compression)
        partition_dirs = {(): version}
        for _ in self.keys:
            partition_dirs = {
                (*key, _decode_partition_value(name)): f"{folder}/{name}"
                for key, folder in partition_dirs.items()
                for name in (self._data / folder).names()
            }
        return partition_dirs

    def _text_keys(self, schema: StructType) -> list[str]:
        """Return the string partition columns, which are URL-encoded to keep paths portable."""
        return [
            key for key in self.keys if isinstance(schema[key].dataType, StringType)
        ]


class UpsertTable:
    """A merge-on-read table in which each numbered update replaces all rows for its keys.

    An update writes only the affected keys, and reads resolve each key to its latest update.
    Once `compact_after` updates have accumulated, the next upsert compacts them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key_columns: Sequence[str],
        compact_after: int = 16,
    ):
        self._group = tuple(key_columns)
        self._fold_after = compact_after
        self._updates = StoredTable(spark, folder, ["update_no"])

    def read(self) -> DataFrame:
        updates_df = self._updates.read()
        needs_merge = len(self._updates.partitions()) > 1
        current_df = (
            self._resolve(updates_df) if needs_merge else updates_df.filter("is_row")
        )
        return current_df.drop("update_no", "is_row")

    def last_update(self) -> int:
        """Return the latest update number, or -1 if there are no updates."""
        update_numbers = (
            int(number) for (number,) in self._updates.partitions(cleared=True)
        )
        return max(update_numbers, default=-1)

    def upsert(
        self, update_no: int, rows: DataFrame, touched: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in `rows`, and delete keys that appear only in `touched`.

        Update numbers must increase. Replaying an update is a no-op.
        """
        if update_no <= self.last_update():
            return
        update_df = rows.withColumn("is_row", lit(True))
        if touched is not None:
            tombstones_df = touched.select(*self._group, lit(False).alias("is_row"))
            update_df = update_df.unionByName(tombstones_df, allowMissingColumns=True)
        update_no_col = lit(update_no).cast("long")
        update_df = update_df.withColumn("update_no", update_no_col)
        if len(self._updates.partitions(cleared=True)) < self._fold_after:
            self._updates.replace(update_df, clear=[(update_no,)], rebalance=False)
        else:
            compacted_df = self._resolve(self._updates.read().unionByName(update_df))
            self._updates.start_over(
                compacted_df.withColumn("update_no", update_no_col),
                clear=[(update_no,)],
            )

    def _resolve(self, updates_df: DataFrame) -> DataFrame:
        return keep_first_with_ties(
            updates_df, self._group, [desc("update_no")]
        ).filter("is_row")


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the unpartitioned table in `folder` with `df` and return the stored rows."""
    table = StoredTable(df.sparkSession, folder)
    table.replace(df)
    return table.read()


def fits_folder_name(key: str) -> Column:
    """Check that a partition value fits the directory name limit. Spark escapes `%` as `%25`."""
    escaped = regexp_replace(_encode_partition_value(key), "[%*]", "%25")
    return length(escaped) + len(f"{key}=") <= _MAX_FOLDER_NAME_LENGTH


def _to_partition_key(values: Sequence) -> PartitionKey:
    return tuple(map(str, values))


def _encode_partition_value(key: str) -> Column:
    """URL-encode a column, escaping `__` to avoid colliding with Spark's default partition name."""
    return F.replace(url_encode(key), lit("__"), lit("_%5F"))


def _decode_partition_value(folder_name: str) -> str:
    value = folder_name.partition("=")[2]
    return "" if value == _EMPTY_PARTITION_VALUE else unquote_plus(unquote(value))
