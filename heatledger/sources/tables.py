"""Versioned Parquet tables with atomic, copy-on-write updates.

Spark's overwrite modes delete old files before the new ones are in place, so a failure mid-write
loses data. Here an update writes the changed partitions to a new folder, then commits a small
numbered manifest that lists the folders now making up the table::

    <location>/data/<write id>/part=<label>/*.parquet
    <location>/_versions/00000001.json

Until the manifest exists, readers see the previous version. Nothing is ever deleted or overwritten.
A table supports one writer at a time; a stale writer fails instead of overwriting a newer commit.
"""

import bisect
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from heatledger.functions.periods import month_start, utc_day_sql
from heatledger.session import (
    checkpointed,
    estimated_bytes,
    fits_broadcast,
    measured_bytes,
    run_concurrently,
    estimate_sort_tasks,
)
from heatledger.sources.files import Folder

# Idempotency key for an update: a series name and a number that increases within that series.
BatchMarker = tuple[str, int]

# Reduces rows with duplicate keys to one row per key.
Combiner = Callable[[DataFrame], DataFrame]

# Bloom filter size in 64-bit words. Gives a 1% false positive rate at two million keys.
_FILTER_WORDS = 1 << 19


@dataclass(frozen=True)
class Layout:
    """A table's schema and the SQL expression that computes each row's partition label.

    If ``sorted_by`` is set, each partition is written as a few files, each sorted by that column.
    A merge into a large table may concatenate these files.
    """

    schema: StructType
    partition: str = "'all'"
    sorted_by: str | None = field(default=None, compare=False)

    @classmethod
    def by_month(cls, schema: StructType, column: str) -> "Layout":
        """Build a layout sorted by a date or timestamp column and partitioned by its UTC month."""
        day_expr = (
            column
            if isinstance(schema[column].dataType, DateType)
            else utc_day_sql(column)
        )
        return cls(schema, f"trunc({day_expr}, 'month')", column)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({column.name if column.name in existing_columns else 'NULL'}"
            f" AS {column.dataType.simpleString()}) AS {column.name}"
            for column in schema
        )
    )


def range_partition(df: DataFrame, size_bytes: int, *sort_columns: str) -> DataFrame:
    """Range-partition ``df`` by ``sort_columns``, given its approximate on-disk ``size_bytes``.

    This one shuffle serves both a grouping that includes those columns and an ``in_order`` write.
    """
    if num_tasks := estimate_sort_tasks(df.sparkSession, size_bytes):
        return df.repartitionByRange(num_tasks, *sort_columns)
    return df.repartitionByRange(*sort_columns)


def _split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    Broadcasts a Bloom filter, whose size is bounded regardless of the number of keys.
    """
    word_index = F.pmod(F.xxhash64(*keys.columns), F.lit(_FILTER_WORDS))
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(might_match).select(df.columns), joined_df.filter(
        ~might_match
    ).select(df.columns)


def _version_file_path(version: int) -> str:
    return f"_versions/{version:08}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search, since versions are contiguous from 1."""

    def is_missing(version: int) -> bool:
        return not folder.exists(_version_file_path(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)


def is_versioned(spark: SparkSession, location: str) -> bool:
    """Return whether a `VersionedTable` has been written at ``location``."""
    return Folder(spark, location).exists(_version_file_path(1))


class VersionedTable:
    """The latest version of a table, as of when this instance was opened or last committed.

    A missing table reads as empty and is created by its first update. ``layout`` is optional for
    an existing table.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._folder = Folder(spark, location)
        self.version = _find_latest_version(self._folder)
        self._folders: dict[str, list[str]] = {}
        self._marks: dict[str, int] = {}
        if self.version:
            manifest = json.loads(
                self._folder.read_text(_version_file_path(self.version))
            )
            self._folders = manifest["folders"]
            self._marks = manifest["marks"]
            schema = StructType.fromJson(manifest["schema"])
            self.layout = Layout(
                schema, manifest["partition"], manifest.get("sorted_by")
            )
            if layout not in (None, self.layout):
                raise ValueError(
                    f"The table at {location} has another schema or partitioning."
                )
        elif layout is None:
            raise FileNotFoundError(f"There is no table at {location}.")
        elif set(self._folder.names()) - {"data", "_versions"}:
            raise ValueError(
                f"{location} holds other files; copy their rows to a new location."
            )
        else:
            self.layout = layout

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Later updates do not affect the result."""
        labels = self._folders if partitions is None else partitions
        folders = [
            folder for label in labels for folder in self._folders.get(label, ())
        ]
        if not folders:
            return conform_to_schema(self.spark.range(0).limit(0), self.layout.schema)
        reader = self.spark.read.schema(self.layout.schema)
        return reader.parquet(*(f"{self.location}/{folder}" for folder in folders))

    def months(self, start: date | None = None, end: date | None = None) -> list[str]:
        """Return the existing monthly partitions that overlap ``start`` to ``end``, inclusive."""
        lower_bound = str(month_start(start or date.min))
        upper_bound = str(end or date.max)
        return sorted(
            label for label in self._folders if lower_bound <= label <= upper_bound
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition labels of ``df``: only a few months or indicators."""
        labels_df = df.selectExpr(f"{self.layout.partition} AS part").distinct()
        return [label for (label,) in labels_df.selectExpr("string(part)").collect()]

    def stored_partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions of ``df`` that already exist. Skips the scan for an empty table."""
        return (
            sorted(self._folders.keys() & self.partitions_of(df))
            if self._folders
            else []
        )

    def has(self, mark: BatchMarker | None) -> bool:
        """Return whether the batch with this marker, or a later one in its series, is committed."""
        return mark is not None and self._marks.get(mark[0], mark[1] - 1) >= mark[1]

    def append(
        self, df: DataFrame, mark: BatchMarker | None = None, in_order: bool = False
    ) -> None:
        """Append ``df``, unless the batch identified by ``mark`` is already committed.

        Set ``in_order`` to skip the shuffle after `range_partition` on the sort column.
        """
        if not self.has(mark):
            self._commit(df, replaced=(), mark=mark, in_order=in_order)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the contents of the table with ``df``."""
        self._commit(df, replaced=list(self._folders))

    def replace(
        self, df: DataFrame, keys: DataFrame, partitions: Sequence[str] | None = None
    ) -> None:
        """Delete the rows that match a row of ``keys`` on all its columns, and insert ``df``.

        Only the partitions of ``keys`` are rewritten. Pass ``partitions`` if already known.
        """
        if partitions is None:
            partitions = self.stored_partitions_of(keys)
        if self._folders.keys() & partitions:
            retained_df = self.read(partitions).join(keys, keys.columns, "left_anti")
            df = retained_df.unionByName(conform_to_schema(df, self.layout.schema))
        self._commit(df, partitions)

    def replace_where(
        self, df: DataFrame, condition: Column, partitions: Sequence[str]
    ) -> None:
        """Delete the rows in ``partitions`` where ``condition`` is true, and insert ``df``."""
        retained_df = self.read(partitions).filter(~condition.eqNullSafe(True))
        self._commit(
            retained_df.unionByName(conform_to_schema(df, self.layout.schema)),
            partitions,
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert ``df``, replacing rows that match on ``key_columns``. Evaluates ``df`` once."""
        if self._folders:
            df = checkpointed(df)
        self.replace(df, df.select(*key_columns))

    def merge(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        combine: Combiner,
        mark: BatchMarker | None = None,
    ) -> None:
        """Merge in ``df``, unique on ``key_columns``, using ``combine`` to resolve matching rows.

        Does nothing if the batch identified by ``mark`` is already committed. If the affected
        partitions are large, their unmatched rows are copied without a shuffle or a sort.
        """
        if self.has(mark):
            return
        if self._folders:
            df = checkpointed(df)
        copied = {}
        if partitions := self.stored_partitions_of(df):
            existing_df = self.read(partitions)
            keys = df.select(*key_columns)
            if estimate_sort_tasks(self.spark, estimated_bytes(existing_df)):
                matched_df, copied = self._split(partitions, df, key_columns)
                df = combine(matched_df.unionByName(df))
            elif fits_broadcast(keys, measured_bytes):
                matched_df = existing_df.join(
                    F.broadcast(keys), list(key_columns), "left_semi"
                )
                unmatched_df = existing_df.join(
                    F.broadcast(keys), list(key_columns), "left_anti"
                )
                df = unmatched_df.unionByName(combine(matched_df.unionByName(df)))
            else:
                df = combine(existing_df.unionByName(df))
        self._commit(df, partitions, mark, copied=copied)

    def _split(
        self, partitions: Sequence[str], df: DataFrame, key_columns: Sequence[str]
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return the existing rows that may share a key with ``df``, and the rest by partition."""
        # Equal keys only have equal hashes if their types are the same.
        conformed_df = conform_to_schema(df, self.layout.schema)
        partition_expr = F.expr(self.layout.partition)
        candidates, unmatched = {}, {}
        for label in partitions:
            keys = conformed_df.filter(partition_expr.cast("string") == label).select(
                *key_columns
            )
            candidates[label], unmatched[label] = _split_by_keys(
                self.read([label]), keys
            )
        return reduce(DataFrame.union, candidates.values()), unmatched

    def crowded_partitions(self, max_folders: int = 1) -> list[str]:
        """Return the partitions fragmented by appends into more than ``max_folders`` folders."""
        return [
            label
            for label, folders in self._folders.items()
            if len(folders) > max_folders
        ]

    def compact(self, max_folders: int = 1, combine: Combiner | None = None) -> None:
        """Rewrite each partition that has more than ``max_folders`` folders as a single folder."""
        if fragmented_partitions := self.crowded_partitions(max_folders):
            df = self.read(fragmented_partitions)
            self._commit(combine(df) if combine else df, fragmented_partitions)

    def superseded_folders(self) -> list[str]:
        """Return the data folders that this version does not reference.

        They are safe to delete while no job is writing the table or reading an older version.
        """
        referenced_folders = {
            folder for folders in self._folders.values() for folder in folders
        }
        all_folders = (
            folder
            for write_id in self._folder.names("data")
            for folder in self._written_partitions(f"data/{write_id}").values()
        )
        return sorted(
            f"{self.location}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        )

    def _written_partitions(self, write_dir: str) -> dict[str, str]:
        names = (
            name for name in self._folder.names(write_dir) if name.startswith("part=")
        )
        return {name.removeprefix("part="): f"{write_dir}/{name}" for name in names}

    def _commit(
        self,
        df: DataFrame,
        replaced: Sequence[str],
        mark: BatchMarker | None = None,
        in_order: bool = False,
        copied: Mapping[str, DataFrame] | None = None,
    ) -> None:
        write_dir = f"data/{uuid.uuid4().hex}"
        schema = self.layout.schema
        partition_expr = self.layout.partition
        output_df = conform_to_schema(df, schema).selectExpr(
            "*", f"{partition_expr} AS part"
        )
        if sort_column := self.layout.sorted_by:
            partitioned_df = (
                output_df if in_order else output_df.hint("rebalance", "part")
            )
            output_df = partitioned_df.sortWithinPartitions("part", sort_column)
        path = f"{self.location}/{write_dir}"
        codec = "zstd" if in_order or copied else None
        output_df.write.partitionBy("part").parquet(path, compression=codec)

        def copy_partition(label: str) -> None:
            # Write to each partition folder directly to avoid the sort that partitionBy adds.
            copied[label].write.parquet(
                f"{path}/part={label}", "append", compression=codec
            )

        run_concurrently(
            self.spark, *(partial(copy_partition, label) for label in copied or ())
        )

        folders = {
            label: paths
            for label, paths in self._folders.items()
            if label not in replaced
        }
        for label, folder in self._written_partitions(write_dir).items():
            folders[label] = [*folders.get(label, ()), folder]
        marks = self._marks | dict([mark] if mark else [])
        manifest = {
            "schema": schema.jsonValue(),
            "partition": partition_expr,
            "sorted_by": sort_column,
            "folders": folders,
            "marks": marks,
        }
        self._folder.add_text(
            _version_file_path(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version, self._folders, self._marks = self.version + 1, folders, marks


def overwrite_table(df: DataFrame, location: str, layout: Layout) -> DataFrame:
    """Overwrite the table at ``location`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, location, layout)
    table.overwrite(df)
    return table.read()
