"""Catalog tables stored as Spark bucketed tables, optimized for lookups and small edits.

Rows are bucketed and sorted by ``id``, with a Parquet Bloom filter on it and one partition per bucket. Joining a list
of ids therefore does not shuffle the table, and a short list reads only a few row groups. A secondary index does the
same for other columns: it is another bucketed table that maps the hash of those columns to the ``id``.

Edits are copy-on-write: only changed buckets are written, to a new folder whose ``_BUCKETS`` file references earlier
folders for the rest. Files are immutable, so every version of a table stays readable. Opening a table registers it as a
uniquely named external table in the session catalog, which is how Spark gets the bucketing metadata.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.functions.columns import constant_array
from songshelf.sources import files
from songshelf.sources.scratch import materialize

Edit = Callable[[DataFrame], DataFrame]

_DESCRIPTION = "_BUCKETS"
_BUCKET = "id_bucket"
# Metadata stores paths within its output folder under this relative root, so that folder can be moved or copied.
_ROOT = "../.."
# Up to this many keys are pushed down to the Parquet reader, which checks them against the Bloom filters.
_FEW_KEYS = 1_000
_PARTITIONS_PER_STATEMENT = 1_000


class StoredTable:
    """A table that supports row lookups and edits. Unless it is a ``BucketedTable``, it is read and written in full."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def named_in(self, requests: DataFrame, ids: Column | str) -> DataFrame:
        """Return the rows whose id appears in ``requests``. The result may include other rows."""
        return self.having(
            requests.select(ids).toDF("id").select(F.col("id").cast("string"))
        )

    def having(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on all of its columns. The result may include other rows."""
        return self.rows

    def write_edited(self, path: str, ids: DataFrame, edit: Edit) -> None:
        """Apply ``edit`` and write the result. It may only update, delete or insert rows with the given ``ids``."""
        edit(self.rows).write.parquet(path)


@dataclass(frozen=True)
class _Buckets:
    """Rows hashed into ``count`` buckets by a ``key`` column. ``folders`` maps each folder to its active buckets."""

    key: str
    count: int
    stamp: str = ""
    columns: str = ""
    folders: dict[str, list[int]] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The table name in the session catalog, unique per version and location."""
        return (
            "songshelf_"
            + hashlib.sha256(f"{self.stamp}{list(self.folders)}".encode()).hexdigest()[
                :32
            ]
        )

    def moved(self, old_root: str, new_root: str) -> "_Buckets":
        def rebase_path(folder: str) -> str:
            return (
                new_root + folder.removeprefix(old_root)
                if folder.startswith(f"{old_root}/")
                else folder
            )

        return replace(
            self,
            folders={
                rebase_path(folder): numbers for folder, numbers in self.folders.items()
            },
        )

    def declare(self, spark: SparkSession) -> None:
        if missing_folders := [
            folder for folder in self.folders if not files.is_folder(spark, folder)
        ]:
            raise FileNotFoundError(
                f"The table keeps some of its rows in {missing_folders}, which are gone."
            )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}, {_BUCKET} INT) USING parquet"
            f" PARTITIONED BY ({_BUCKET}) CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
            f" LOCATION {_sql_string_literal(list(self.folders)[-1])}"
        )
        partitions = (
            f"PARTITION ({_BUCKET} = {number}) LOCATION {_sql_string_literal(files.child(folder, f'{_BUCKET}={number}'))}"
            for folder, numbers in self.folders.items()
            for number in numbers
        )
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(batch)}")

    def scan(
        self, spark: SparkSession, numbers: Sequence[int] | None = None
    ) -> DataFrame:
        rows = spark.table(self.name)
        if numbers is not None and len(numbers) < self.count:
            rows = rows.filter(
                f"{_BUCKET} IN ({', '.join(map(str, numbers)) or 'NULL'})"
            )
        return rows.drop(_BUCKET)

    def numbers_of(self, keys: DataFrame) -> list[int]:
        return sorted(
            row[0] for row in keys.select(self._number()).distinct().collect()
        )

    def having(self, keys: DataFrame) -> DataFrame:
        keys = materialize(keys.select(self.key).dropna().distinct())
        rows = self.scan(keys.sparkSession, self.numbers_of(keys))
        key_sample = keys.take(_FEW_KEYS + 1)
        if len(key_sample) <= _FEW_KEYS:
            return rows.filter(F.col(self.key).isin([row[0] for row in key_sample]))
        return rows.join(
            keys.repartition(self.count, self.key), self.key, "left_semi"
        ).select(*rows)

    def rewritten(
        self, folder: str, numbers: Sequence[int], rows: DataFrame
    ) -> "_Buckets":
        """Write replacement rows for the given buckets to a new folder, one file each, and return the new version."""
        if not numbers:
            return self
        spark = rows.sparkSession
        version = uuid.uuid4().hex
        folder, bucketed = files.qualify_path(spark, folder), rows.withColumn(
            _BUCKET, self._number()
        )
        writer = (
            bucketed.repartitionById(len(numbers), _BUCKET)
            .write.format("parquet")
            .partitionBy(_BUCKET)
        )
        writer.options(
            **{
                f"parquet.bloom.filter.{opt}": True
                for opt in (f"enabled#{self.key}", "adaptive.enabled")
            }
        )
        writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
            f"songshelf_{version}", path=folder
        )
        spark.sql(f"DROP TABLE songshelf_{version}")

        partition_specs = (
            entry.partition("=") for entry in files.list_names(spark, folder)
        )
        unchanged = {
            location: sorted(set(buckets) - set(numbers))
            for location, buckets in self.folders.items()
        }
        folders = {
            location: buckets for location, buckets in unchanged.items() if buckets
        }
        folders[folder] = sorted(
            int(number) for column, _, number in partition_specs if column == _BUCKET
        )
        return replace(
            self,
            stamp=version,
            columns=self.columns or rows.schema.toNullable().toDDL(),
            folders=folders,
        )

    def _number(self) -> Column:
        """Return each row's bucket number, matching Spark's bucket assignment."""
        return F.pmod(F.hash(self.key), F.lit(self.count))


@dataclass(frozen=True)
class _Index:
    """A secondary index that maps the hash of ``columns`` to row ids.

    Hot keys, which have more rows than a bucket should hold, are salted across several hashes. ``lanes`` holds the
    salt count for each hot key in ``common_hashes``. There are fewer hot keys than buckets.
    """

    columns: list[str]
    common_hashes: list[int]
    lanes: list[int]
    entries: _Buckets

    def entries_of(self, rows: DataFrame) -> DataFrame:
        salted_hash = F.xxhash64(
            *self.columns, F.pmod(F.hash("id"), self._lane_count())
        )
        return rows.dropna(subset=self.columns).select(salted_hash.alias("entry"), "id")

    def ids_for(self, keys: DataFrame) -> DataFrame:
        salted = (
            keys.dropna()
            .distinct()
            .withColumn(
                "_lane", F.explode(F.sequence(F.lit(0), self._lane_count() - 1))
            )
        )
        return self.entries.having(
            salted.select(F.xxhash64(*self.columns, "_lane").alias("entry"))
        )

    def rewritten(
        self, path: str, numbers: Sequence[int], entries: DataFrame
    ) -> "_Index":
        folder = files.child(path, "_".join(["_by", *self.columns]))
        return replace(self, entries=self.entries.rewritten(folder, numbers, entries))

    def following(
        self, path: str, old_rows: DataFrame, new_rows: DataFrame
    ) -> "_Index":
        """Return the index updated for an edit, rewriting only the buckets with added or removed entries."""
        old, new = (self.entries_of(rows) for rows in (old_rows, new_rows))
        deltas = old.withColumn("change", F.lit(-1)).union(
            new.withColumn("change", F.lit(1))
        )
        changes = materialize(
            deltas.groupBy(old.columns)
            .agg(F.sum("change").alias("change"))
            .filter("change <> 0")
        )
        numbers = self.entries.numbers_of(changes)
        unchanged = self.entries.scan(old.sparkSession, numbers).join(
            changes, old.columns, "left_anti"
        )
        return self.rewritten(
            path, numbers, unchanged.union(changes.filter("change > 0").drop("change"))
        )

    def _lane_count(self) -> Column:
        salt_counts = F.map_from_arrays(
            constant_array(self.common_hashes, "bigint"),
            constant_array(self.lanes, "int"),
        )
        return F.coalesce(salt_counts[F.xxhash64(*self.columns)], F.lit(1))


class BucketedTable(StoredTable):
    """A bucketed table with unique ids, written by ``write_bucketed`` or by editing another bucketed table."""

    def __init__(self, spark: SparkSession, path: str):
        metadata = json.loads(files.read_bytes(spark, files.child(path, _DESCRIPTION)))
        self._rows, *entries = (
            _Buckets(**spec).moved(_ROOT, _get_root_path(spark, path))
            for spec in metadata["buckets"]
        )
        self._spark = spark
        self._indexes = [
            _Index(*spec, table) for spec, table in zip(metadata["indexes"], entries)
        ]
        self._rows.declare(spark)
        self.buckets = self._rows.count
        super().__init__(self._rows.scan(spark))

    def having(self, keys: DataFrame) -> DataFrame:
        """Look up rows by ``id`` or indexed columns without shuffling the table. Other columns return all rows."""
        for index in self._indexes:
            if index.columns == keys.columns:
                index.entries.declare(self._spark)
                return self._rows.having(index.ids_for(keys))
        return self._rows.having(keys) if keys.columns == ["id"] else self.rows

    def write_edited(self, path: str, ids: DataFrame, edit: Edit) -> None:
        """Read, edit and rewrite only the buckets for the given ids."""
        numbers, indexes = self._rows.numbers_of(ids), self._indexes
        old_rows = self._rows.scan(self._spark, numbers)
        updated = self._rows.rewritten(
            files.child(path, "_rows"), numbers, edit(old_rows).to(old_rows.schema)
        )
        if numbers and indexes:
            for table in (updated, *(index.entries for index in indexes)):
                table.declare(self._spark)
            indexes = [
                index.following(path, old_rows, updated.scan(self._spark, numbers))
                for index in indexes
            ]
        _write_table_metadata(self._spark, path, updated, indexes)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds a ``BucketedTable``. Plain Parquet readers see no rows there, not partial data."""
    return files.is_folder(spark, path) and files.exists(
        spark, files.child(path, _DESCRIPTION)
    )


def write_bucketed(
    rows: DataFrame,
    path: str,
    buckets: int,
    indexed_columns: Iterable[Sequence[str]] = (),
) -> None:
    """Write a full bucketed table, with a secondary index on each list of string columns in ``indexed_columns``."""
    if buckets < 1:
        raise ValueError(f"A table needs at least one bucket, not {buckets}")
    indexes, all_buckets = [], range(buckets)
    for columns in map(list, indexed_columns):
        salt_count = F.ceil(
            F.count("*") / max(1, math.ceil(rows.count() / buckets))
        ).alias("lanes")
        hot_keys = (
            rows.dropna(subset=columns)
            .groupBy(F.xxhash64(*columns))
            .agg(salt_count)
            .filter("lanes > 1")
            .collect()
        )
        index = _Index(
            columns,
            [row[0] for row in hot_keys],
            [row[1] for row in hot_keys],
            _Buckets("entry", buckets),
        )
        indexes.append(index.rewritten(path, all_buckets, index.entries_of(rows)))
    table = _Buckets("id", buckets).rewritten(
        files.child(path, "_rows"), all_buckets, rows
    )
    _write_table_metadata(rows.sparkSession, path, table, indexes)


def _write_table_metadata(
    spark: SparkSession, path: str, rows: _Buckets, indexes: Sequence[_Index]
) -> None:
    tables = rows, *(index.entries for index in indexes)
    metadata = {
        "buckets": [
            asdict(table.moved(_get_root_path(spark, path), _ROOT)) for table in tables
        ],
        "indexes": [
            (index.columns, index.common_hashes, index.lanes) for index in indexes
        ],
    }
    files.create_file(spark, files.child(path, _DESCRIPTION), json.dumps(metadata))


def _get_root_path(spark: SparkSession, path: str) -> str:
    return files.qualify_path(spark, path).rsplit("/", 2)[0]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
