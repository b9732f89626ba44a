"""Versioned folders for data that is written repeatedly: job outputs, authority tables and streaming results.

Each write creates a new numbered version inside the folder, which becomes visible only once its commit marker exists.
A job that fails mid-write therefore leaves the previous state readable, and nothing is ever overwritten or deleted.
Concurrent writers to the same folder are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from songshelf.operators.skew import first_per_key, last_per_key
from songshelf.sources import files

_MARKER = "_PUBLISHED"
_CHANGES = "-changes"
_VERSION_NAME_PATTERN = re.compile(rf"v(\d{{8}})({_CHANGES})?")
_latest_version_cache: dict[str, int] = {}


@contextmanager
def new_version(
    spark: SparkSession, folder: str, only_changes: bool = False
) -> Iterator[str]:
    """Yield the path of a new version, and publish it if the block exits without an error."""
    version_number = _latest_version_cache[folder] = (
        _get_latest_version_number(spark, folder) + 1
    )
    path = files.child(
        folder, f"v{version_number:08d}{_CHANGES if only_changes else ''}"
    )
    yield path
    files.create_file(spark, files.child(path, _MARKER))


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the path if it exists. Otherwise resolve ``folder/name`` to the latest published ``name``, if any."""
    folder, _, name = str(path).rstrip("/").rpartition("/")
    if not folder or files.exists(spark, path):
        return str(path)
    candidates = (
        files.child(version, name)
        for version in _iter_published_newest_first(spark, folder)
    )
    return next(
        (candidate for candidate in candidates if files.exists(spark, candidate)),
        str(path),
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key that supports batch upserts.

    An upsert writes only the batch, so its cost is independent of the table size. Reads select the row with the
    highest ``order`` for each key, or the lowest with ``keep_first``, which makes upserts idempotent.
    """

    name: str
    columns: str
    key: Sequence[str]
    order: Sequence[str]
    keep_first: bool = False

    def upsert(self, batch_df: DataFrame, store: str) -> None:
        """Upsert a batch into the table under the ``store`` folder."""
        with new_version(
            batch_df.sparkSession, files.child(store, self.name), only_changes=True
        ) as path:
            batch_df.write.parquet(path)

    def read(self, spark: SparkSession, store: str) -> DataFrame:
        """Return the current row for each key."""
        paths = []
        for path in _iter_published_newest_first(spark, files.child(store, self.name)):
            paths.append(path)
            if not path.endswith(_CHANGES):
                break
        return self.pick_rows(spark.read.schema(self.columns).parquet(*paths))

    def pick_rows(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key, keeping the last row by ``order``, or the first with ``keep_first``."""
        deduplicate = first_per_key if self.keep_first else last_per_key
        return deduplicate(df, self.key, *self.order)

    def compact(self, spark: SparkSession, store: str) -> None:
        """Compact all existing batches into a single snapshot version, so that later reads skip them."""
        with new_version(spark, files.child(store, self.name)) as path:
            self.read(spark, store).write.parquet(path)


def _get_latest_version_number(spark: SparkSession, folder: str) -> int:
    """Return the latest version number. Streams write often, so list the folder only if the cache is cold or stale."""

    def version_exists(number: int) -> bool:
        return any(
            files.exists(spark, files.child(folder, f"v{number:08d}{suffix}"))
            for suffix in (_CHANGES, "")
        )

    if (
        (cached := _latest_version_cache.get(folder))
        and version_exists(cached)
        and not version_exists(cached + 1)
    ):
        return cached
    return max(
        (int(version[1]) for version in _list_versions(spark, folder)), default=0
    )


def _list_versions(spark: SparkSession, folder: str) -> list[re.Match]:
    return [
        match
        for name in files.list_names(spark, folder)
        if (match := _VERSION_NAME_PATTERN.fullmatch(name))
    ]


def _iter_published_newest_first(spark: SparkSession, folder: str) -> Iterator[str]:
    paths = (
        files.child(folder, version[0])
        for version in reversed(_list_versions(spark, folder))
    )
    return (path for path in paths if files.exists(spark, files.child(path, _MARKER)))
