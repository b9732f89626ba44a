"""File and folder operations on any Spark-supported file system, using the Hadoop FileSystem API."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import batched, chain
from typing import NamedTuple

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# Matches the output of Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(\w+:.*); isDirectory=(?:true|false; length=(\d+);.*); modification_time=(\d+)"
)
_MAX_CONCURRENT_LISTINGS = 16


class FileEntry(NamedTuple):
    """Metadata for a file or folder. ``size`` is None for folders."""

    path: str
    size: int | None
    modified_ms: int

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]


def child(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if the path is not a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else 0


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the path is not a folder."""
    return (
        sorted(entry.name for entry in _list_entries(spark, folder))
        if is_folder(spark, folder)
        else []
    )


def walk(
    spark: SparkSession, path: str, should_skip: Callable[[FileEntry], object]
) -> Iterator[FileEntry]:
    """Recursively yield the files at an existing path, excluding files and folders that match ``should_skip``."""
    folders = [path]
    with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
        while folders:
            batches, folders = batched(folders, _MAX_CONCURRENT_LISTINGS), []
            listings = chain.from_iterable(
                pool.map(lambda folder: _list_entries(spark, folder), batch)
                for batch in batches
            )
            for entry in (
                entry
                for listing in listings
                for entry in listing
                if not should_skip(entry)
            ):
                if entry.size is None:
                    folders.append(entry.path)
                else:
                    yield entry


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 2**30) -> bytes:
    """Read up to ``max_bytes`` from the start of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(max_bytes))


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def concatenate(spark: SparkSession, part_paths: Iterable[str], path: str) -> None:
    """Concatenate part files by streaming their bytes into a new file. Fails if the path already exists.

    No checksum sidecar is written for local files, because a stale checksum would make an edited file unreadable.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        fs = fs.getRawFileSystem()
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for part_fs, part_path in (
            _get_filesystem_and_path(spark, part) for part in part_paths
        ):
            with closing(part_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within its file system. Fails if the destination already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise FileExistsError(f"{path} cannot become {new_path}")


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Fails if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """Fetch a listing from the JVM as one string. Only entries that fail to parse need their own Py4J calls."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path)

    def parse_entry(index: int, text: str) -> FileEntry:
        if match := _FILE_STATUS_PATTERN.search(text):
            return FileEntry(match[1], match[2] and int(match[2]), int(match[3]))
        status = statuses[index]
        return FileEntry(
            status.getPath().toString(),
            None if status.isDirectory() else status.getLen(),
            status.getModificationTime(),
        )

    status_strings = (
        spark._jvm.scala.Predef.genericWrapArray(statuses).mkString("\0").split("\0")
    )
    return [
        parse_entry(index, text) for index, text in enumerate(status_strings) if text
    ]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
