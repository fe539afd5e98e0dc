"""Folders and files that the driver and all executors can reach."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import new_work_folder


def written(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then start from stored rows: nothing upstream runs again, and random values stay as
    they were drawn even when an executor is lost. Text takes less room with ``zstd``; hashes hardly do.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it if ``df`` has such a column already (in any case)."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for data files; tasks create it when they write."""
    return new_work_folder(spark, purpose)


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local or mounted folder, HDFS, S3, GCS) and the path in it."""
    if "://" not in path and path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def create_file(folder: str, suffix: str):
    """Open a new file under a unique name; returns its full path and the stream.

    A task that runs twice writes two files. Readers go by the names in the rows that the successful
    run returned, so the other file is never read.
    """
    name = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = filesystem(name)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return name, system.open_output_stream(path, compression=None)


class Ranges:
    """Range reads, keeping the file used last open."""

    def __init__(self) -> None:
        self._name, self._file = None, None

    def read(self, name: str, start: int, length: int) -> bytes:
        if name != self._name:
            self.close()
            system, path = filesystem(name)
            self._name, self._file = name, system.open_input_file(path)
        self._file.seek(start)
        return self._file.read(length)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._name, self._file = None, None
