"""Intermediate tables in the shared work folder, and files that tasks write there themselves."""

from __future__ import annotations

import ctypes
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from peilnet.session import checkpoint_root


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below the shared checkpoint folder, never used before."""
    return f"{checkpoint_root(spark)}/peilnet/llm/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame once as Parquet in the shared work folder and read it back, which cuts its lineage.

    The files outlive any executor, so later stages never repeat the work behind them.
    """
    folder = work_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in shorter batches, so that a worker turns few texts at a time into Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def release_memory() -> None:
    """Give memory that is free within this process back to the machine, so that an idle worker holds little."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a Hadoop-style location, and the path within it."""
    if "://" in location and not location.startswith("file:"):
        return fs.FileSystem.from_uri(location)
    return fs.LocalFileSystem(), re.sub(r"^(file:)?/+", "/", location)
