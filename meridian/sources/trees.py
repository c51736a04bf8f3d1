"""Folders of files, listed and read by tasks.

Spark's own file sources leave out empty files and names that start with ``_`` or
``.``. These functions see every file. Folders may be local paths that all executors
share, or URIs that Arrow's file systems reach (``file:``, ``hdfs:``, ``s3:``, ``gs:``).
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sinks import saved

# Contents that one batch of rows holds at most, unless a single file is larger.
BATCH_BYTES = 32 << 20
# Files that one batch of a listing holds at most, unless a single folder has more.
BATCH_FILES = 10_000


def _deal(df: DataFrame) -> DataFrame:
    """The rows over all tasks. The number is given, since adaptive execution would judge
    by the size of the paths and leave all files to one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def _list(root: str):
    def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(root)
        for frame in frames:
            rows = []
            for n, folder in enumerate(frame["path"], 1):
                found = store.get_file_info(fs.FileSelector(posixpath.join(base, folder)))
                rows += [(posixpath.join(folder, i.base_name), i.type == fs.FileType.Directory, i.size, i.mtime) for i in found]
                if len(rows) >= BATCH_FILES or n == len(frame):
                    yield pd.DataFrame(rows, columns=["path", "is_folder", "length", "modification_time"]).astype({"length": "Int64"})
                    rows = []

    return entries


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length, modification_time) of every file below ``root``, with paths
    relative to it. The folders of one depth are listed at once, by all tasks."""
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while True:
        found = _deal(folders.select("path")).mapInPandas(_list(root), "path string, is_folder boolean, length bigint, modification_time timestamp")
        levels.append(saved(found, "folder-entries"))
        folders = levels[-1].where("is_folder")
        if folders.isEmpty():
            return reduce(DataFrame.unionByName, levels).where("NOT is_folder").drop("is_folder")


def _read(root: str):
    def contents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(root)
        for frame in frames:
            held, size = [], 0
            for i, path in enumerate(frame["path"]):
                with store.open_input_stream(posixpath.join(base, path)) as file:
                    held.append(file.read())
                size += len(held[-1])
                if size >= BATCH_BYTES or i == len(frame) - 1:
                    yield frame.iloc[i + 1 - len(held) : i + 1].assign(content=held)
                    held, size = [], 0

    return contents


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, empty and hidden ones too: (path, length,
    modification_time, content), with ``content`` in bytes."""
    return _deal(list_files(spark, root)).mapInPandas(_read(root), "path string, length bigint, modification_time timestamp, content binary")


def _write(root: str):
    def written(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(root)
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                target = posixpath.join(base, path)
                store.create_dir(posixpath.dirname(target), recursive=True)
                with store.open_output_stream(target) as file:
                    file.write(content)
            yield pd.DataFrame({"files": [len(frame)]})

    return written


def write_tree(files: DataFrame, root: str) -> int:
    """Write each row (path, content) as a file below ``root``, replacing a file of that
    path and keeping all others. Returns the number of files written."""
    counts = files.select("path", F.col("content").cast("binary").alias("content")).mapInPandas(_write(root), "files bigint")
    return counts.agg(F.sum("files")).first()[0] or 0
