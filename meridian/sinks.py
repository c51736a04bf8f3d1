"""Writing results: several outputs of one job, and steps a job reads again."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from meridian.session import work_dir


def write_all(outputs: Mapping[str, DataFrame], parallel: int = 4, mode: str = "overwrite") -> None:
    """Write each frame to its Parquet path. The writes are independent Spark
    jobs submitted from up to ``parallel`` threads, so small results do not
    leave the cluster idle waiting on each other; a failed write raises."""
    if parallel <= 1 or len(outputs) <= 1:
        for path, frame in outputs.items():
            frame.write.mode(mode).parquet(path)
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(outputs))) as pool:
        futures = [pool.submit(frame.write.mode(mode).parquet, path) for path, frame in outputs.items()]
        for f in futures:
            f.result()


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write the frame to a new folder under the shared checkpoint root and read
    it back. The result survives lost executors, is computed once however often
    it is read, and has a known size, so a join broadcasts it only when its
    files are under the broadcast threshold."""
    spark = df.sparkSession
    path = work_dir(spark, "steps", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
