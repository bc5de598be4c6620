"""Renames on the file system that holds a path, through Hadoop: any store that Spark reads."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

STAGING = "_staging-"


class Files:
    """The file system of ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        conf = spark._jsc.hadoopConfiguration()
        self._system = self._hadoop.Path(path).getFileSystem(conf)
        self._context = self._hadoop.FileContext.getFileContext(self._system.getUri(), conf)
        rename = getattr(self._hadoop, "Options$Rename")
        self._over = spark.sparkContext._gateway.new_array(rename, 1)
        self._over[0] = rename.OVERWRITE

    def matching(self, pattern: str) -> list[str]:
        return [found.getPath().toString() for found in self._system.globStatus(self._hadoop.Path(pattern)) or []]

    def place(self, source: str, target: str, over: bool) -> None:
        """Rename ``source`` to ``target``, over an earlier file there if ``over``, else only if there is none."""
        origin, goal = self._hadoop.Path(source), self._system.makeQualified(self._hadoop.Path(target))
        if not over and self._system.exists(goal):
            return
        self._system.mkdirs(goal.getParent())
        # Some file systems rename over a file, the others need to be told.
        if not self._system.rename(origin, goal):
            self._context.rename(origin, goal, self._over)

    def remove(self, folder: str) -> None:
        self._system.delete(self._hadoop.Path(folder), True)


def write_staged(df: DataFrame, path: str, partition: str, target: Callable[[str], str], kind: str, over: bool) -> None:
    """Write ``df`` to a staging folder under ``path``, then rename each file into place.

    The rows of each ``partition`` value become one file, and ``target`` names its place under
    ``path``. Readers skip the staging folder, so they see whole files only. A write that was
    stopped half-way is completed by writing again.
    """
    path = path.rstrip("/")
    staging = f"{path}/{STAGING}{uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition).format(kind).option("maxRecordsPerFile", 0)
    # Tasks may put their files into the staging folder themselves: nobody reads it yet.
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").save(staging)
    files = Files(df.sparkSession, path)

    def place(source: str) -> None:
        value = source.rsplit("/", 2)[1].removeprefix(f"{partition}=")
        files.place(source, f"{path}/{target(value)}", over)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(place, files.matching(f"{staging}/*/part-*")))
    files.remove(staging)
