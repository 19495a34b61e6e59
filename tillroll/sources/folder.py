"""A landing zone read from a real folder of exported files.

A folder on a mounted disk is listed by the operating system, others through Hadoop's
file system API, level by level, with the folders of a level in parallel. Unlike Spark's
own file scans, this finds zero-byte files and names that start with "_" or ".". Contents are read by Spark's text source, which cuts a
large file into splits for many tasks; lines are numbered by counting them in each split
and adding up the counts of the splits before it.

Every line is written to shared storage once, as a table. So all later steps see the same
splits, even if the cluster changes its size meanwhile.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import at_most, checkpoint_root, materialize
from tillroll.sources.tables import LandingZone

# What Spark's file scans pass over, in paths below the folder.
HIDDEN = r"/[._]|\._COPYING_$"
LISTING_THREADS = 16
FILES = "path string, modification_time timestamp, length long"
# Most tasks in which Spark looks up the files of a scan.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
TEXT = {"lineSep": "\n", "recursiveFileLookup": "true"}


def _fail(error: OSError) -> None:
    raise error


@dataclass
class _Folder:
    """Hadoop's view of the landing folder."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.hadoop = self.spark._jvm.org.apache.hadoop.fs
        self.conf = self.spark._jsc.hadoopConfiguration()
        path = self.hadoop.Path(self.root)
        self.fs = path.getFileSystem(self.conf)
        self.top = self.fs.makeQualified(path)
        self.base = self.top.toUri().getPath().rstrip("/")

    def _entries(self, folder) -> tuple[list, list]:
        files, folders = [], []
        for status in self.fs.listStatus(folder):
            if status.isDirectory():
                folders.append(status.getPath())
                continue
            path = status.getPath().toUri().getPath()[len(self.base) :]
            time = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
            files.append((path, time, status.getLen()))
        return files, folders

    def _mounted_files(self) -> list[tuple[str, dt.datetime, int]]:
        found = []
        for folder, _, names in os.walk(self.base or "/", onerror=_fail, followlinks=True):
            for name in names:
                if name.startswith(".") and name.endswith(".crc"):
                    continue  # Hadoop's checksums of the files beside them
                path = os.path.join(folder, name)
                try:
                    status = os.stat(path)
                except FileNotFoundError:  # gone meanwhile
                    continue
                time = dt.datetime.fromtimestamp(status.st_mtime_ns // 10**6 / 1000, dt.timezone.utc)
                found.append((path[len(self.base) :], time, status.st_size))
        return found

    def _remote_files(self) -> list[tuple[str, dt.datetime, int]]:
        found, level = [], [self.top]
        with ThreadPoolExecutor(LISTING_THREADS) as pool:
            while level:
                entries = list(pool.map(self._entries, level))
                found += [f for files, _ in entries for f in files]
                level = [x for _, folders in entries for x in folders]
        return found

    def files(self) -> list[tuple[str, dt.datetime, int]]:
        """(path below the folder, modification time, bytes) of every file at any depth."""
        return self._mounted_files() if self.top.toUri().getScheme() == "file" else self._remote_files()

    def copy(self, paths: list[str], target: str) -> None:
        """Copy each of ``paths`` to ``target`` under its number in the list."""
        there = self.hadoop.Path(target).getFileSystem(self.conf)

        def one(number: int) -> None:
            source = self.hadoop.Path(self.top.toString() + paths[number])
            self.hadoop.FileUtil.copy(self.fs, source, there, self.hadoop.Path(f"{target}/{number}"), False, self.conf)

        with ThreadPoolExecutor(LISTING_THREADS) as pool:
            list(pool.map(one, range(len(paths))))


def _below(base: str) -> Column:
    """The path of the file a row was read from, below folder ``base``."""
    # Spark gives it as a URI, in which a plus sign stands for itself. Most have nothing to decode.
    uri = F.col("_metadata.file_path")
    path = F.when(F.contains(uri, F.lit("%")), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))).otherwise(uri)
    return F.substring(path, F.locate(base + "/", path) + len(base), F.length(path))


def _located(rows: DataFrame, base: str) -> DataFrame:
    """The lines of a text source with the file and the split they come from."""
    return rows.select(
        _below(base).alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("line"),
    )


def _text(spark: SparkSession, folder: str, base: str) -> DataFrame:
    read = _located(spark.read.options(**TEXT).text(folder), base)
    return read.select("path", "split", F.monotonically_increasing_id().alias("place"), "line")


def few_lookup_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark look up files in a few tasks for each core. By default it starts one for
    each file, up to 10,000, whose results all go to the driver."""
    return at_most(spark, LOOKUP_TASKS, 4 * spark.sparkContext.defaultParallelism)


def arriving_lines(spark: SparkSession, root: str, max_files: int) -> DataFrame:
    """A stream of the lines of all files below ``root``, oldest files first and at most
    ``max_files`` at a time: path, split, modification_time, length, line. It leaves out
    empty and hidden files."""
    folder = _Folder(spark, root)
    # Files may arrive with old times. The stream remembers all that it has read.
    reader = spark.readStream.options(**TEXT, maxFilesPerTrigger=max_files, maxFileAge="36500d")
    return _located(reader.text(folder.top.toString()), folder.base)


def arrived_zone(spark: SparkSession, batch: DataFrame) -> LandingZone:
    """The landing zone of the files in one batch of ``arriving_lines``."""
    placed = batch.withColumn("place", F.monotonically_increasing_id())
    read = materialize(spark, placed, "landing-lines")
    files = read.groupBy("path").agg(F.max("modification_time").alias("modification_time"), F.max("length").alias("length"))
    return LandingZone(files, _numbered(read))


def passed_over(spark: SparkSession, root: str, done: DataFrame) -> LandingZone:
    """The landing zone of the empty and hidden files below ``root``, which a stream leaves
    out, except those in ``done`` (path)."""
    folder = _Folder(spark, root)
    files = spark.createDataFrame(folder.files(), FILES).where(F.col("path").rlike(HIDDEN) | (F.col("length") == 0))
    files = materialize(spark, files.join(done, "path", "left_anti"), "landing-files")
    hidden = [r.path for r in files.where("length > 0").collect()]
    return LandingZone(files, numbered_lines(spark, _copied(spark, folder, hidden)))


def numbered_lines(spark: SparkSession, read: DataFrame) -> DataFrame:
    """path, line_no (from 0), line from rows with their file's split and their place in the
    order of reading."""
    return _numbered(materialize(spark, read, "landing-lines"))


def _numbered(read: DataFrame) -> DataFrame:
    splits = read.groupBy("path", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    # Written once: lines are numbered in every later step, and Spark then knows how few starts there are.
    starts = materialize(read.sparkSession, starts, "line-starts")
    line_no = (F.col("start") + F.col("place") - F.col("first")).alias("line_no")
    return read.join(starts, ["path", "split"]).select("path", line_no, "line")


def _copied(spark: SparkSession, folder: _Folder, paths: list[str]) -> DataFrame:
    """The lines of files that Spark passes over, read from copies under plain names."""
    if not paths:
        return spark.createDataFrame([], "path string, split long, place long, line string")
    target = f"{checkpoint_root(spark)}/landing-hidden/{uuid.uuid4().hex}"
    folder.copy(paths, target)
    names = spark.createDataFrame([(f"/{n}", p) for n, p in enumerate(paths)], "path string, own string")
    copied = _text(spark, target, _Folder(spark, target).base).join(names, "path")
    return copied.select(F.col("own").alias("path"), "split", "place", "line")


def landing_from_folder(spark: SparkSession, root: str) -> LandingZone:
    """The landing zone in folder ``root``; paths are those below it, starting with "/".

    Lines end at a newline; one at the end of a file has no line after it."""
    folder = _Folder(spark, root)
    files = materialize(spark, spark.createDataFrame(folder.files(), FILES), "landing-files")
    hidden_rule = F.col("path").rlike(HIDDEN)
    # Few as a rule.
    hidden = [r.path for r in files.where(hidden_rule & (F.col("length") > 0)).collect()]
    read = _text(spark, folder.top.toString(), folder.base).where(~hidden_rule)
    return LandingZone(files, numbered_lines(spark, read.union(_copied(spark, folder, hidden))))
