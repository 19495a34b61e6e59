"""Readers for the job's inputs when they are stored as Parquet tables.

The landing zone is modelled by two tables: ``landing_files`` (one row per
object: path, modification_time, length) and ``landing_lines`` (one row per text
line: path, line_no, line). ``tillroll.sources.folder`` builds the same two
DataFrames from a real folder of files, so every operator works on either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LandingZone:
    """The objects of a landing zone and the text lines of their content."""

    files: DataFrame  # path, modification_time, length
    lines: DataFrame  # path, line_no, line

    @staticmethod
    def from_tables(spark: SparkSession, root: str) -> "LandingZone":
        files = read_table(spark, root, "landing_files").select(
            "path", "modification_time", "length"
        )
        lines = read_table(spark, root, "landing_lines").select("path", "line_no", "line")
        return LandingZone(files, lines)

    def restrict(self, paths: DataFrame) -> "LandingZone":
        """The part of the zone whose path is in ``paths`` (a one-column frame)."""
        keys = paths.select("path")
        return LandingZone(
            self.files.join(keys, "path", "left_semi"),
            self.lines.join(keys, "path", "left_semi"),
        )


@dataclass(frozen=True)
class Dimensions:
    """The database dimensions the star join reads."""

    shoppers: DataFrame  # customer
    stores: DataFrame  # store
    staff: DataFrame  # sales team
    roster: DataFrame | None = None  # store_id, sales_person_id
    products: DataFrame | None = None

    @staticmethod
    def from_tables(spark: SparkSession, root: str) -> "Dimensions":
        return Dimensions(
            shoppers=read_table(spark, root, "shoppers"),
            stores=read_table(spark, root, "stores"),
            staff=read_table(spark, root, "sales_staff"),
            roster=read_table(spark, root, "store_roster"),
            products=read_table(spark, root, "products"),
        )


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_ledger")
