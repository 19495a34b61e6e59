"""The landing zone's object listing and its split into CSV and other files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import base_name
from tillroll.sources.tables import LandingZone


def file_manifest(zone: LandingZone) -> DataFrame:
    """One row per landing object with its base name, size and upload time."""
    return zone.files.select(
        "path",
        base_name(F.col("path")).alias("file_name"),
        F.col("length").cast("bigint").alias("length"),
        "modification_time",
    )


def file_kind(file_name) -> F.Column:
    """'csv' for a case-sensitive '.csv' suffix, else 'not_csv'."""
    return F.when(file_name.endswith(".csv"), F.lit("csv")).otherwise(F.lit("not_csv"))


def classify_files(zone: LandingZone) -> DataFrame:
    """Each landing object as 'csv' or 'not_csv'; 'x.CSV' is not a CSV file."""
    name = base_name(F.col("path"))
    return zone.files.select("path", name.alias("file_name"), file_kind(name).alias("kind"))


def csv_objects(zone: LandingZone, any_case: bool = False) -> DataFrame:
    """Landing objects of kind 'csv' with their upload time and size; with ``any_case``,
    those that end in '.CSV' and the like too."""
    name = base_name(F.col("path"))
    return zone.files.where((F.lower(name) if any_case else name).endswith(".csv"))


# Reference SQL (DuckDB dialect).
FILE_MANIFEST_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, length, modification_time
FROM landing_files"""

CLASSIFY_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
       CASE WHEN ends_with(regexp_extract(path, '[^/]*$'), '.csv') THEN 'csv' ELSE 'not_csv' END
         AS kind
FROM landing_files"""
