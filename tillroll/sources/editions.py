"""Versioned tables that downstream processes can discover by path, independently of their catalog.

Each publish creates a new numbered version in the directory. The current version is the latest one marked complete,
so readers always see a consistent set of tables from a single version. Earlier versions are retained.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

MARKER = "_PUBLISHED"


class NothingPublishedError(ValueError):
    """The directory contains no complete version."""


@dataclass(frozen=True)
class PublishedVersion:
    """A set of tables published together, each in a subdirectory named after the table."""

    spark: SparkSession
    location: str

    @classmethod
    def begin(cls, spark: SparkSession, folder: str) -> PublishedVersion:
        version_numbers = [
            int(marker.split("-")[0])
            for marker in files.find(spark, folder, f"*/{MARKER}")
        ]
        return cls(
            spark,
            f"{folder}/{max(version_numbers, default=0) + 1:08d}-{files.generate_folder_name()}",
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name), compression="snappy")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish(self) -> None:
        files.touch(self.spark, self.path(MARKER))


def register_published_tables(spark: SparkSession, folder: str) -> list[str]:
    """Register the current tables in ``folder`` and its direct subdirectories as temp views, and return their names."""
    latest_versions = {}
    for marker in files.find(spark, folder, f"*/{MARKER}") + files.find(
        spark, folder, f"*/*/{MARKER}"
    ):
        version_path = f"{folder}/{marker}".removesuffix(f"/{MARKER}")
        latest_versions[version_path.rpartition("/")[0]] = version_path
    if not latest_versions:
        raise NothingPublishedError(f"nothing has been published in {folder}")
    tables = {
        name: version_path
        for version_path in latest_versions.values()
        for name in files.find(spark, version_path, "[!_.]*")
    }
    for name, version_path in tables.items():
        spark.read.parquet(f"{version_path}/{name}").createOrReplaceTempView(name)
    return list(tables)
