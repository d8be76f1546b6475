"""Read the staging and reference tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sighting_staging",
    "survey_staging",
    "terms",
    "term_scope",
    "persons",
    "taxa",
    "habitats",
    "datasets",
    "modules",
    "areas",
    "dataset_areas",
    "terrain",
    "saved_records",
    "field_sheets",
    "regional_taxa",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as ``<tables_dir>/<name>.parquet``; columns are pruned by the caller's plan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).taxa``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
