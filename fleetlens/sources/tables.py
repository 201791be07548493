"""Loading the export tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reads use the
explicit schema, so column pruning and filter pushdown reach the scan and a
missing optional column comes back as typed nulls instead of a changed schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import schema_of


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one export table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, d).programs`` reads ``d/programs.parquet``, and
    ``Tables(spark, d).site("update_rules")`` the site records of one kind."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def site(self, kind: str) -> DataFrame:
        """The records of one kind, each field a column."""
        return self.site_records.filter(F.col(kind).isNotNull()).select(f"{kind}.*")
