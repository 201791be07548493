"""Tables that are kept between runs, as Parquet folders of versions.

A new version is written beside the others, and counts once Spark has marked it as
complete. So readers always find a whole table, also while the next one is written or
after a run that failed. Versions are never changed or deleted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import folder_names, path_exists


def _versions(spark: SparkSession, path: str) -> list[str]:
    return sorted((n for n in folder_names(spark, path) if n.startswith("v") and n[1:].isdigit()), key=lambda n: int(n[1:]))


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a table, or None before the first."""
    for name in reversed(_versions(spark, path)):
        if path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{path}/{name}")
    return None


def write_next(df: DataFrame, path: str) -> DataFrame:
    """Write a new version and return it as stored. Of two runs that write the same version at
    once, the later one fails."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    target = f"{path}/v{int(versions[-1][1:]) + 1 if versions else 1}"
    df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target)
