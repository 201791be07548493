"""Sources other than the Parquet exports: site databases over JDBC and
recursive file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_site_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8,
                    fetch_size: int = 10000, properties: dict | None = None) -> DataFrame:
    """A site database view or query (``table`` may be ``(SELECT ...) t``).

    With a numeric ``partition_column`` and bounds the read is split into
    ``partitions`` range queries that run in parallel on the executors;
    ``fetch_size`` pages rows from the server.
    """
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("a partition column needs lower and upper bounds")
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", partitions))
    return r.load()


def scan_file_listing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Recursive listing below ``root``: folder (ending in a separator), file
    name, length and modification time. File content is never read. Spark's
    file sources skip names starting with '_' or '.', so operators take a
    listing table and this is one way to make it."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob)
             .load(root).select("path", "length", "modificationTime"))
    return files.select(
        F.regexp_extract("path", r"^(.*[/\\])[^/\\]*$", 1).alias("file_path"),
        F.regexp_extract("path", r"([^/\\]*)$", 1).alias("file_name"),
        F.col("length").alias("file_size"), F.col("modificationTime").alias("modified_at"))
