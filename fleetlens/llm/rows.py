"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.sources.tables import table_path

#: Names of the two columns that identify a row by its content.
KEY = ["_key", "_key2"]


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def text_words(text: Column, gap: str) -> Column:
    """The words of a text as an array; ``gap`` is a pattern of what lies between
    them. A null text has none."""
    return F.coalesce(F.array_remove(F.split(text, gap), ""), F.array().cast("array<string>"))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    upper = "".join(map(chr, range(65, 91)))
    return F.translate(text, upper, upper.lower())


def with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Add KEY, 96 bits of hashes over the given columns. Rows that agree in all of
    them share a key, so a key joined back to a second read of the table finds
    the same rows, in whatever order or partition they are read."""
    parts = [x for c in columns for x in (F.coalesce(F.col(c).cast("string"), F.lit("")), F.col(c).isNull())]
    return docs.withColumns({KEY[0]: F.xxhash64(*parts), KEY[1]: F.hash(*parts)})


def one_per_key(keyed: DataFrame) -> DataFrame:
    """One row of each KEY. Joins on KEY need the same partitioning, so a
    following join adds no shuffle."""
    order = Window.partitionBy(*KEY).orderBy(KEY[0])
    return keyed.withColumn("_copy", F.row_number().over(order)).filter("_copy = 1").drop("_copy")


def join_one(many: DataFrame, one: DataFrame, key: str, size: str) -> DataFrame:
    """Join rows to the one row of their key, whose column ``size`` says how many rows have
    it; rows without one are left out. Keys that hold over a thousandth of all rows, so
    fewer than a thousand keys, are broadcast instead of being dealt to one task each.
    Both tables are read more than once, so they should be written ones."""
    total = one.agg(F.sum(size)).first()[0] or 0
    common = F.col(size) * 1000 > total
    hot, rest = F.broadcast(one.filter(common).drop(size)), one.filter(~common).drop(size)
    return many.join(hot, key).unionByName(many.join(hot.select(key), key, "left_anti").join(rest, key))


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns, and all others as one column ``_others``, so that columns an operator
    adds can't meet one of the table's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    return docs.select(*needed, (F.struct(*others) if others else F.lit(None)).alias("_others"))


def restored(rows: DataFrame, columns: list[str], *needed: str) -> DataFrame:
    """The table's columns in their order, after ``set_aside``."""
    return rows.select(*[F.col(c) if c in needed else F.col("_others").getField(c).alias(c) for c in columns])
