"""A training corpus from raw documents, in stages.

Toxic documents go, one document of each group of near-duplicates stays, what
holds passages of the benchmark goes, the sources are mixed to their target
weights, and the mix is written as token files. Each stage is written before the
next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import toxicity
from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.jobs import tokenized
from fleetlens.llm.mixing import mix_documents
from fleetlens.llm.rows import read
from fleetlens.llm.simhash import keep_one_of_each
from fleetlens.session import cut_lineage
from fleetlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that score below one half."""
    return toxicity.drop_toxic(docs, read(spark, tables_dir, "labels", "doc_id", "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages of the benchmark."""
    return drop_contaminated(docs, read(spark, tables_dir, "benchmark", "item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of all sources, in whole documents and pieces of them."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the mix as token files and list what they hold."""
    return tokenized(spark, docs, out_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the table of documents. The token files are kept in the new folder
    ``out_dir``; without it they go with the application. A stage's table is deleted once
    the next one is written."""
    docs, written = spark.read.parquet(table_path(tables_dir, "documents")), None
    for _, stage in STAGES:
        made = stage(spark, docs, tables_dir, out_dir) if stage is write_tokens else stage(spark, docs, tables_dir)
        docs = written = cut_lineage(made, replaces=written)
    return docs
