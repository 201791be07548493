"""Jobs ``job(spark, tables_dir)`` over the tables of documents, benchmark, labels,
embeddings and conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.dimension_scan import nearest_vectors
from fleetlens.llm.metric_search import search_similar
from fleetlens.llm.mixing import mixed_sizes
from fleetlens.llm.personal_data import find_personal_data
from fleetlens.llm.perspectives import rotate_perspectives
from fleetlens.llm.quality import quality_by_document
from fleetlens.llm.rows import read
from fleetlens.llm.simhash import group_near_duplicates
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.token_alignment import alignment_report
from fleetlens.llm.toxicity import toxicity_by_document
from fleetlens.llm.vector_codes import vector_codes
from fleetlens.session import shared_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources takes of each document."""
    return mixed_sizes(read(spark, tables_dir, "documents", "doc_id", "text", "source"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    found = find_contamination(read(spark, tables_dir, "documents", "doc_id", "text"),
                               read(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar vectors to every hundredth one."""
    return search_similar(read(spark, tables_dir, "embeddings", "vec_id", "embedding"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return group_near_duplicates(read(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", "fingerprint", "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity_by_document(read(spark, tables_dir, "documents", "doc_id", "text"),
                                read(spark, tables_dir, "labels", "doc_id", "toxic"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants."""
    return rotate_perspectives(read(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text"))


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's JSON, from the given folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    return tokenized(spark, read(spark, tables_dir, "documents", "doc_id", "text"))


def tokenized(spark: SparkSession, docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write documents to token files in a new folder and list what they hold. Without
    ``out_dir`` the files lie below the shared folder and go with the application."""
    path = out_dir or shared_dir(spark, "tokens")
    write_token_files(docs, path, tokenizer_definition())
    return read_token_files(spark, path)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    found = find_personal_data(read(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base", 256).alias("base_sha256"), "spans")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality_by_document(read(spark, tables_dir, "documents", "doc_id", "text"),
                               read(spark, tables_dir, "labels", "doc_id", "quality"))


def token_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE), "rb") as file:
        model = file.read()
    return alignment_report(read(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_definition(folder), model)


def close_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors closest in direction to every fiftieth one."""
    return nearest_vectors(read(spark, tables_dir, "embeddings", "vec_id", "embedding"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as a code of four codebook entries."""
    return vector_codes(read(spark, tables_dir, "embeddings", "vec_id", "label", "embedding"))
