"""From crawled documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and works on what the stage before it
kept. ``run`` writes each stage's result as Parquet and reads it again, so a lost
executor costs part of one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.decontamination import drop_contaminated
from staylens.llm.expressions import shared_folder
from staylens.llm.line_dedup import drop_boilerplate
from staylens.llm.near_duplicates import keep_one_of_each_class
from staylens.llm.packing import pack_pieces, tokenized_pieces
from staylens.llm.quality_rules import keep_good_documents
from staylens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of the texts that their source repeats on many pages."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one_of_each_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into token pieces and place them in training sequences."""
    return pack_pieces(tokenized_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality_rules", good_documents),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result is the packed pieces."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
