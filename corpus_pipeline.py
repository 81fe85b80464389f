"""Training corpus in five stages: good texts, no boilerplate, no copies, no benchmark, token ids.

Every stage takes (spark, docs, folder) and returns a DataFrame; its output is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontaminate, line_dedup, quality, simhash
from tillroll.llm.queries import tokenizer_path
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the floors and the quality trees."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, folder, "labels")))


def line_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their site's boilerplate lines; ``n_chars`` follows the new text."""
    cleaned = line_dedup.drop_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left."""
    return bpe.token_ids(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup_stage),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("BPE encoding", bpe_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each over the stored output of the one before."""
    docs = read_table(spark, folder, "documents")
    base = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex[:12]}")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(base, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
