"""Each text operator applied with production settings to its whole table in a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (bpe, decontaminate, html_text, language, line_dedup, quality, simhash, suffix_tree, token_files, toxicity,
                          url_filter)
from tillroll.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training, with the statistics behind the verdict."""
    docs = read_table(spark, folder, "documents")
    return quality.judge(docs, quality.train(docs, read_table(spark, folder, "labels")))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and digests that prove encoding and decoding."""
    return bpe.round_trip(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return decontaminate.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def boilerplate_free(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their site repeats on page after page."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs, report=True)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled into the corpus, by their url alone."""
    return url_filter.judge(read_table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(read_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score(docs, *toxicity.train(docs, read_table(spark, folder, "labels")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under models learned from the corpus itself."""
    return suffix_tree.score(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by its text alone."""
    docs = read_table(spark, folder, "documents")
    return language.identify(docs, *language.train(docs))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as fixed-length token sequences and read every document back from the files."""
    files = token_files.write(read_table(spark, folder, "documents"), f"token-files-{uuid.uuid4().hex[:12]}",
                              tokenizer_path("word_bpe_49k.json"), end=2)
    return token_files.read_documents(files)
