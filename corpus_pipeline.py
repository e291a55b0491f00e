"""Turn a corpus of web documents into packed training sequences.

Stages, in order: keep text in a known language, drop lines that recur across documents,
keep one document of each group of near copies, drop documents that hold benchmark
passages, and pack the tokens of the rest. Each stage is a function of
``(spark, docs, data_dir)``; its result is written as Parquet and is the next one's
``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import decontamination, jaccard, language, packing, repeated_lines
from granary.llm.storage import stored
from granary.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; others need more phrases than its own text does."""
    found = language.predict_language(language.fit_excerpts(docs), F.col("text"), spark)
    return docs.where(language.is_language(found))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has."""
    # The operator's own columns would take the place of documents' columns so named.
    others = F.struct(*(column for column in docs.columns if column != "text"))
    whole = docs.select("doc_id", "text", others.alias("__document"))
    found = repeated_lines.drop_repeated_lines(whole).select("__document.*", F.col("kept_text").alias("__text"))
    return found.withColumns({"text": F.col("__text"), "n_chars": F.char_length("__text").cast("bigint")}).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group with four fifths of their 5-word shingles in common."""
    return jaccard.first_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a sequence of 2048 tokens."""
    tokenizer = posixpath.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = docs.select("doc_id", F.explode(packing.tokenised_pieces(F.col("text"), spark, tokenizer)).alias("piece"))
    return packing.pack(pieces.select("doc_id", "piece.*"))


STAGES = [
    ("language", known_language),
    ("repeated_lines", without_repeated_lines),
    ("near_copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
