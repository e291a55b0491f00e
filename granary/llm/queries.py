"""Named queries over a folder of corpus tables; each applies one operator to its whole table."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import decontamination, embeddings, hard_negatives, jaccard, language, nearest, packing, passages, periodic, repeated_lines, suffixes, token_files, urls
from granary.session import work_dir
from granary.sources.tables import read_table


#: Sites whose pages are taken or left whatever their urls say besides.
SITE_RULES = (
    ("com/", urls.ALLOW),
    ("example.com/en/", urls.BLOCK),
    ("www.example.com/en/", urls.ALLOW),
    ("net/es/", urls.BLOCK),
    ("net/fr/", urls.BLOCK),
)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, whether its url is allowed or blocked, and the site rule that says so."""
    pages = read_table(spark, data_dir, "pages").select("page_id", urls.judge_urls(F.col("url"), SITE_RULES).alias("found"))
    return pages.select("page_id", "found.host", "found.path", "found.rule", "found.verdict", "found.terms")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words inside benchmark passages and the benchmark items found."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.count_hit_words(F.col("hit_spans")).alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words of 50-word passages that an earlier document holds, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = passages.remove_repeated_passages(documents)
    return found.select(
        "doc_id",
        F.col("kept.n_words").cast("bigint").alias("n_words"),
        passages.count_removed(F.col("kept")).alias("n_removed"),
        F.sha2("kept.text", 256).alias("kept_sha256"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, those dropped because an earlier document has them, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_lines.drop_repeated_lines(documents)
    return found.select(
        "doc_id",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_dropped").cast("bigint").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the language its text is in, learned from two thirds of the labelled documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    excerpts = language.fit_excerpts(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.predict_language(excerpts, F.col("text"), spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def _tokenizer(name: str) -> str:
    return posixpath.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 2048 tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.tokenised_pieces(F.col("text"), spark, _tokenizer("byte_bpe_50k.json"))
    pieces = documents.select("doc_id", F.explode(pieces).alias("piece"))
    digests = pieces.select("doc_id", "piece.start", "piece.length", F.crc32("piece.ids").alias("ids_crc32"), "piece.doc_tokens")
    return packing.pack(digests)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to bit-packed files and return each one's place and digest from those."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder = token_files.write(documents, work_dir(spark, "token_files"), _tokenizer("word_bpe_49k.json"))
    found = token_files.read(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of 4-word shingles and its group of texts with 85 % of them in common."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = jaccard.similar_groups(documents, shingle_words=4, similarity=(85, 100))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, how many of its label lie within a cosine of 0.98, its group, and whether it stays for it."""
    found = embeddings.similar_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes of 50-byte strings that an earlier document holds, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = suffixes.remove_repeated_bytes(documents)
    return found.select(
        "doc_id",
        F.col("kept.n_bytes").cast("bigint").alias("n_bytes"),
        suffixes.count_removed(F.col("kept")).alias("n_removed"),
        F.size("kept.removed").cast("bigint").alias("n_spans"),
        F.sha2("kept.text", 256).alias("kept_sha256"),
    )


def phrase_run_digests(documents: DataFrame) -> DataFrame:
    """Per document, its stretches that repeat one phrase: their number, the longest, and digests of all and of the collapsed text."""
    found = documents.select("doc_id", periodic.periodic_runs(F.col("text")).alias("found"))
    found = found.select("doc_id", "found.runs", "found.text", periodic.longest_run(F.col("found.runs")).alias("longest"))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """For every hundredth vector, the rows of other labels that score almost as high as its nearest of the same label."""
    return hard_negatives.hard_negatives(embeddings, F.col("id") % 100 == 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product."""
    found = nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
